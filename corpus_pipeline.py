"""From raw documents to training sequences, in four stages.

Each stage takes what the one before it kept, and its result is stored before
the next begins: documents of low quality or with toxic wording go, passages
that repeat across documents are removed, one document of each group of near
duplicates stays, and the rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firegrid.llm.line_dedup import remove_repeated_lines
from firegrid.llm.packing import packed_documents
from firegrid.llm.quality import fit_on_rated, grade_texts, graded
from firegrid.llm.simhash_dedup import near_duplicate_groups
from firegrid.session import store
from firegrid.sources.tables import read_table


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model fitted on the rated ones selects."""
    model = fit_on_rated(docs, graded(read_table(spark, sf_dir, "labels")))
    return grade_texts(docs, model).where("selected").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one holds."""
    cleaned = remove_repeated_lines(docs)
    n_chars = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", n_chars).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    groups = near_duplicate_groups(docs, words=4, radius=4)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each remaining document lies in the training sequences."""
    return packed_documents(docs)


STAGES = [
    ("quality", select_quality),
    ("line_dedup", remove_repeated_passages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
