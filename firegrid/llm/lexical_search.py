"""Ranked search for the documents that share the most telling terms with a query text.

Term-at-a-time evaluation with a limited set of accumulators.  A query's terms
are taken rarest first, and each adds its weight to the documents that hold
it.  Once all terms still to come could not lift a new document to the k-th
best score so far, no accumulators are added; the existing ones are brought to
their exact scores.  Each task searches its own documents, so only k rows per
query and task are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firegrid.llm.worker import slices_of_text
from firegrid.sources.tables import read_table

#: Query texts that are searched in one pass over the documents.
BLOCK = 5_000
#: Rows of the statistics that are no terms: documents with a term, and terms of all documents.
_DOCUMENTS, _LENGTH = -1, -2

# ASCII letters (in lower case) and digits and all bytes of other characters make terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms(text: str | None) -> list[bytes]:
    """Terms of a text in order, repeats included."""
    return text.encode().translate(_TERM_BYTES).split() if text else []


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _statistics(texts: DataFrame, ids: dict[bytes, int]) -> dict[int, int]:
    """How many documents hold each term of ``ids``, how many hold any term, and the number of all their terms."""

    def count(batches):
        for _, bodies in slices_of_text(batches, text=1):
            holding = np.zeros(len(ids), np.int64)
            documents = length = 0
            for body in bodies:
                found = terms(body)
                documents += bool(found)
                length += len(found)
                holding[[ids[t] for t in ids.keys() & set(found)]] += 1
            seen = np.flatnonzero(holding)
            values = [*holding[seen].tolist(), documents, length]
            yield pa.RecordBatch.from_arrays([pa.array([*seen.tolist(), _DOCUMENTS, _LENGTH]), pa.array(values)], names=["term", "n"])

    totals = texts.mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    return dict(map(tuple, totals.collect()))  # at most one row for each term of the queries


class Postings:
    """Which documents of a few hold each query term, and what the term adds to their scores."""

    def __init__(self, bodies: list[str | None], ids: dict[bytes, int], weights: np.ndarray, documents: int, length: int):
        found = [terms(body) for body in bodies]
        sizes = np.array([len(f) for f in found], np.int64)
        known = np.fromiter(map(ids.get, chain.from_iterable(found), iter(lambda: -1, None)), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(bodies)), sizes)[known >= 0]
        pairs, times = np.unique(known[known >= 0] * len(bodies) + owner, return_counts=True)
        term, self.documents = np.divmod(pairs, max(len(bodies), 1))
        scale = 10 + 90 * sizes * documents // max(length, 1)
        self.gains = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * scale[self.documents]))
        self.cuts = np.searchsorted(term, np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)  # the most that a term adds to any of these documents
        np.maximum.at(self.most, term, self.gains)
        self.size = len(bodies)

    def best(self, query: list[int], k: int, known: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Documents that can be among the ``k`` best for a query (terms rarest first), and their exact scores.

        ``known`` is a score that ``k`` other documents reach already.
        """
        scores, opened = np.zeros(self.size, np.int64), np.zeros(self.size, bool)
        to_come = int(self.most[query].sum())
        for term in query:
            if opened is not None:
                top = np.partition(scores, self.size - k)[self.size - k] if self.size >= k else 0
                if to_come < max(top, known):
                    closed, opened = ~opened, None
            at = slice(self.cuts[term], self.cuts[term + 1])
            scores[self.documents[at]] += self.gains[at]
            if opened is not None:
                opened[self.documents[at]] = True
            to_come -= int(self.most[term])
        if opened is None:
            scores[closed] = 0  # without an accumulator
        found = np.flatnonzero(scores >= max(known, 1))
        return found, scores[found]


def _search(texts: DataFrame, queries: list[list[bytes]], k: int) -> DataFrame:
    """(query, key, score) of each task's ``k`` best documents of ``texts`` (key, body) for each query."""
    ids = {term: i for i, term in enumerate(sorted(set(chain.from_iterable(queries))))}
    counts = _statistics(texts, ids)
    documents, length = counts.get(_DOCUMENTS, 0), counts.get(_LENGTH, 0)
    holding = [counts.get(i, 0) for i in range(len(ids))]
    weights = np.array([term_weight(documents, n) for n in holding], np.int64)
    ordered = [sorted({ids[t] for t in query}, key=lambda t: (holding[t], t)) for query in queries]

    def run(batches):
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ordered)
        for keys, bodies in slices_of_text(batches, text=1):
            postings, keys = Postings(bodies, ids, weights, documents, length), np.array(keys, np.int64)
            for i, query in enumerate(ordered):
                old_keys, old = best[i]
                found, scores = postings.best(query, k, int(old[-1]) if len(old) == k else 0)
                if len(found):
                    all_keys, scores = np.concatenate([old_keys, keys[found]]), np.concatenate([old, scores])
                    order = np.lexsort((all_keys, -scores))[:k]
                    best[i] = all_keys[order], scores[order]
        for i, (found, scores) in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), i)), pa.array(found), pa.array(scores)], names=["query", "key", "score"])

    return texts.mapInArrow(run, "query bigint, key bigint, score bigint")


def _blocks(queries: DataFrame, key: str, text: str) -> Iterator[dict[int | None, list[bytes]]]:
    """Terms of the queries, some thousands at a time; rows of one key are one query."""
    grouped = queries.groupBy(F.col(key).cast("bigint").alias("key")).agg(F.collect_list(text).alias("texts"))
    rows = grouped.toLocalIterator()
    while block := list(islice(rows, BLOCK)):
        yield {row.key: [t for text in row.texts for t in terms(text)] for row in block}


def search(
    texts: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """The ``k`` best documents for each query: (``query_key``, rank, ``key``, score).

    Terms are runs of ASCII letters and digits and of all other characters
    beyond ASCII; only A-Z are lower-cased.  A score adds the weight of each
    query term in a document, scaled by how often the document holds it for its
    length; it is above zero.  Equal scores are ranked by ascending ``key``.
    Queries without a term, or whose terms no document holds, have no rows.
    Documents without a key (a whole number) are left out; null texts have no
    terms; rows that repeat a key are ranked one by one.  Queries are searched
    in blocks of ``BLOCK``, each against all documents.
    """
    bodies = texts.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("body")).where("key is not null")
    found = None
    for block in _blocks(queries, query_key, query_text):
        names = texts.sparkSession.createDataFrame(list(enumerate(block)), f"query bigint, `{query_key}` bigint")
        rows = _search(bodies, list(block.values()), k).join(F.broadcast(names), "query").drop("query")
        found = rows if found is None else found.unionByName(rows)
    if found is None:
        return texts.sparkSession.createDataFrame([], f"`{query_key}` bigint, rank int, `{key}` bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy(query_key).orderBy(F.desc("score"), "key"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select(query_key, "rank", F.col("key").alias(key), "score")


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that come closest to each benchmark item, to find what training texts share with it."""
    return search(read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "benchmark", ["item_id", "text"]))
