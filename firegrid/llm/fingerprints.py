"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur; scripts written
without spaces count by pairs of neighbouring characters.  For each position
of the fingerprint, every weighted word draws a value from its own gamma
variables, and the smallest value's word and weight step are the sample.  Two
texts agree on a position with a probability equal to the generalised Jaccard
similarity of their weights.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firegrid.sources.tables import read_table


def _uniform(seeds: np.ndarray, stream: int) -> np.ndarray:
    """A number in (0, 1) for each 64-bit seed and stream, by a mixing function (splitmix64)."""
    x = seeds + np.uint64(stream * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (((x ^ (x >> np.uint64(31))) >> np.uint64(40)).astype(np.float32) + np.float32(0.5)) / np.float32(1 << 24)


#: Characters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Chinese, Japanese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+")


def terms(text: str) -> list[str]:
    """Words of a text, and each two neighbouring characters of unspaced scripts."""
    if text.isascii() or not _UNSPACED.search(text):
        return text.split()
    runs = _UNSPACED.findall(text)
    return _UNSPACED.sub(" ", text).split() + [run[i : i + 2] for run in runs for i in range(max(1, len(run) - 1))]


def samples(texts: list[str], size: int) -> np.ndarray:
    """Fingerprints of the texts: ``size`` samples of 16 bits each, all zero for a text without words."""
    from xxhash import xxh64_intdigest

    weighted = [Counter(terms(t)) for t in texts]
    pairs: dict[tuple[str, int], int] = {}
    rows = [[pairs.setdefault(p, len(pairs)) for p in w.items()] for w in weighted]
    out = np.zeros((len(texts), size), np.uint16)
    if not pairs:
        return out
    words = np.array([xxh64_intdigest(word, 0) for word, _ in pairs], np.uint64)
    weights = np.log(np.array([n for _, n in pairs], np.float32))
    filled = np.array([bool(r) for r in rows])
    flat = np.array([i for r in rows for i in r])
    ends = np.cumsum([len(r) for r in rows if r])
    starts = np.concatenate([[0], ends[:-1]])
    for at in range(size):
        u = [_uniform(words, 5 * at + i + 1) for i in range(5)]
        r, c, beta = -np.log(u[0] * u[1]), -np.log(u[2] * u[3]), u[4]
        step = np.floor(weights / r + beta)
        draw = c * np.exp(-r * (step - beta) - r)
        # The value's bits order as the value does; the word and step it came from ride below them.
        code = ((words >> np.uint64(at % 48)) * np.uint64(31) + step.astype(np.int64).astype(np.uint64)) % np.uint64(65535)
        packed = (draw.view(np.uint32).astype(np.uint64) << np.uint64(16)) | (code + np.uint64(1))
        out[filled, at] = (np.minimum.reduceat(packed[flat], starts) & np.uint64(0xFFFF)).astype(np.uint16)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal samples in each row of two arrays of fingerprints."""
    return (a == b).mean(axis=1)


def with_followers(texts: DataFrame, key: str, text: str, cells: int = 4096) -> DataFrame:
    """Deal texts to cells in which each row is followed by its successor in descending order of ``key``.

    Returns both columns with ``cell``, ``position`` and ``borrowed``.  Cells are ranges of the key that hold
    about as many rows each, however the keys are spread; the first row of the
    next cell is lent to the one before it, and the very first row to the last
    cell.  At most ``cells`` keys reach the driver.
    """
    shares = [i / cells for i in range(1, cells)]
    low, bounds = texts.agg(F.min(key), F.percentile_approx(key, shares, 4 * cells)).first()
    position = F.coalesce(F.col(key).cast("bigint"), F.lit((low or 0) - 1))  # rows without a key come last
    edges = [-math.inf, *sorted({float(b) for b in [low or 0, *(bounds or [])]}), math.inf]
    placed = Bucketizer(splits=edges, inputCol="place", outputCol="range").transform(
        texts.withColumn("position", position).withColumn("place", F.col("position").cast("double"))
    )
    placed = placed.withColumn("cell", F.col("range").cast("bigint")).drop("place", "range")
    heads = sorted(placed.groupBy("cell").agg(F.max("position")).collect(), reverse=True)
    lent = [(first, heads[i - 1][0]) for i, (_, first) in enumerate(heads)]
    lent = F.broadcast(texts.sparkSession.createDataFrame(lent, "position bigint, lender bigint"))
    copies = F.array_compact(
        F.array(
            F.struct("cell", F.lit(False).alias("borrowed")),
            F.when(F.col("lender").isNotNull(), F.struct(F.col("lender").alias("cell"), F.lit(True).alias("borrowed"))),
        )
    )
    dealt = placed.join(lent, "position", "left").withColumn("copy", F.explode(copies))
    return dealt.select(key, text, "position", "copy.cell", "copy.borrowed")


def fingerprint_texts(texts: DataFrame, size: int = 64, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, and test it against an edited version and against its neighbour.

    The edited version ends in the beginning of the next text (descending
    ``key``; the first follows the last): the last third of the characters is
    replaced by as many of that text's first.  ``near_edited`` and ``near_next``
    are the shares of equal samples.  Null counts as empty; texts without words
    have the same fingerprint.  Rows that share a key are ordered by their text.
    """
    dealt = with_followers(texts.select(key, F.coalesce(text, F.lit("")).alias("text")), key, "text")
    ordered = dealt.repartition("cell").sortWithinPartitions("cell", "borrowed", F.desc("position"), "text")

    def run(batches):
        waiting: list[tuple] = []
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                part = whole.slice(at, 256)
                waiting += zip(*(part.column(i).to_pylist() for i in (0, 1, 3, 4)))
                yield from compared(waiting)
                waiting = waiting[-1:]

    def compared(rows):
        # A row's successor is the next row of its cell; borrowed rows only serve as such.
        pairs = [i for i in range(len(rows) - 1) if not rows[i][3] and rows[i][2] == rows[i + 1][2]]
        if not pairs:
            return
        own, edited = [r[1] for r in rows], []
        for i in pairs:
            cut = len(own[i]) // 3
            edited.append(own[i][: len(own[i]) - cut] + own[i + 1][:cut])
        prints = samples(own + edited, size)
        mine, changed, after = prints[pairs], prints[len(own) :], prints[[i + 1 for i in pairs]]
        columns = [
            [rows[i][0] for i in pairs],
            [len(own[i]) for i in pairs],
            [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            [p.astype(">u2").tobytes().hex() for p in mine],
            [p.astype(">u2").tobytes().hex() for p in changed],
            likeness(mine, changed),
            likeness(mine, after),
        ]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

    names = [key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    schema = f"`{key}` bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return ordered.mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited version and to the next document."""
    return fingerprint_texts(read_table(spark, root, "documents", ["doc_id", "text"]))
