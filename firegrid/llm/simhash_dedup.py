"""Near-duplicate texts by SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints within ``radius`` differing bits are linked.  A family of
``2 ** (radius + 1) - 1`` bit masks is built such that any ``radius`` bits are
all outside some mask: two fingerprints that close agree on every bit of that
mask and meet in its bucket.  No close pair is missed, whatever the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firegrid.llm.components import connected_components, in_blocks, spanning_links, whole_runs
from firegrid.llm.worker import with_python_columns
from firegrid.session import store
from firegrid.sources.tables import read_table

SEED = 42


def fingerprints(texts: list[str | None], words: int) -> np.ndarray:
    """SimHash of each text over its word shingles, as signed 64-bit numbers.

    A-Z count as lower case and ASCII white space separates words.  A text of
    fewer than ``words`` words is one shingle; one without words has zero.
    """
    from xxhash import xxh64_intdigest

    hashes, sizes = [], []
    for text in texts:
        parts = (text or "").encode().lower().split()
        joined = b" ".join(parts)
        if len(parts) > words:
            lengths = np.fromiter(map(len, parts), np.int64, len(parts))
            ends = np.cumsum(lengths + 1) - 1
            starts = (ends - lengths)[: 1 - words or None].tolist()
            found = [xxh64_intdigest(joined[i:j], SEED) for i, j in zip(starts, ends[words - 1 :].tolist())]
        else:
            found = [xxh64_intdigest(joined, SEED)] if parts else [0]
        hashes += found
        sizes.append(len(found))
    bits = np.unpackbits(np.array(hashes, "<u8").view("u1").reshape(-1, 8), axis=1)
    counts = np.add.reduceat(bits, np.cumsum(sizes) - sizes, axis=0, dtype=np.int64)
    return np.packbits(2 * counts > np.array(sizes)[:, None], axis=1).view("<i8")[:, 0]


def covering_masks(radius: int) -> list[int]:
    """Masks over 64 bits such that any ``radius`` bits all lie outside one of them.

    Every bit has a non-zero vector of ``radius + 1`` binary digits.  For each
    non-zero vector v there is a mask of the bits whose vectors have an odd
    product with v; some v is orthogonal to any ``radius`` given vectors.
    """
    size = (1 << (radius + 1)) - 1
    vectors = [bit % size + 1 for bit in range(64)]
    return [sum(1 << bit for bit, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, size + 1)]


def near_links(prints: DataFrame, radius: int, rows: int = 100_000) -> DataFrame:
    """Links (a, b) that join all groups of distinct fingerprints within ``radius`` bits.

    ``prints`` has one column.  Each bucket gives at most one link for each of
    its members, not all its pairs.  Buckets beyond ``rows`` are compared in blocks.
    """
    if not 0 <= radius <= 7:
        raise ValueError("radius must be from 0 to 7")
    signed = [m - (1 << 64) if m >> 63 else m for m in covering_masks(radius)]
    value = prints[prints.columns[0]]
    keys = F.array(*(F.struct(F.lit(i).alias("mask"), value.bitwiseAND(F.lit(m).cast("bigint")).alias("bits")) for i, m in enumerate(signed)))
    buckets = prints.select(value.alias("value"), F.explode(keys).alias("key")).select("key.mask", "key.bits", "value")
    groups = in_blocks(buckets, ["mask", "bits"], "value", rows).select("mask", "bits", "low", "high", "value")

    def run(batches):
        for table, runs in whole_runs(batches, 4):
            values = table.column(4).to_numpy()
            links = []
            for start, end in runs:
                own = values[start:end]
                found = spanning_links(len(own), lambda i, rest: np.bitwise_count((own[rest] ^ own[i]).view("u8")) <= radius)
                links += [(own[i], own[j]) for i, j in found]
            if links:
                a, b = (pa.array(np.array(side, np.int64)) for side in zip(*links))
                yield pa.RecordBatch.from_arrays([a, b], names=["a", "b"])

    dealt = groups.repartition("mask", "bits", "low", "high").sortWithinPartitions("mask", "bits", "low", "high")
    return dealt.mapInArrow(run, "a bigint, b bigint")


def near_duplicate_groups(
    texts: DataFrame, words: int = 4, radius: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``simhash`` and ``component_id`` of every row.

    Rows whose fingerprints are at most ``radius`` bits apart are linked;
    ``component_id`` is the smallest key that a row reaches by links.  Null and
    empty texts have fingerprint zero and link like others.  Equal texts are
    linked through their common fingerprint, however many there are.
    """
    coded = with_python_columns(
        texts.select(key, text), [text], [("simhash", "bigint", pa.int64())], lambda: lambda values: [fingerprints(values, words)]
    )
    coded = store(coded.select(key, "simhash"), "simhash")
    distinct = store(coded.groupBy("simhash").agg(F.min(key).alias("first")), "simhash")
    joined = connected_components(near_links(distinct.select("simhash"), radius))
    rooted = distinct.join(joined, distinct.simhash == joined.node, "left").select(
        "simhash", "first", F.coalesce("component", "simhash").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("simhash", "component_id")
    return coded.join(named, "simhash").select(key, "simhash", "component_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents: words in fours, at most 4 differing bits of 64."""
    groups = near_duplicate_groups(read_table(spark, root, "documents", ["doc_id", "text"]))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
