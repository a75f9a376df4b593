"""Near-duplicate embeddings by cross-polytope hashing.

Vectors are rotated by random signs and fast Hadamard transforms; the largest
coordinate, with its sign, is a hash that close vectors share.  Vectors meet in
the buckets of several tables, each in its own bucket and in those it nearly
fell into.  Every link found there is verified by the exact cosine.  Links are
then counted within the groups they form, block by block, so that neither all
pairs of a group are written nor a large group lies in one task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firegrid.llm.components import connected_components, in_blocks, spanning_links, whole_runs
from firegrid.session import store
from firegrid.sources.tables import read_table


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the row length is a power of two."""
    n, step = x.shape[1], 1
    while step < n:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2).reshape(len(x), n)
        step *= 2
    return x


def cross_polytope_buckets(vectors: np.ndarray, tables: int, hashes: int, probes: int, seed: int = 7) -> np.ndarray:
    """Bucket numbers of each vector: (vectors, tables, 1 + probes).

    A table's bucket joins ``hashes`` vertex numbers.  A probe replaces one of
    them by the second-best vertex, where the best was only just ahead.
    """
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), size))
    padded[:, : vectors.shape[1]] = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    random, out, row = np.random.default_rng([seed, size]), [], np.arange(len(vectors))
    for _ in range(tables):
        best, second, lead = [], [], []
        for _ in range(hashes):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * random.choice([-1.0, 1.0], size))
            height = np.abs(turned)
            top = np.argpartition(height, -2, axis=1)[:, -2:]
            top = np.where((height[row, top[:, 0]] > height[row, top[:, 1]])[:, None], top[:, ::-1], top)
            signs = turned[row[:, None], top] < 0
            vertex = 2 * top + signs
            best.append(vertex[:, 1])
            second.append(vertex[:, 0])
            lead.append(1 - height[row, top[:, 0]] / height[row, top[:, 1]])
        place = (2 * size) ** np.arange(hashes)
        best, second, lead = (np.array(x).T for x in (best, second, lead))
        home = best @ place
        order = np.argsort(lead, axis=1)[:, :probes]
        moves = (np.take_along_axis(second - best, order, 1)) * place[order]
        out.append(np.concatenate([home[:, None], home[:, None] + moves], axis=1))
    return np.stack(out, axis=1)


def table_plan(vectors: int, dimensions: int, missed: float = 0.001) -> tuple[int, int]:
    """(hashes, tables): buckets of few unrelated vectors, and a small share of links missed.

    Vectors at the usual thresholds agree on one hash with a probability of 0.7
    or more (before probing), so more hashes need more tables.
    """
    vertices = 2 << max(1, (dimensions - 1).bit_length())
    hashes = max(1, math.ceil(math.log(max(vectors, 2) / 16, vertices)))
    return hashes, math.ceil(math.log(missed) / math.log(1 - 0.7**hashes))


def _matrix(column) -> np.ndarray:
    """A list column whose rows have equal lengths as a matrix of doubles."""
    chunk = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return chunk.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(chunk), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaled by the largest component first, against overflow."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def near_vector_links(vectors: DataFrame, threshold: float, rows: int = 2048, probes: int = 1) -> DataFrame:
    """Verified links (a, b) between distinct vectors; ``vectors`` has ``id``, ``size`` and ``vector``."""
    total, longest = vectors.agg(F.count("*"), F.max("size")).first()
    hashes, tables = table_plan(total, longest or 1)

    def hashed(batches):
        for whole in batches:
            sizes = whole.column(1).to_numpy()
            for size in np.unique(sizes):
                same = whole.filter(pa.array(sizes == size))
                buckets = cross_polytope_buckets(_matrix(same.column(2)), tables, hashes, min(probes, hashes))
                for table in range(tables):
                    for bucket in buckets[:, table].T:
                        n = len(bucket)
                        keys = [pa.array(np.full(n, table, np.int32)), pa.array(bucket.astype(np.int64))]
                        yield pa.RecordBatch.from_arrays([*keys, same.column(1), same.column(0), same.column(2)], names=names)

    def linked(batches):
        for table, runs in whole_runs(batches, 5):
            ids = table.column(5).to_numpy()
            links = []
            for start, end in runs:
                x = _unit(_matrix(table.column(6).slice(start, end - start)))
                found = spanning_links(len(x), lambda i, rest: x[rest] @ x[i] >= threshold)
                links += [(ids[start + i], ids[start + j]) for i, j in found]
            if links:
                a, b = (pa.array(np.array(side, np.int64)) for side in zip(*links))
                yield pa.RecordBatch.from_arrays([a, b], names=["a", "b"])

    names = ["tab", "bucket", "size", "id", "vector"]
    buckets = vectors.select("id", "size", "vector").mapInArrow(
        hashed, "tab int, bucket bigint, size int, id bigint, vector array<float>"
    )
    keys = ["tab", "bucket", "size", "low", "high"]
    groups = in_blocks(buckets, keys[:3], "id", rows).select(*keys, "id", "vector")
    return groups.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(linked, "a bigint, b bigint")


def count_links(members: DataFrame, threshold: float, rows: int = 2048) -> DataFrame:
    """(id, links): the copies of other vectors of the same component at or above the threshold.

    ``members`` has ``component``, ``id``, ``copies`` and ``vector``.
    """
    keys = ["component", "low", "high"]
    groups = in_blocks(members.select("component", "id", "copies", "vector"), ["component"], "id", rows)

    def count(batches):
        for table, runs in whole_runs(batches, 3):
            block, ids, copies = (table.column(i).to_numpy() for i in (3, 4, 5))
            for start, end in runs:
                own = slice(start, end)
                x, here = _unit(_matrix(table.column(6).slice(start, end - start))), block[own]
                near = x @ x.T >= threshold
                if here[0] != here[-1]:
                    near &= here[:, None] != here[None, :]  # pairs within a block are counted with that block alone
                elif table.column(1)[start] != table.column(2)[start]:
                    continue
                np.fill_diagonal(near, False)
                yield pa.RecordBatch.from_arrays([pa.array(ids[own]), pa.array(near @ copies[own])], names=["id", "links"])

    dealt = groups.select(*keys, "block", "id", "copies", "vector").repartition(*keys).sortWithinPartitions(*keys, "block")
    return dealt.mapInArrow(count, "id bigint, links bigint").groupBy("id").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.95, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Rows whose cosine is at least ``threshold`` are linked.  A vector that is
    null, empty or zero, or holds a null or non-finite component, links with
    nothing; vectors of different lengths never link.  Equal vectors are
    compared once and counted as often as they occur.
    """
    rows = embeddings.select(F.col(key).alias("row"), F.col(vector).cast("array<float>").alias("vector"))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(fine & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = store(rows.select("row", F.when(usable, F.col("vector")).alias("vector")), "vectors")
    distinct = rows.where("vector is not null").groupBy("vector").agg(F.min("row").alias("id"), F.count("*").alias("copies"))
    distinct = store(distinct.withColumn("size", F.size("vector")), "vectors")
    components = store(connected_components(near_vector_links(distinct, threshold)), "components")
    members = distinct.join(components, distinct.id == components.node).select("component", "id", "copies", "vector")
    counts = count_links(members, threshold)
    known = (
        distinct.join(components, distinct.id == components.node, "left")
        .join(counts, "id", "left")
        .select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n"), F.coalesce("component", "id").alias("c"))
    )
    component = F.coalesce("c", "row").alias("component_id")
    return rows.join(known, "vector", "left").select(
        F.col("row").alias(key), F.coalesce("n", F.lit(0)).cast("bigint").alias("n_links"), component, (F.coalesce("c", "row") == F.col("row")).alias("kept")
    )


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all stored embeddings at a cosine of 0.95 or more."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings", ["vec_id", "embedding"]))
