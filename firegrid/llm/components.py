"""Groups of linked nodes, and the comparison of large groups in blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firegrid.session import discard, store


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node reaches: (node, component).

    ``links`` has two columns of node ids.  Alternating star steps hang every
    node's neighbours on the smallest of them until all groups are stars.  No
    group is ever gathered in one task, and only totals reach the driver.
    """
    a, b = (links[c] for c in links.columns)
    edges = store(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where("hi <> lo").distinct(), "links")
    seen = None
    while (state := _summary(edges)) != seen:
        seen = state
        both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("next")).union(edges.select("lo", "hi"))
        least = both.groupBy("node").agg(F.min("next").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.where("next > node").join(least, "node").select(F.col("next").alias("hi"), F.col("low").alias("lo"))
        large = store(large.distinct(), "links")
        least = large.groupBy("hi").agg(F.min("lo").alias("low"))
        small = large.join(least, "hi").select(F.col("lo").alias("hi"), F.col("low").alias("lo")).where("hi <> lo")
        after = store(small.union(least).distinct(), "links")
        discard(edges, large)
        edges = after
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)


def _summary(edges: DataFrame) -> tuple:
    """Number of edges and a sum of their hashes: equal for equal sets."""
    mixed = F.xxhash64("hi", "lo").cast("decimal(20,0)")
    return tuple(edges.agg(F.count("*"), F.sum(mixed)).first())


def whole_runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, list[tuple[int, int]]]]:
    """Regroup sorted batches so that no run of equal keys is divided.

    The first ``keys`` columns are the keys, whole numbers without nulls.
    Yields tables with the (start, end) of each run of two rows or more.
    """

    def changes(table) -> np.ndarray:
        found = np.zeros(max(0, table.num_rows - 1), bool)
        for i in range(keys):
            values = table.column(i).to_numpy()
            found |= values[1:] != values[:-1]
        return np.flatnonzero(found) + 1

    def ready(parts):
        table = pa.Table.from_batches(parts).combine_chunks()
        cuts = np.concatenate([[0], changes(table), [table.num_rows]])
        long = np.flatnonzero(np.diff(cuts) > 1)
        return table, list(zip(cuts[long].tolist(), cuts[long + 1].tolist()))

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cuts = changes(batch)
        if len(cuts):
            yield ready([*held, batch.slice(0, cuts[-1])])
            held = [batch.slice(cuts[-1])]
        elif held and any(held[-1].column(i)[-1] != batch.column(i)[0] for i in range(keys)):
            yield ready(held)
            held = [batch]
        else:
            held.append(batch)
    if held:
        yield ready(held)


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join each group of near items, at most ``n - 1`` of them.

    ``near(i, others)`` tells which of ``others`` are near item ``i``.  An item
    leaves the search once it is reached, so a group of copies takes one step.
    """
    found, rest = [], np.arange(n)
    while len(rest):
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            item = queue.pop()
            hit = near(item, rest)
            reached = rest[hit].tolist()
            found += [(item, other) for other in reached]
            queue += reached
            rest = rest[~hit]
    return found


def in_blocks(df: DataFrame, keys: list[str], member: str, rows: int) -> DataFrame:
    """Split groups into pairs of blocks, so that any two members meet in some pair.

    Adds ``block`` (the row's own) and ``low`` and ``high`` (the pair).  A group
    of up to ``rows`` members stays one block.  A larger one is dealt out by the
    hash of ``member``; every pair of blocks becomes a group of its own, of
    bounded size, which any task can take.
    """
    large = df.groupBy(*keys).count().where(F.col("count") > rows)
    blocks = F.coalesce(F.ceil(F.col("count") / rows), F.lit(1)).cast("int")
    split = df.join(large, keys, "left").withColumn("blocks", blocks)
    split = split.withColumn("block", F.pmod(F.xxhash64(F.lit("block"), member), "blocks").cast("int"))
    split = split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    return split.select(*df.columns, "block", *pair)
