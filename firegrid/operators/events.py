"""Fire events: connected components of neighbouring active cell-days.

Two cell-days of a region are linked when their cells differ by at most one
cell in latitude and longitude and their days by at most one.  Each node has
at most 26 neighbours, so links come from equi-joins against shifted copies
of the nodes (a fixed fan-out, never all pairs of a region).

Components are found in two levels.  First, the lattice is cut into blocks
of ``BLOCK_DAYS`` days by ``BLOCK_CELLS`` x ``BLOCK_CELLS`` cells; a block
holds at most that many cell-days per region however large the data, and a
small union-find labels the components inside each block
(``mapInPandas`` over tasks that each hold whole blocks).  Second, block-local components
that touch across a block border are merged on Spark as connected components
of this much smaller graph.  Labels are node ids, structs ordered by
(date, grid_lat, grid_lon), so a component's final label is its first node.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firegrid.config import CELLS_PER_DEGREE
from firegrid.llm.components import connected_components
from firegrid.operators.activity import complete_keys
from firegrid.session import store

BLOCK_DAYS = 16
BLOCK_CELLS = 16

# Offsets to the 13 neighbours that come "after" a node; the other 13 are their mirror.
FORWARD = tuple(
    (dd, dl, dn)
    for dd in (-1, 0, 1)
    for dl in (-1, 0, 1)
    for dn in (-1, 0, 1)
    if (dd, dl, dn) > (0, 0, 0)
)

_LABEL_SCHEMA = "region string, day int, lat_i double, lon_i double, l_day int, l_lat double, l_lon double"


def _nodes(activity: DataFrame, cells_per_degree: int) -> DataFrame:
    """Nodes with a day number, integer-valued cell indices, an ordered id and a block."""
    n = float(cells_per_degree)
    day = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    lat_i = F.round(F.col("grid_lat") * F.lit(n), 0)
    lon_i = F.round(F.col("grid_lon") * F.lit(n), 0)
    return (
        complete_keys(activity)
        .select("*", day.alias("day"), lat_i.alias("lat_i"), lon_i.alias("lon_i"))
        .withColumn("node", F.struct("day", "lat_i", "lon_i"))
        .withColumn("b_day", F.floor(F.col("day") / BLOCK_DAYS))
        .withColumn("b_lat", F.floor(F.col("lat_i") / BLOCK_CELLS))
        .withColumn("b_lon", F.floor(F.col("lon_i") / BLOCK_CELLS))
    )


def _places(values: np.ndarray) -> np.ndarray:
    """Small whole numbers from 1 on for whole-numbered values: in the same order, and next to each other if they were."""
    found, place = np.unique(values, return_inverse=True, equal_nan=False)
    steps = np.nan_to_num(np.minimum(np.diff(found), 2), nan=2)
    return np.append(1, 1 + np.cumsum(steps)).astype(np.int64)[place]


def _union_find(rows):
    """Label nodes with the smallest node of their component among ``rows``.

    ``rows`` holds whole blocks (possibly several); links are looked up among
    these rows only, so each label is the first node of a part of a true
    component.  Parts that touch across rows of other tasks are merged later.
    """
    import pandas as pd

    day, lat, lon = (_places(rows[c].to_numpy()) for c in ("day", "lat_i", "lon_i"))
    days, lats, lons = (int(places.max()) + 2 for places in (day, lat, lon))
    # One number for each node, ordered as nodes are within a region; neighbours are at fixed distances.
    number = ((pd.factorize(rows["region"])[0] * days + day) * lats + lat) * lons + lon
    order = np.argsort(number, kind="stable")
    number = number[order]
    parent = list(range(len(number)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for dd, da, do in FORWARD:
        wanted = number + (dd * lats + da) * lons + do
        at = np.minimum(np.searchsorted(number, wanted), len(number) - 1)
        linked = np.flatnonzero(number[at] == wanted)
        for i, j in zip(linked.tolist(), at[linked].tolist()):
            ri, rj = find(i), find(j)
            # The smaller node stays the root, so a root is its part's first node.
            parent[max(ri, rj)] = min(ri, rj)
    first = np.empty(len(order), np.int64)
    first[order] = order[[find(i) for i in range(len(order))]]
    labels = rows[["day", "lat_i", "lon_i"]].take(first).set_axis(["l_day", "l_lat", "l_lon"], axis=1)
    return pd.concat([rows[["region", "day", "lat_i", "lon_i"]].reset_index(drop=True), labels.reset_index(drop=True)], axis=1)


_BLOCK_KEY = ["region", "b_day", "b_lat", "b_lon"]


def _label_partition(batches):
    """Union-find over a partition sorted by block, one batch at a time.

    The last block of a batch may continue in the next one, so it is carried
    over; a block is bounded in size, so memory stays bounded too.
    """
    import pandas as pd

    carried = None
    for batch in batches:
        if carried is not None:
            batch = pd.concat([carried, batch], ignore_index=True)
        if batch.empty:
            continue
        last = batch.iloc[-1]
        in_last_block = (batch[_BLOCK_KEY] == last[_BLOCK_KEY]).all(axis=1)
        carried = batch[in_last_block]
        finished = batch[~in_last_block]
        if len(finished):
            yield _union_find(finished)
    if carried is not None and len(carried):
        yield _union_find(carried)


def block_labels(nodes: DataFrame) -> DataFrame:
    """(region, node, local) with local = first node of the node's part within its block.

    Nodes are spread over tasks by block and sorted by block inside each
    task, so a task sees whole blocks; a hot region or cell cannot land in
    one task, because a block is bounded in size.
    """
    labelled = (
        nodes.select("region", "day", "lat_i", "lon_i", *_BLOCK_KEY[1:])
        .repartition(*_BLOCK_KEY)
        .sortWithinPartitions(*_BLOCK_KEY)
        .mapInPandas(_label_partition, _LABEL_SCHEMA)
    )
    return labelled.select(
        "region",
        F.struct("day", "lat_i", "lon_i").alias("node"),
        F.struct(F.col("l_day").alias("day"), F.col("l_lat").alias("lat_i"), F.col("l_lon").alias("lon_i")).alias("local"),
    )


def _border_links(nodes: DataFrame, local: DataFrame) -> DataFrame:
    """Links between block-local components whose nodes touch across a block border."""
    shifts = F.array(*[F.struct(F.lit(a).alias("dd"), F.lit(b).alias("dl"), F.lit(c).alias("dn")) for a, b, c in FORWARD])
    asks = (
        nodes.select("region", "node", "day", "lat_i", "lon_i", "b_day", "b_lat", "b_lon", F.explode(shifts).alias("s"))
        .select(
            "region",
            "node",
            "b_day",
            "b_lat",
            "b_lon",
            (F.col("day") + F.col("s.dd")).alias("day"),
            (F.col("lat_i") + F.col("s.dl")).alias("lat_i"),
            (F.col("lon_i") + F.col("s.dn")).alias("lon_i"),
        )
        .where(
            (F.floor(F.col("day") / BLOCK_DAYS) != F.col("b_day"))
            | (F.floor(F.col("lat_i") / BLOCK_CELLS) != F.col("b_lat"))
            | (F.floor(F.col("lon_i") / BLOCK_CELLS) != F.col("b_lon"))
        )
        .select("region", F.col("node").alias("src_node"), F.struct("day", "lat_i", "lon_i").alias("dst_node"))
    )
    src_local = local.select("region", F.col("node").alias("src_node"), F.col("local").alias("src"))
    dst_local = local.select("region", F.col("node").alias("dst_node"), F.col("local").alias("dst"))
    links = asks.join(dst_local, ["region", "dst_node"]).join(src_local, ["region", "src_node"])
    return links.where(F.col("src") != F.col("dst")).select(*(F.struct("region", F.col(c).alias("node")).alias(c) for c in ("src", "dst")))


def fire_event_clusters(activity: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """Each active cell-day with the first node (date, lat, lon) of its fire event."""
    nodes = store(_nodes(activity, cells_per_degree), "event-nodes")
    local = store(block_labels(nodes), "event-parts")
    merged = connected_components(_border_links(nodes, local)).select(
        "node.region", F.col("node.node").alias("local"), F.col("component.node").alias("merged")
    )
    labels = local.join(merged, ["region", "local"], "left").select(
        "region", "node", F.coalesce("merged", "local").alias("label")
    )
    named = nodes.select("region", "node", "grid_lat", "grid_lon", "date")
    heads = named.select(
        "region",
        F.col("node").alias("label"),
        F.col("date").alias("event_date"),
        F.col("grid_lat").alias("event_lat"),
        F.col("grid_lon").alias("event_lon"),
    )
    return (
        named.join(labels, ["region", "node"])
        .join(heads, ["region", "label"])
        .select("region", "grid_lat", "grid_lon", "date", "event_date", "event_lat", "event_lon")
    )


def fire_event_summary(activity: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """Size, duration and power of each fire event."""
    clusters = fire_event_clusters(activity, cells_per_degree)
    measures = complete_keys(activity).select("region", "grid_lat", "grid_lon", "date", "detection_count", "total_frp")
    return (
        clusters.join(measures, ["region", "grid_lat", "grid_lon", "date"])
        .groupBy("region", "event_date", "event_lat", "event_lon")
        .agg(
            F.count(F.lit(1)).alias("cell_days"),
            F.countDistinct("grid_lat", "grid_lon").alias("cells"),
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.sum("detection_count").alias("detections"),
            F.sum("total_frp").alias("total_frp"),
        )
    )


def fire_event_daily_growth(activity: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """How each fire event spreads: cells reached for the first time and power released so far, by day."""
    event = ["region", "event_date", "event_lat", "event_lon"]
    power = complete_keys(activity).select("region", "grid_lat", "grid_lon", "date", "total_frp")
    cells = fire_event_clusters(activity, cells_per_degree).join(power, ["region", "grid_lat", "grid_lon", "date"])
    reached = F.min("date").over(Window.partitionBy(*event, "grid_lat", "grid_lon"))
    daily = (
        cells.withColumn("reached", reached)
        .groupBy(*event, "date")
        .agg(F.count(F.when(F.col("date") == F.col("reached"), 1)).alias("new_cells"), F.sum("total_frp").alias("frp"))
    )
    # An event has one row a day here, so its window stays short however many cells burn.
    so_far = F.sum("frp").over(Window.partitionBy(*event).orderBy("date"))
    return daily.select(*event, "date", "new_cells", so_far.alias("cumulative_frp"))


def event_weather_summary(clusters: DataFrame, facts: DataFrame) -> DataFrame:
    """Weather under each fire event: its cell-days that have weather and their mean measures.

    ``clusters`` is the output of ``fire_event_clusters``; ``facts`` the fact
    table.  Every event appears; ``weather_rows`` counts its fact rows (a
    cell-day with weather from two documents counts twice) and the means are
    over non-null values of those rows, null when the event has none.
    """
    from firegrid.config import MEASURES
    from firegrid.functions.parsing import nan_to_null

    keys = ["region", "grid_lat", "grid_lon", "date"]
    weather = facts.select(*keys, *MEASURES, F.lit(1).alias("has_weather"))
    return (
        clusters.join(weather, keys, "left")
        .groupBy("region", "event_date", "event_lat", "event_lon")
        .agg(
            F.countDistinct(F.struct(*keys[1:])).alias("cell_days"),
            F.count("has_weather").alias("weather_rows"),
            *[F.avg(nan_to_null(m)).alias(f"mean_{m}") for m in MEASURES],
        )
    )
