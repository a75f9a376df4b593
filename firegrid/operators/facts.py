"""The fact table: fire activity of a cell-day paired with that cell-day's weather.

The join key is (region, grid_lat, grid_lon, date).  Activity is aggregated
before the join, so the detection side shrinks from lines to cell-days and
the hottest cell contributes one row per day.  No broadcast is forced:
weather grows with the number of points, so Spark (with adaptive execution)
picks a broadcast only when the measured side is small.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firegrid.config import CELLS_PER_DEGREE, FACT_COLUMNS, MEASURES, STUDY_START, WINDOW_DAYS
from firegrid.operators.activity import CELL_DAY_KEYS, cell_day_activity
from firegrid.operators.detections import detection_cells, typed_detections
from firegrid.operators.ingest import detection_object_key
from firegrid.operators.weather import combined_weather_days, weather_days


def join_cell_day(activity: DataFrame, days: DataFrame) -> DataFrame:
    """Pair each activity row with every weather day of equal region, cell and date.

    Null keys never match.  A day present in two documents gives two facts;
    activity without weather gives none.
    """
    weather = days.select(*CELL_DAY_KEYS, *MEASURES)
    return project_facts(activity.join(weather, list(CELL_DAY_KEYS), "inner"))


def project_facts(joined: DataFrame) -> DataFrame:
    """The eleven fact columns, in order."""
    return joined.select(*FACT_COLUMNS)


def only_weather_cells(cells: DataFrame, days: DataFrame) -> DataFrame:
    """Detections in grid cells that have weather at all.

    Most detections fall in cells without weather; dropping them before the
    cell-day aggregate removes them from its shuffle.  Spark chooses how to
    join from the measured size of the cell set.
    """
    return cells.join(days.select("region", "grid_lat", "grid_lon").distinct(), ["region", "grid_lat", "grid_lon"], "left_semi")


def build_facts(fire_rows: DataFrame, weather_docs: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """Raw detection lines and weather documents to facts, all regions in one plan."""
    days = weather_days(weather_docs, cells_per_degree)
    cells = only_weather_cells(detection_cells(typed_detections(fire_rows), cells_per_degree), days)
    return join_cell_day(cell_day_activity(cells), days)


def union_regions(frames) -> DataFrame:
    """Union all of per-region fact frames (duplicates kept)."""
    frames = list(frames)
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def facts_without_repeats(
    fire_rows: DataFrame, weather_docs: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Facts after dropping repeated raw lines and combining repeated weather days.

    Lines equal in (object_key, line_no) count once; weather days equal in
    (region, cell, date) become one day whose measures are means of the
    non-null values.  The result has one row per cell-day.
    """
    weather = combined_weather_days(weather_days(weather_docs, cells_per_degree))
    return join_cell_day(_activity_without_repeats(fire_rows, weather, cells_per_degree), weather)


def _activity_without_repeats(fire_rows: DataFrame, days: DataFrame, cells_per_degree: int) -> DataFrame:
    """Activity in cells that have weather, each raw line counted once.

    Repeats are dropped after the cells are known and the text columns gone,
    so that only numbers of the lines that matter are shuffled.
    """
    cells = only_weather_cells(detection_cells(typed_detections(fire_rows), cells_per_degree), days)
    values = [F.first(c).alias(c) for c in ("grid_lat", "grid_lon", "acq_date", "frp")]
    return cell_day_activity(cells.groupBy("object_key", "line_no", "region").agg(*values))


def fire_occurrence_panel(
    fire_rows: DataFrame,
    weather_docs: DataFrame,
    listing: DataFrame,
    start: _dt.date = STUDY_START,
    step_days: int = WINDOW_DAYS,
    cells_per_degree: int = CELLS_PER_DEGREE,
) -> DataFrame:
    """Every cell-day with weather, with fire or known to be free of it.

    A day without activity counts as free of fire (no detections, power 0) only
    if the detection file covering it is stored; otherwise nothing is known and
    the day is left out.  The columns are those of the facts.
    """
    weather = combined_weather_days(weather_days(weather_docs, cells_per_degree))
    activity = _activity_without_repeats(fire_rows, weather, cells_per_degree)
    since = F.datediff("date", F.lit(start))
    window = F.when(since >= 0, F.date_sub("date", since % step_days))
    days = weather.join(activity, list(CELL_DAY_KEYS), "left").withColumn("window_start", window)
    days = days.withColumn("object_key", detection_object_key())
    stored = listing.select("object_key").distinct().withColumn("stored", F.lit(True))
    burnt = F.col("detection_count").isNotNull()
    return (
        days.join(stored, "object_key", "left")
        .where(burnt | F.col("stored"))
        .withColumn("total_frp", F.when(burnt, F.col("total_frp")).otherwise(0.0))
        .withColumn("detection_count", F.coalesce("detection_count", F.lit(0).cast("bigint")))
        .select(*FACT_COLUMNS)
    )


def weather_match_rate(activity: DataFrame, days: DataFrame) -> DataFrame:
    """Per region, how much activity finds weather for its cell and day."""
    weather_keys = (
        days.select(*CELL_DAY_KEYS).where(F.col("date").isNotNull()).distinct().withColumn("matched", F.lit(True))
    )
    flagged = activity.join(weather_keys, list(CELL_DAY_KEYS), "left")
    matched = F.col("matched").isNotNull()
    return (
        flagged.groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("cell_days"),
            F.count(F.when(matched, 1)).alias("matched_cell_days"),
            F.sum("detection_count").alias("detections"),
            F.coalesce(F.sum(F.when(matched, F.col("detection_count"))), F.lit(0)).cast("bigint").alias(
                "matched_detections"
            ),
        )
        .withColumn("match_share", F.col("matched_detections") / F.col("detections"))
    )
