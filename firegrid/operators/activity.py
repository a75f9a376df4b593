"""Fire activity per cell-day and its roll-ups.

Every aggregate here is algebraic (count, sum, min, max), so Spark runs a
partial aggregate before the shuffle: a hot cell or a hot file holding a
large share of all rows collapses to one row per task before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_DAY_KEYS = ("region", "grid_lat", "grid_lon", "date")


def cell_day_activity(cells: DataFrame) -> DataFrame:
    """Detections and summed FRP per region, grid cell and day.

    Null keys form their own groups.  ``detection_count`` counts every row
    (repeats and null FRP included); ``total_frp`` sums non-null FRP and is
    null when there is none.
    """
    return (
        cells.groupBy("region", "grid_lat", "grid_lon", F.col("acq_date").alias("date"))
        .agg(F.count(F.lit(1)).alias("detection_count"), F.sum("frp").alias("total_frp"))
        .select(*CELL_DAY_KEYS, "detection_count", "total_frp")
    )


def complete_keys(activity: DataFrame) -> DataFrame:
    """Activity rows whose region, cell and date are all known."""
    cond = F.lit(True)
    for key in CELL_DAY_KEYS:
        cond = cond & F.col(key).isNotNull()
    return activity.where(cond)


def cell_activity_totals(activity: DataFrame) -> DataFrame:
    """All-time activity per grid cell: active days, detections, power, first and last day."""
    return (
        complete_keys(activity)
        .groupBy("region", "grid_lat", "grid_lon")
        .agg(
            F.count(F.lit(1)).alias("active_days"),
            F.sum("detection_count").alias("detections"),
            F.sum("total_frp").alias("total_frp"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def _cell_key():
    """A cell as one value, null when either coordinate is unknown."""
    return F.when(
        F.col("grid_lat").isNotNull() & F.col("grid_lon").isNotNull(),
        F.struct("grid_lat", "grid_lon"),
    )


def daily_region_activity(cells: DataFrame) -> DataFrame:
    """Per region and day: detections, power, active cells and the strongest detection."""
    return (
        cells.where(F.col("acq_date").isNotNull())
        .groupBy("region", F.col("acq_date").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("detections"),
            F.sum("frp").alias("total_frp"),
            F.countDistinct(_cell_key()).alias("active_cells"),
            F.max("frp").alias("max_frp"),
        )
    )


def monthly_fire_climatology(typed: DataFrame) -> DataFrame:
    """Fire-season profile per region and calendar month over all years."""
    days = (
        typed.where(F.col("acq_date").isNotNull())
        .groupBy("region", "acq_date")
        .agg(F.count(F.lit(1)).alias("detections"), F.sum("frp").alias("total_frp"))
    )
    return days.groupBy("region", F.month("acq_date").alias("month")).agg(
        F.sum("detections").alias("detections"),
        F.sum("total_frp").alias("total_frp"),
        F.count(F.lit(1)).alias("active_days"),
        F.countDistinct(F.year("acq_date")).alias("years"),
    )


def annual_region_trend(cells: DataFrame) -> DataFrame:
    """Year-by-year activity per region with the change from the previous calendar year."""
    # Distinct counts copy their input, so they run over cell-days and not over single detections.
    cell_days = cell_day_activity(cells.where(F.col("acq_date").isNotNull()))
    yearly = cell_days.groupBy("region", F.year("date").alias("year")).agg(
        F.sum("detection_count").alias("detections"),
        F.sum("total_frp").alias("total_frp"),
        F.countDistinct(_cell_key()).alias("active_cells"),
        F.countDistinct("date").alias("active_days"),
    )
    # One row per region and year: the window holds a handful of rows per region.
    by_year = Window.partitionBy("region").orderBy("year")
    previous_year = F.lag("year").over(by_year)
    previous_detections = F.lag("detections").over(by_year)
    return yearly.withColumn(
        "detections_change",
        F.when(previous_year == F.col("year") - 1, F.col("detections") - previous_detections),
    )


def top_cell_days(activity: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most intense cell-days of each region by total FRP.

    Order: total_frp desc, detection_count desc, then date, grid_lat,
    grid_lon ascending.  ``row_number() <= k`` lets Spark keep only the
    top ``k`` per region inside each task before the shuffle, so a region's
    cell-days are never gathered in one place.
    """
    ranked = Window.partitionBy("region").orderBy(
        F.desc("total_frp"), F.desc("detection_count"), "date", "grid_lat", "grid_lon"
    )
    return (
        complete_keys(activity)
        .where(F.col("total_frp").isNotNull())
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("region", "rank", "grid_lat", "grid_lon", "date", "detection_count", "total_frp")
    )
