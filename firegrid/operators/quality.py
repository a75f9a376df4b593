"""Data-quality reports on landed detection files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firegrid.functions.parsing import parse_iso_date, region_of_key, window_start_of_key
from firegrid.operators.detections import failed_check


def detection_file_profile(fire_rows: DataFrame, window_days: int = 5) -> DataFrame:
    """Per file: rows, distinct lines, repeats, invalid rows, off-window rows, day range.

    Distinct lines are counted exactly; Spark deduplicates (file, line)
    pairs in a first aggregate, so a large file is spread over many tasks.
    """
    checked = failed_check(fire_rows)
    day = parse_iso_date("acq_date")
    start = window_start_of_key("object_key")
    offset = F.datediff(day, start)
    off_window = day.isNotNull() & ((offset < 0) | (offset > window_days - 1))
    profile = checked.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("line_no").alias("distinct_lines"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("invalid_rows"),
        F.count(F.when(off_window, 1)).alias("off_window_rows"),
        F.min(day).alias("min_date"),
        F.max(day).alias("max_date"),
    )
    return profile.select(
        "object_key",
        region_of_key("object_key").alias("region"),
        window_start_of_key("object_key").alias("window_start"),
        "rows",
        "distinct_lines",
        (F.col("rows") - F.col("distinct_lines")).alias("repeated_rows"),
        "invalid_rows",
        "off_window_rows",
        "min_date",
        "max_date",
    )


def repeated_detection_rows(fire_rows: DataFrame) -> DataFrame:
    """(object_key, line_no) pairs read more than once, with the number of copies."""
    return (
        fire_rows.groupBy("object_key", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


IDENTITY = ("latitude", "longitude", "acq_date", "acq_time", "satellite")


def cross_file_duplicates(fire_rows: DataFrame) -> DataFrame:
    """Detections (raw identity text) found under more than one file."""
    known = F.lit(True)
    for c in IDENTITY:
        known = known & F.col(c).isNotNull()
    return (
        fire_rows.where(known)
        .groupBy(*IDENTITY)
        .agg(
            F.countDistinct("object_key").alias("files"),
            F.min("object_key").alias("first_key"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("files") > 1)
    )
