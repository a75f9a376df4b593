"""Typing, gridding, validation and selection of raw detection lines.

All work is narrow (per-row expressions) except where noted, so the scan,
parsing and snapping run in one whole-stage-generated stage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firegrid.config import CELLS_PER_DEGREE, STUDY_END, STUDY_START
from firegrid.functions.grid import snap
from firegrid.functions.parsing import parse_iso_date, parse_number, region_of_key, window_start_of_key
from firegrid.operators.regions import boxes_containing
from firegrid.plans.broadcast import broadcast_if_small

TYPED_COLUMNS = ("object_key", "line_no", "region", "latitude", "longitude", "acq_date", "frp")


def typed_detections(fire_rows: DataFrame) -> DataFrame:
    """Raw lines as typed rows; malformed text becomes null, repeats are kept.

    region comes from the key's folder; coordinates and FRP are read as
    finite decimal numbers after trimming spaces and tabs; the day must be
    exactly yyyy-mm-dd.
    """
    return fire_rows.select(
        "object_key",
        "line_no",
        region_of_key("object_key").alias("region"),
        parse_number("latitude").alias("latitude"),
        parse_number("longitude").alias("longitude"),
        parse_iso_date("acq_date").alias("acq_date"),
        parse_number("frp").alias("frp"),
    )


def detection_cells(typed: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """Typed detections plus the centre of their grid cell."""
    return typed.withColumn("grid_lat", snap("latitude", cells_per_degree)).withColumn(
        "grid_lon", snap("longitude", cells_per_degree)
    )


def _validation_checks():
    """Validation checks in the order they are applied: (reason, raw field, failing
    condition on the parsed columns _lat, _lon, _day and _frp)."""
    return (
        ("bad_latitude", "latitude", F.col("_lat").isNull() | (F.abs(F.col("_lat")) > 90)),
        ("bad_longitude", "longitude", F.col("_lon").isNull() | (F.abs(F.col("_lon")) > 180)),
        ("bad_date", "acq_date", F.col("_day").isNull()),
        ("bad_frp", "frp", F.col("frp").isNotNull() & (F.col("_frp").isNull() | (F.col("_frp") < 0))),
    )


def _parsed(fire_rows: DataFrame) -> DataFrame:
    """Raw rows plus each field parsed once."""
    return fire_rows.select(
        "*",
        parse_number("latitude").alias("_lat"),
        parse_number("longitude").alias("_lon"),
        parse_iso_date("acq_date").alias("_day"),
        parse_number("frp").alias("_frp"),
    )


def _with_reason(parsed: DataFrame) -> DataFrame:
    reason = F.lit(None).cast("string")
    raw = F.lit(None).cast("string")
    for name, field, failing in reversed(_validation_checks()):
        reason = F.when(failing, F.lit(name)).otherwise(reason)
        raw = F.when(failing, F.col(field)).otherwise(raw)
    return parsed.withColumn("reason", reason).withColumn("raw_value", raw)


def failed_check(fire_rows: DataFrame) -> DataFrame:
    """Raw rows with ``reason`` (first failing check, null if none) and its ``raw_value``."""
    return _with_reason(_parsed(fire_rows)).drop("_lat", "_lon", "_day", "_frp")


def checked_detections(fire_rows: DataFrame) -> DataFrame:
    """Every raw row once: typed, and with ``reason`` and ``raw_value`` of the first check it fails (null if none)."""
    return _with_reason(_parsed(fire_rows)).select(
        "object_key",
        "line_no",
        region_of_key("object_key").alias("region"),
        F.col("_lat").alias("latitude"),
        F.col("_lon").alias("longitude"),
        F.col("_day").alias("acq_date"),
        F.col("_frp").alias("frp"),
        "reason",
        "raw_value",
    )


def _passing_rows(fire_rows: DataFrame) -> DataFrame:
    passing = F.lit(True)
    for _, _, failing in _validation_checks():
        passing = passing & ~failing
    return _parsed(fire_rows).where(passing)


def validated_detections(fire_rows: DataFrame) -> DataFrame:
    """Typed rows of the raw lines that pass every validation check."""
    return _passing_rows(fire_rows).select(
        "object_key",
        "line_no",
        region_of_key("object_key").alias("region"),
        F.col("_lat").alias("latitude"),
        F.col("_lon").alias("longitude"),
        F.col("_day").alias("acq_date"),
        F.col("_frp").alias("frp"),
    )


def detection_observations(fire_rows: DataFrame) -> DataFrame:
    """Every column of the raw lines that pass validation, typed, each observation once.

    ``acquired_at`` is the day at the time hhmm in UTC, null if that is no time.
    """
    time = F.when(F.col("acq_time").rlike(r"^([01][0-9]|2[0-3])[0-5][0-9]\z"), F.col("acq_time"))
    minutes = F.substring(time, 1, 2).cast("long") * 60 + F.substring(time, 3, 2).cast("long")
    typed = _passing_rows(fire_rows).select(
        region_of_key("object_key").alias("region"),
        "object_key",
        "line_no",
        F.col("_lat").alias("latitude"),
        F.col("_lon").alias("longitude"),
        F.col("_day").alias("acq_date"),
        F.timestamp_seconds(F.unix_date("_day").cast("long") * 86_400 + minutes * 60).alias("acquired_at"),
        *("satellite", "instrument", "confidence", "version", "daynight"),
        *(parse_number(c).alias(c) for c in ("bright_ti4", "bright_ti5", "scan", "track")),
        F.col("_frp").alias("frp"),
    )
    return one_per_observation(typed)


def one_per_observation(typed: DataFrame) -> DataFrame:
    """The row with the smallest key and line of each observation: one place, time and satellite in a region.

    Rows that lack one of these merge only with copies of the same line.
    Partial minima leave one row per observation and task to shuffle.
    """
    same = ("region", "latitude", "longitude", "acquired_at", "satellite")
    whole = F.lit(True)
    for column in same:
        whole = whole & F.col(column).isNotNull()
    line = F.when(~whole, F.struct("object_key", "line_no")).alias("line")
    # The grouping columns are alike in a group, so they are not carried a second time.
    rest = [c for c in typed.columns if c not in ("object_key", "line_no", *same)]
    first = F.min(F.struct("object_key", "line_no", *rest)).alias("first")
    found = typed.groupBy(*same, line).agg(first)
    return found.select(*(F.col(c) if c in same else F.col("first")[c].alias(c) for c in typed.columns))


def late_detections(typed: DataFrame, window_days: int = 5) -> DataFrame:
    """Rows whose day lies outside the window of the file they arrived in."""
    start = window_start_of_key("object_key")
    offset = F.datediff(F.col("acq_date"), start)
    return (
        typed.where(F.col("acq_date").isNotNull())
        .select("object_key", "line_no", start.alias("window_start"), "acq_date", offset.alias("days_from_window"))
        .where((F.col("days_from_window") < 0) | (F.col("days_from_window") > window_days - 1))
    )


def select_detections(
    typed: DataFrame,
    catalog: DataFrame,
    start: _dt.date = STUDY_START,
    end: _dt.date = STUDY_END,
) -> DataFrame:
    """Detections inside a region's box (bounds inclusive) and the study period.

    The region is assigned by position: a point in two boxes appears twice,
    a point in none is dropped.  The box match is a range join; it runs as an
    equi-join on one-degree tiles (see ``boxes_containing``), never as a
    nested loop over all points and boxes.
    """
    points = typed.where(
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & F.col("acq_date").between(F.lit(start), F.lit(end))
    ).drop("region")
    matched = boxes_containing(points, catalog)
    return matched.select("object_key", "line_no", "latitude", "longitude", "acq_date", "frp", "region")


def out_of_box_detections(typed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows lying outside the box of their own folder's region, with the box they lie in.

    ``box_region`` is the smallest region name whose box holds the point,
    null if none.  The lookup runs once per distinct point, not per row.
    """
    points = typed.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    own = catalog.select(
        F.col("region").alias("own_region"),
        F.col("min_lat").alias("own_min_lat"),
        F.col("max_lat").alias("own_max_lat"),
        F.col("min_lon").alias("own_min_lon"),
        F.col("max_lon").alias("own_max_lon"),
    )
    inside_own = F.col("latitude").between(F.col("own_min_lat"), F.col("own_max_lat")) & F.col(
        "longitude"
    ).between(F.col("own_min_lon"), F.col("own_max_lon"))
    # The catalog is configuration-sized; broadcasting it keeps a hot region
    # from being shuffled into one task.
    own = broadcast_if_small(own, 1_000_000)
    outside = (
        points.join(own, points["region"] == own["own_region"], "left")
        .where(F.col("own_region").isNull() | ~inside_own)
        .select("object_key", "line_no", "region", "latitude", "longitude")
    )
    distinct_points = outside.select("latitude", "longitude").distinct()
    containing = (
        boxes_containing(distinct_points, catalog)
        .groupBy("latitude", "longitude")
        .agg(F.min("region").alias("box_region"))
    )
    return outside.join(containing, ["latitude", "longitude"], "left").select(
        "object_key", "line_no", "region", "latitude", "longitude", "box_region"
    )
