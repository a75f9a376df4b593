"""Planning and bookkeeping of downloads.

Requests are planned as DataFrames (regions x windows), the store is checked
with one listing and an anti join instead of one probe per object, and
download attempts are summarised per key.  Fetching and storing bodies are
in ``firegrid.sources.http`` and ``firegrid.sources.landing``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firegrid.config import (
    FIRE_API_BASE,
    FIRE_SOURCE,
    KEY_PLACEHOLDER,
    STUDY_END,
    STUDY_START,
    WEATHER_API_BASE,
    WEATHER_VARIABLES,
    WINDOW_DAYS,
)
from firegrid.functions.parsing import region_of_key
from firegrid.functions.text import error_excerpt, looks_like_error


def request_windows(
    regions: DataFrame,
    start: _dt.date = STUDY_START,
    end: _dt.date = STUDY_END,
    step_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Every region with every window start ``start + k * step`` on or before ``end``.

    ``window_end`` is the start plus ``step - 1`` days and is not clipped.
    The window list is generated per region row (a generator, no cross join).
    """
    if start > end:
        starts = F.array().cast("array<date>")
    else:
        starts = F.sequence(F.lit(start), F.lit(end), F.expr(f"INTERVAL {int(step_days)} DAYS"))
    return regions.select("*", F.explode(starts).alias("window_start")).withColumn(
        "window_end", F.date_add("window_start", int(step_days) - 1)
    )


def detection_object_key(region="region", window_start="window_start"):
    return F.concat(
        F.lit("detections/"), F.col(region), F.lit("/"), F.date_format(F.col(window_start), "yyyy-MM-dd"), F.lit(".csv")
    )


def detection_manifest(
    regions: DataFrame,
    start: _dt.date = STUDY_START,
    end: _dt.date = STUDY_END,
    step_days: int = WINDOW_DAYS,
    source: str = FIRE_SOURCE,
    base_url: str = FIRE_API_BASE,
) -> DataFrame:
    """One detection request per region and window, with its URL and object key.

    URL path: key placeholder, sensor, box (spaces removed), day range, start date.
    """
    windows = request_windows(regions, start, end, step_days)
    url = F.concat(
        F.lit(f"{base_url}/{KEY_PLACEHOLDER}/{source}/"),
        F.regexp_replace("bbox", " ", ""),
        F.lit(f"/{int(step_days)}/"),
        F.date_format("window_start", "yyyy-MM-dd"),
    )
    return windows.select("region", "window_start", url.alias("url"), detection_object_key().alias("object_key"))


def _plain_decimal(column):
    """Shortest decimal text that reads back as the same double, with at least one decimal.

    Spark writes very small and very large doubles in scientific notation;
    those are spelled out through an exact decimal and trimmed.
    """
    text = column.cast("string")
    spelled = F.regexp_replace(column.try_cast("decimal(38,18)").cast("string"), r"0+$", "")
    plain = F.when(text.contains("E"), F.coalesce(spelled, text)).otherwise(text)
    return F.when(plain.rlike(r"^-?[0-9]+\.?$"), F.concat(F.regexp_replace(plain, r"\.$", ""), F.lit(".0"))).otherwise(
        plain
    )


def weather_manifest(
    regions: DataFrame,
    start: _dt.date = STUDY_START,
    end: _dt.date = STUDY_END,
    variables: Sequence[str] = tuple(source for source, _ in WEATHER_VARIABLES),
    base_url: str = WEATHER_API_BASE,
) -> DataFrame:
    """One weather request per region point for the whole period, in local time."""
    period = f"{start.isoformat()}_to_{end.isoformat()}"
    url = F.concat(
        F.lit(f"{base_url}?latitude="),
        _plain_decimal(F.col("point_lat")),
        F.lit("&longitude="),
        _plain_decimal(F.col("point_lon")),
        F.lit(f"&start_date={start.isoformat()}&end_date={end.isoformat()}&daily={','.join(variables)}&timezone=auto"),
    )
    key = F.concat(F.lit("weather/"), F.col("region"), F.lit(f"/{period}.json"))
    return regions.select("region", url.alias("url"), key.alias("object_key"))


def missing_weather_manifest(
    activity: DataFrame,
    days: DataFrame,
    start: _dt.date = STUDY_START,
    end: _dt.date = STUDY_END,
    variables: Sequence[str] = tuple(source for source, _ in WEATHER_VARIABLES),
    base_url: str = WEATHER_API_BASE,
) -> DataFrame:
    """One weather request per cell and calendar year with fire days that have no weather.

    ``fire_days`` counts these days.  ``activity`` has one row per cell-day;
    positions off the globe and days outside the period are passed over.  The
    request covers the year as far as the period goes.
    """
    on = ["region", "grid_lat", "grid_lon", "date"]
    known = F.col("region").isNotNull() & F.col("grid_lat").between(-90, 90) & F.col("grid_lon").between(-180, 180)
    lacking = activity.where(known & F.col("date").between(F.lit(start), F.lit(end))).join(days.select(*on), on, "left_anti")
    years = lacking.groupBy("region", "grid_lat", "grid_lon", F.year("date").alias("year")).agg(F.count("date").alias("fire_days"))
    first = F.greatest(F.make_date("year", F.lit(1), F.lit(1)), F.lit(start)).cast("string")
    last = F.least(F.make_date("year", F.lit(12), F.lit(31)), F.lit(end)).cast("string")
    # Adding zero turns a negative zero into a plain one.
    lat, lon = (F.format_string("%.2f", F.col(c) + F.lit(0.0)) for c in ("grid_lat", "grid_lon"))
    place = F.concat(F.lit(f"{base_url}?latitude="), lat, F.lit("&longitude="), lon)
    period = F.concat(F.lit("&start_date="), first, F.lit("&end_date="), last)
    url = F.concat(place, period, F.lit(f"&daily={','.join(variables)}&timezone=auto"))
    key = F.format_string("weather/%s/p%s_%s/%s_to_%s.json", "region", lat, lon, first, last)
    return years.select("region", "grid_lat", "grid_lon", "year", "fire_days", url.alias("url"), key.alias("object_key"))


def pending_requests(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Requests whose object key is not stored yet (exact, case-sensitive match)."""
    return manifest.join(listing.select("object_key"), "object_key", "left_anti")


def flag_error_payloads(payloads: DataFrame) -> DataFrame:
    """Adds ``is_error`` and ``error_excerpt`` to each payload row."""
    flagged = payloads.withColumn("is_error", looks_like_error("body"))
    return flagged.withColumn("error_excerpt", error_excerpt("body", "is_error"))


def good_attempt():
    """Status 200 with a body that does not look like an error."""
    return (F.col("status") == 200) & ~looks_like_error("body")


def attempt_summary(attempts: DataFrame) -> DataFrame:
    """Per object key: attempts, last status, flagged attempts, landing decision.

    Attempts are ordered by fetched_at, then request_id.  All summaries are
    max/min over ordered structs, so a key retried many times costs one row
    per task before the shuffle.
    """
    order = F.struct("fetched_at", "request_id")
    good = good_attempt()
    flagged = looks_like_error("body")
    latest = F.max(F.struct(order.alias("o"), F.col("status").alias("status")))
    latest_good = F.max(F.when(good, F.struct(order.alias("o"), F.col("request_id").alias("request_id"))))
    latest_flagged = F.max(
        F.when(flagged, F.struct(order.alias("o"), F.substring("body", 1, 300).alias("excerpt")))
    )
    return attempts.groupBy("object_key").agg(
        F.count("request_id").alias("attempts"),
        latest.getField("status").alias("last_status"),
        F.count(F.when(flagged, 1)).alias("flagged_attempts"),
        F.coalesce(F.max(good), F.lit(False)).alias("landed"),
        latest_good.getField("request_id").alias("landed_request_id"),
        latest_flagged.getField("excerpt").alias("error_excerpt"),
    )


def choose_landed(responses: DataFrame) -> DataFrame:
    """Per key, the latest good attempt (by fetched_at, then request_id) with its body."""
    good = responses.where(good_attempt())
    latest = Window.partitionBy("object_key").orderBy(F.desc("fetched_at"), F.desc("request_id"))
    return (
        good.withColumn("pick", F.row_number().over(latest))
        .where(F.col("pick") == 1)
        .select(
            "object_key",
            region_of_key("object_key").alias("region"),
            "request_id",
            "fetched_at",
            "body",
        )
    )


def proper_detection_keys(regions: DataFrame, start=STUDY_START, end=STUDY_END, step_days=WINDOW_DAYS) -> DataFrame:
    """Every key a detection file may have: one per region and window start."""
    return request_windows(regions.select("region"), start, end, step_days).select(
        "region", "window_start", detection_object_key().alias("object_key")
    )


def unexpected_landed_objects(listing: DataFrame, regions: DataFrame) -> DataFrame:
    """Stored objects that are not proper detection files (strays, markers, temporaries)."""
    proper = proper_detection_keys(regions).select("object_key")
    return listing.join(proper, "object_key", "left_anti").select("object_key", "size_bytes", "last_modified")


def landing_coverage(listing: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region: expected, stored and pending windows, first gap and stored bytes."""
    expected = proper_detection_keys(regions)
    joined = expected.join(listing.select("object_key", "size_bytes"), "object_key", "left")
    stored = F.col("size_bytes").isNotNull()
    return joined.groupBy("region").agg(
        F.count(F.lit(1)).alias("expected_windows"),
        F.count(F.when(stored, 1)).alias("stored_windows"),
        F.count(F.when(~stored, 1)).alias("pending_windows"),
        F.min(F.when(~stored, F.col("window_start"))).alias("first_pending_start"),
        F.coalesce(F.sum(F.when(stored, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("stored_bytes"),
    )
