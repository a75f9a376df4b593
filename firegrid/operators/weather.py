"""Unnesting, selection and profiling of weather documents.

A document holds one point's daily series as six parallel lists.  Unnesting
is a generator (``posexplode`` of ``arrays_zip``) and stays narrow: no
shuffle, whatever the number of documents.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firegrid.config import CELLS_PER_DEGREE, MEASURES, STUDY_END, STUDY_START, WEATHER_VARIABLES
from firegrid.functions.grid import snap
from firegrid.functions.parsing import parse_iso_date, region_of_key
from firegrid.plans.broadcast import broadcast_if_small

LIST_NAMES = ("time",) + tuple(source for source, _ in WEATHER_VARIABLES)

WEATHER_DAY_COLUMNS = (
    "object_key",
    "region",
    "day_index",
    "latitude",
    "longitude",
    "grid_lat",
    "grid_lon",
    "date",
) + MEASURES


def zip_daily(docs: DataFrame) -> DataFrame:
    """Align a document's six daily lists by position into one array of day structs.

    Documents with a null ``daily`` or any null list are left out; a shorter
    list gives null at the missing positions.
    """
    complete = F.col("daily").isNotNull()
    for name in LIST_NAMES:
        complete = complete & F.col(f"daily.{name}").isNotNull()
    zipped = F.arrays_zip(*[F.col(f"daily.{name}").alias(name) for name in LIST_NAMES])
    return docs.where(complete).select("object_key", "latitude", "longitude", zipped.alias("days"))


def weather_days(docs: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """One row per document, point and day, with five measures and the point's cell.

    Documents with a null ``daily`` or any null list give no rows (error
    documents among them).  Lists are aligned by position; a shorter list
    gives null at the missing positions.  Nothing is dropped as a duplicate.
    """
    exploded = zip_daily(docs).select(
        "object_key", "latitude", "longitude", F.posexplode("days").alias("pos", "day")
    )
    return exploded.select(
        "object_key",
        region_of_key("object_key").alias("region"),
        (F.col("pos") + 1).alias("day_index"),
        "latitude",
        "longitude",
        snap("latitude", cells_per_degree).alias("grid_lat"),
        snap("longitude", cells_per_degree).alias("grid_lon"),
        parse_iso_date(F.col("day.time")).alias("date"),
        *[F.col(f"day.{source}").alias(target) for source, target in WEATHER_VARIABLES],
    )


def select_weather(
    days: DataFrame,
    catalog: DataFrame,
    start: _dt.date = STUDY_START,
    end: _dt.date = STUDY_END,
    cells_per_degree: int = CELLS_PER_DEGREE,
) -> DataFrame:
    """Weather days of each region's own point cell within the study period."""
    point_cells = catalog.select(
        "region",
        snap("lat", cells_per_degree).alias("grid_lat"),
        snap("lon", cells_per_degree).alias("grid_lon"),
    )
    return (
        days.where(F.col("date").between(F.lit(start), F.lit(end)))
        .join(broadcast_if_small(point_cells, 1_000_000), ["region", "grid_lat", "grid_lon"], "left_semi")
        .select("region", "latitude", "longitude", "date", *MEASURES)
    )


def region_weather_coverage(
    days: DataFrame, regions: DataFrame, catalog: DataFrame, start: _dt.date = STUDY_START, end: _dt.date = STUDY_END
) -> DataFrame:
    """Per region and year, the share of the study's days with weather at the region's own point.

    A day counts once however many documents deliver it.  Every region has a
    row for every year of the period.
    """
    found = select_weather(days, catalog, start, end).groupBy("region", F.year("date").alias("year"))
    found = found.agg(F.countDistinct("date").alias("weather_days"))
    years = regions.select("region").distinct().withColumn("year", F.explode(F.sequence(F.lit(start.year), F.lit(end.year))))
    first = F.greatest(F.make_date("year", F.lit(1), F.lit(1)), F.lit(start))
    last = F.least(F.make_date("year", F.lit(12), F.lit(31)), F.lit(end))
    return (
        years.join(found, ["region", "year"], "left")
        .withColumn("days", F.datediff(last, first) + 1)
        .withColumn("weather_days", F.coalesce("weather_days", F.lit(0).cast("bigint")))
        .select("region", "year", "days", "weather_days", (F.col("weather_days") / F.col("days")).alias("share"))
    )


def combined_weather_days(days: DataFrame) -> DataFrame:
    """One row per (region, cell, date): each measure the mean of its non-null values.

    Days delivered by several documents (overlapping periods, repeated
    documents) collapse into one.  Rows with a null date are left out.
    """
    return (
        days.where(F.col("date").isNotNull())
        .groupBy("region", "grid_lat", "grid_lon", "date")
        .agg(*[F.avg(m).alias(m) for m in MEASURES])
    )


def weather_point_catalog(days: DataFrame) -> DataFrame:
    """Every weather point with its cell, covered period and missing days inside it."""
    return (
        days.where(F.col("date").isNotNull())
        .groupBy("region", "latitude", "longitude")
        .agg(
            F.min("grid_lat").alias("grid_lat"),
            F.min("grid_lon").alias("grid_lon"),
            F.countDistinct("object_key").alias("n_docs"),
            F.countDistinct("date").alias("n_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .withColumn(
            "missing_days",
            (F.datediff("last_date", "first_date") + 1 - F.col("n_days")).cast("bigint"),
        )
        .select(
            "region", "latitude", "longitude", "grid_lat", "grid_lon", "n_docs", "n_days",
            "first_date", "last_date", "missing_days",
        )
    )


def overlapping_weather_days(days: DataFrame) -> DataFrame:
    """Cell-days delivered more than once, and whether the copies disagree."""
    conflicting = F.lit(False)
    for m in MEASURES:
        conflicting = conflicting | F.coalesce(F.min(m) != F.max(m), F.lit(False))
    return (
        days.where(F.col("date").isNotNull())
        .groupBy("region", "grid_lat", "grid_lon", "date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("object_key").alias("docs"),
            conflicting.alias("conflicting"),
        )
        .where(F.col("rows") > 1)
    )


def weather_doc_profile(docs: DataFrame) -> DataFrame:
    """Per stored document: error state, null or ragged lists, null values, day range."""
    lists = [F.col(f"daily.{name}") for name in LIST_NAMES]
    daily_null = F.col("daily").isNull()
    null_lists = sum((F.when(col.isNull(), 1).otherwise(0) for col in lists), F.lit(0))
    sizes = F.filter(F.array(*[F.when(col.isNotNull(), F.size(col)) for col in lists]), lambda s: s.isNotNull())
    ragged = F.coalesce(F.array_max(sizes) != F.array_min(sizes), F.lit(False))
    null_values = sum(
        (
            F.when(
                F.col(f"daily.{name}").isNotNull(),
                F.size(F.filter(F.col(f"daily.{name}"), lambda x: x.isNull())),
            ).otherwise(F.lit(0))
            for name in LIST_NAMES[1:]
        ),
        F.lit(0),
    )
    time = F.col("daily.time")
    n_time = F.when(time.isNotNull(), F.size(time)).otherwise(F.lit(0))
    first_day = F.when(n_time > 0, parse_iso_date(F.try_element_at(time, F.lit(1))))
    last_day = F.when(n_time > 0, parse_iso_date(F.try_element_at(time, F.size(time))))
    return docs.select(
        "object_key",
        region_of_key("object_key").alias("region"),
        F.coalesce(F.col("error"), F.lit(False)).alias("is_error"),
        daily_null.alias("daily_null"),
        F.when(daily_null, F.lit(6)).otherwise(null_lists).cast("int").alias("null_lists"),
        n_time.cast("int").alias("n_time"),
        F.when(daily_null, F.lit(False)).otherwise(ragged).alias("ragged"),
        null_values.cast("bigint").alias("null_values"),
        first_day.alias("first_day"),
        last_day.alias("last_day"),
    )
