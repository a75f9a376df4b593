"""Jobs over the stored weather documents of a study folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firegrid.operators import weather as weather_ops
from firegrid.operators.regions import region_catalog
from firegrid.sources.tables import read_regions, read_weather_docs


def weather_days(spark: SparkSession, root: str) -> DataFrame:
    """One row per weather point and day with five measures and the point's cell."""
    return weather_ops.weather_days(read_weather_docs(spark, root))


def select_weather(spark: SparkSession, root: str) -> DataFrame:
    """Weather days of each region's own point cell within the study period."""
    catalog = region_catalog(read_regions(spark, root))
    return weather_ops.select_weather(weather_days(spark, root), catalog)


def weather_point_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every weather point with its cell, period covered and missing days."""
    return weather_ops.weather_point_catalog(weather_days(spark, root))


def overlapping_weather_days(spark: SparkSession, root: str) -> DataFrame:
    """Weather days delivered more than once for the same cell."""
    return weather_ops.overlapping_weather_days(weather_days(spark, root))


def region_weather_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of days with weather at each region's own point, by year."""
    regions = read_regions(spark, root)
    return weather_ops.region_weather_coverage(weather_days(spark, root), regions, region_catalog(regions))


def weather_doc_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per stored document: error state, null or ragged lists, null values, day range."""
    return weather_ops.weather_doc_profile(read_weather_docs(spark, root))
