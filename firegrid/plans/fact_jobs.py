"""Jobs that build, store and enrich the fact table from a study folder.

Each job takes the Spark session and the folder holding the stored tables
(``fire_rows``, ``weather_docs``, ``regions``, ...) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firegrid.operators import facts as fact_ops
from firegrid.operators.activity import cell_day_activity
from firegrid.operators.detections import detection_cells, typed_detections
from firegrid.operators.nearest import nearest_point_facts as nearest_point_match
from firegrid.operators.stats import region_counts
from firegrid.operators.temporal import antecedent_precipitation as antecedent_rain
from firegrid.operators.temporal import days_since_rain as dry_spell
from firegrid.operators.temporal import weather_anomalies
from firegrid.operators.weather import combined_weather_days, weather_days
from firegrid.sources.tables import read_fire_rows, read_object_listing, read_regions, read_weather_docs


def facts_of(spark: SparkSession, root: str) -> DataFrame:
    """The facts of the stored detection lines and weather documents."""
    return fact_ops.build_facts(read_fire_rows(spark, root), read_weather_docs(spark, root))


def activity_of(spark: SparkSession, root: str) -> DataFrame:
    return cell_day_activity(detection_cells(typed_detections(read_fire_rows(spark, root))))


def weather_days_of(spark: SparkSession, root: str) -> DataFrame:
    return weather_days(read_weather_docs(spark, root))


def build_cell_day_facts(spark: SparkSession, root: str) -> DataFrame:
    """Flagship job: one fact per cell-day of fire activity and matching weather day."""
    return facts_of(spark, root)


def region_fact_counts(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows per region, with zero for configured regions that have none."""
    return region_counts(facts_of(spark, root), read_regions(spark, root))


def facts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Facts counting each raw line and each weather day once."""
    return fact_ops.facts_without_repeats(read_fire_rows(spark, root), read_weather_docs(spark, root))


def fire_occurrence_panel(spark: SparkSession, root: str) -> DataFrame:
    """Cell-days with weather, with fire and without: the base for modelling fire risk."""
    listing = read_object_listing(spark, root)
    return fact_ops.fire_occurrence_panel(read_fire_rows(spark, root), read_weather_docs(spark, root), listing)


def weather_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per region, the share of fire activity that finds weather for its cell and day."""
    return fact_ops.weather_match_rate(activity_of(spark, root), weather_days_of(spark, root))


def nearest_point_facts(spark: SparkSession, root: str) -> DataFrame:
    """Activity matched to the nearest weather point of its region within 50 km."""
    return nearest_point_match(activity_of(spark, root), weather_days_of(spark, root))


def antecedent_precipitation(spark: SparkSession, root: str) -> DataFrame:
    """Rain in the week before each fire cell-day, from the cell's own weather."""
    return antecedent_rain(facts_of(spark, root), weather_days_of(spark, root))


def days_since_rain(spark: SparkSession, root: str) -> DataFrame:
    """Days since the cell last had at least 1 mm of rain, per fire cell-day."""
    return dry_spell(facts_of(spark, root), weather_days_of(spark, root))


def fire_vs_all_days_weather(spark: SparkSession, root: str) -> DataFrame:
    """Mean weather on fire cell-days against all days at the same cells."""
    from firegrid.operators.stats import fire_vs_all_days_weather as compare

    return compare(facts_of(spark, root), weather_days_of(spark, root))


def fire_weather_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """How unusual the weather of each fire cell-day was for its place and season."""
    return weather_anomalies(facts_without_repeats(spark, root), combined_weather_days(weather_days_of(spark, root)))
