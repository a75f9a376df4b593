"""One fact table that stays current while detections and weather arrive late, in any order.

Every delivery adds a folder with its cell-day activity, its weather days and
the facts of the cell-days it touches.  These facts come from all activity and
all weather so far, so a fire finds weather that arrives years later and the
reverse.  The table is, for each cell-day, what the last delivery that touched
it wrote; nothing else is rewritten.  The keys of the delivered objects are
written last: a stopped merge is not seen by readers, and a rerun does it anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firegrid.config import CELLS_PER_DEGREE, FACT_COLUMNS, MEASURES
from firegrid.operators.activity import CELL_DAY_KEYS, cell_day_activity, complete_keys
from firegrid.operators.detections import detection_cells, typed_detections
from firegrid.operators.weather import weather_days
from firegrid.session import store
from firegrid.sources.versions import complete_versions, next_version

_SOURCES = "sources"


def _read(spark: SparkSession, deliveries: list[str], part: str) -> DataFrame:
    """One part of several deliveries."""
    return spark.read.parquet(*[f"{folder}/{part}" for folder in deliveries])


def current_facts(spark: SparkSession, root: str) -> DataFrame:
    """The merged table: the fact columns and ``delivery``, the last one that added a row or raised its count."""
    facts = _read(spark, complete_versions(spark, root, _SOURCES), "facts")
    latest = Window.partitionBy(*CELL_DAY_KEYS).orderBy(F.desc("written_by"))
    return facts.withColumn("age", F.rank().over(latest)).where("age = 1").select(*FACT_COLUMNS, "delivery")


def merge_arrivals(
    spark: SparkSession, fire_rows: DataFrame, weather_docs: DataFrame, root: str, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Merge newly stored detection files and weather documents into the table under ``root`` and return it.

    Objects whose key an earlier delivery held are passed over, so a delivery
    can be given again, alone or within all data so far.  The result equals the
    facts of everything delivered, built in one pass.
    """
    done = complete_versions(spark, root, _SOURCES)
    if done:
        merged = _read(spark, done, _SOURCES)
        fire_rows, weather_docs = (df.join(merged, "object_key", "left_anti") for df in (fire_rows, weather_docs))
    keys = store(fire_rows.select("object_key").union(weather_docs.select("object_key")).distinct(), "delivered")
    if done and keys.isEmpty():
        return current_facts(spark, root)

    folder, number = next_version(done, root), F.lit(len(done) + 1).alias("delivery")
    activity = complete_keys(cell_day_activity(detection_cells(typed_detections(fire_rows), cells_per_degree)))
    activity.select("*", number).write.mode("errorifexists").parquet(f"{folder}/activity")
    days = complete_keys(weather_days(weather_docs, cells_per_degree)).select(*CELL_DAY_KEYS, *MEASURES, number)
    days.write.mode("errorifexists").parquet(f"{folder}/weather")

    touched = _read(spark, [folder], "activity").select(*CELL_DAY_KEYS)
    touched = touched.union(_read(spark, [folder], "weather").select(*CELL_DAY_KEYS)).distinct()
    on = list(CELL_DAY_KEYS)
    all_activity = _read(spark, [*done, folder], "activity").join(touched, on, "left_semi").groupBy(*on)
    all_activity = all_activity.agg(
        F.sum("detection_count").alias("detection_count"), F.sum("total_frp").alias("total_frp"), F.max("delivery").alias("raised_by")
    )
    all_weather = _read(spark, [*done, folder], "weather").withColumnRenamed("delivery", "weather_by")
    facts = all_activity.join(all_weather, on).withColumn("delivery", F.greatest("raised_by", "weather_by"))
    facts.select(*FACT_COLUMNS, "delivery", number.alias("written_by")).write.mode("errorifexists").parquet(f"{folder}/facts")
    keys.write.mode("errorifexists").parquet(f"{folder}/{_SOURCES}")
    return current_facts(spark, root)
