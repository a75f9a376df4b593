"""The archive of detections: thousands of small raw files as one typed table.

Each run adds the observations of files that are not archived yet, in large
files by region and year, and then the list of these files.  A run counts once
that list is complete, so one that stops midway leaves nothing behind that
readers see, and the next run takes its files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firegrid.operators.detections import detection_observations, one_per_observation
from firegrid.session import run_dir
from firegrid.sources.tables import read_fire_rows
from firegrid.sources.versions import complete_versions, next_version

OBSERVATION_SCHEMA = (
    "region string, object_key string, line_no bigint, latitude double, longitude double, acq_date date, "
    "acquired_at timestamp, satellite string, instrument string, confidence string, version string, daynight string, "
    "bright_ti4 double, bright_ti5 double, scan double, track double, frp double"
)


def archive_detections(spark: SparkSession, fire_rows: DataFrame, folder: str) -> DataFrame:
    """Add the files of ``fire_rows`` that the archive in ``folder`` lacks; returns the raw rows that were new."""
    runs = complete_versions(spark, f"{folder}/sources")
    if runs:
        fire_rows = fire_rows.join(spark.read.schema("object_key string").parquet(*runs), "object_key", "left_anti")
    sources = next_version(runs, f"{folder}/sources")
    found = detection_observations(fire_rows)
    # Copies of the two columns name the folders: a folder name cannot tell an empty region from a missing one.
    found = found.withColumns({"in_region": F.col("region"), "in_year": F.year("acq_date")})
    # Rebalancing joins small partitions and splits large ones, so a busy region is written by several tasks.
    written = found.hint("rebalance", "in_region", "in_year").write.mode("errorifexists")
    written.partitionBy("in_region", "in_year").parquet(f"{folder}/observations/run={sources.rsplit('/', 1)[-1]}")
    fire_rows.select("object_key").distinct().write.mode("errorifexists").parquet(sources)
    return fire_rows


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Each archived observation once, whichever runs brought it; filters on ``in_region`` and ``in_year`` prune folders."""
    runs = [path.rsplit("/", 1)[-1] for path in complete_versions(spark, f"{folder}/sources")]
    schema = f"{OBSERVATION_SCHEMA}, run string, in_region string, in_year int"
    stored = spark.read.schema(schema).parquet(f"{folder}/observations").where(F.col("run").isin(runs)).drop("run")
    return stored if len(runs) == 1 else one_per_observation(stored)


def detection_archive(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Archive the raw detection lines of a study folder and return the archive's observations."""
    folder = folder or run_dir(spark, "detection-archive")
    archive_detections(spark, read_fire_rows(spark, root), folder)
    return read_archive(spark, folder).drop("in_region", "in_year")
