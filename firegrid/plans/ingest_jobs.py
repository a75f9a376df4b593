"""Download planning and download runs over a study folder.

The stored ``fetch_responses`` table is the log of the latest download run:
every HTTP attempt with its status and body.  The run jobs read it as the
server's answers, decide which body each key ends up with, store those
bodies under a landing root, and report per request.  ``download_detections``
is the live counterpart: it lists the store, fetches pending windows through
a transport and lands the good bodies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firegrid.config import STUDY_END, STUDY_START
from firegrid.functions.parsing import region_of_key
from firegrid.functions.text import utf8_length
from firegrid.operators import ingest as ingest_ops
from firegrid.operators.activity import cell_day_activity
from firegrid.operators.detections import detection_cells, typed_detections
from firegrid.operators.regions import region_catalog as parse_catalog
from firegrid.operators.weather import weather_days
from firegrid.session import run_dir, store
from firegrid.sources.http import Transport, fetch_payloads
from firegrid.sources.landing import land_payloads
from firegrid.sources.raw_files import list_stored_objects, read_weather_json
from firegrid.sources.tables import read_fetch_responses, read_fire_rows, read_object_listing, read_regions, read_weather_docs


def region_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Region dimension with parsed box bounds and weather point."""
    return parse_catalog(read_regions(spark, root))


def request_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every region with every 5-day request window of the study period."""
    return ingest_ops.request_windows(read_regions(spark, root).select("region"))


def detection_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One detection request per region and window, with URL and object key."""
    return ingest_ops.detection_manifest(read_regions(spark, root))


def weather_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One weather request per region point for the whole period."""
    return ingest_ops.weather_manifest(read_regions(spark, root))


def missing_weather_plan(spark: SparkSession, root: str) -> DataFrame:
    """One weather request per cell and year with fire days that have no weather."""
    activity = cell_day_activity(detection_cells(typed_detections(read_fire_rows(spark, root))))
    return ingest_ops.missing_weather_manifest(activity, weather_days(read_weather_docs(spark, root)))


def pending_detection_requests(spark: SparkSession, root: str) -> DataFrame:
    """Detection requests whose object is not stored yet."""
    manifest = ingest_ops.detection_manifest(read_regions(spark, root))
    return ingest_ops.pending_requests(manifest, read_object_listing(spark, root)).select(
        "region", "window_start", "object_key"
    )


def flag_error_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Response bodies that look like error messages, with an excerpt."""
    return ingest_ops.flag_error_payloads(read_fetch_responses(spark, root)).select(
        "request_id", "object_key", "status", "is_error", "error_excerpt"
    )


def unexpected_landed_objects(spark: SparkSession, root: str) -> DataFrame:
    """Stored objects that are not proper detection files."""
    return ingest_ops.unexpected_landed_objects(read_object_listing(spark, root), read_regions(spark, root))


def landing_coverage_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Per region: stored and pending windows, first gap, stored bytes."""
    return ingest_ops.landing_coverage(read_object_listing(spark, root), read_regions(spark, root))


def land_chosen(spark: SparkSession, chosen: DataFrame, landing_root: str, report_path: str | None = None) -> DataFrame:
    """Store the chosen bodies once and return the write report as a saved table.

    The report is saved, by default in a fresh folder of the session's shared
    folder, so that evaluating the result again reads the report instead of
    writing the objects again.  Another run replaces the objects.
    """
    report_path = report_path or run_dir(spark, "landing-report")
    land_payloads(chosen, landing_root).write.mode("errorifexists").parquet(report_path)
    return spark.read.parquet(report_path)


def landed_payloads(spark: SparkSession, root: str, landing_root: str | None = None) -> DataFrame:
    """Choose and store the body each key ends up with after the download run.

    Keys without a good attempt are absent, and so are keys whose write
    failed: they stay pending for the next run.
    """
    landing_root = landing_root or run_dir(spark, "landing")
    chosen = ingest_ops.choose_landed(read_fetch_responses(spark, root))
    report = land_chosen(spark, chosen, landing_root).where(F.col("written")).select("object_key")
    return chosen.join(report, "object_key", "left_semi").select(
        "object_key", "region", "request_id", "fetched_at", utf8_length("body").alias("body_bytes")
    )


def detection_ingest_run(spark: SparkSession, root: str, landing_root: str | None = None) -> DataFrame:
    """Incremental detection download: pending windows, their attempts and what landed."""
    landing_root = landing_root or run_dir(spark, "detection-landing")
    regions = read_regions(spark, root)
    pending = ingest_ops.pending_requests(ingest_ops.detection_manifest(regions), read_object_listing(spark, root))
    responses = read_fetch_responses(spark, root)
    attempts = responses.join(pending.select("object_key"), "object_key", "left_semi")
    summary = ingest_ops.attempt_summary(attempts)
    land_chosen(spark, ingest_ops.choose_landed(attempts), landing_root)
    return pending.join(summary, "object_key", "left").select(
        "region",
        "window_start",
        "object_key",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.col("last_status").cast("int").alias("last_status"),
        F.coalesce("landed", F.lit(False)).alias("landed"),
        "landed_request_id",
    )


def weather_ingest_run(spark: SparkSession, root: str, landing_root: str | None = None) -> DataFrame:
    """Weather download run: attempts per point document, flagged bodies, what landed."""
    landing_root = landing_root or run_dir(spark, "weather-landing")
    attempts = read_fetch_responses(spark, root).where(F.col("object_key").startswith("weather/"))
    summary = ingest_ops.attempt_summary(attempts)
    land_chosen(spark, ingest_ops.choose_landed(attempts), landing_root)
    return summary.select(
        "object_key",
        region_of_key("object_key").alias("region"),
        "attempts",
        F.col("last_status").cast("int").alias("last_status"),
        "flagged_attempts",
        "landed",
        "landed_request_id",
        "error_excerpt",
    )


def fetch_and_store(spark: SparkSession, requests: DataFrame, landing_root: str, transport: Transport, parallelism: int = 8) -> DataFrame:
    """Send each request once, store the good bodies at their keys, and report per request.

    The report has status, whether the body looks like an error, its excerpt,
    and ``stored``.  Requests without a good answer leave nothing in the store,
    so a plan made from the store holds them again.
    """
    run = run_dir(spark, "downloads")
    # The responses are saved before anything reads them twice.
    fetch_payloads(requests, transport, parallelism).write.mode("errorifexists").parquet(f"{run}/responses")
    responses = ingest_ops.flag_error_payloads(spark.read.parquet(f"{run}/responses"))
    good = responses.where((F.col("status") == 200) & ~F.col("is_error"))
    report = land_chosen(spark, good.select("object_key", "body"), landing_root, f"{run}/landing_report")
    return responses.join(report.select("object_key", "written"), "object_key", "left").select(
        "region", "url", "object_key", "status", "is_error", "error_excerpt", F.coalesce("written", F.lit(False)).alias("stored")
    )


def download_detections(
    spark: SparkSession,
    regions: DataFrame,
    landing_root: str,
    transport: Transport,
    parallelism: int = 8,
    start: dt.date = STUDY_START,
    end: dt.date = STUDY_END,
) -> DataFrame:
    """Live incremental detection download into ``landing_root``.

    Lists what is stored once, fetches only pending windows (at most
    ``parallelism`` requests at a time, through ``transport``), stores each
    good body at its key and leaves failures unstored, so a rerun fetches
    only the windows still missing.  Returns the report of ``fetch_and_store``.
    """
    manifest = ingest_ops.detection_manifest(regions, start, end)
    pending = ingest_ops.pending_requests(manifest, list_stored_objects(spark, landing_root, "detections"))
    return fetch_and_store(spark, pending, landing_root, transport, parallelism)


def download_missing_weather(
    spark: SparkSession, fire_rows: DataFrame, weather_docs: DataFrame, landing_root: str, transport: Transport, parallelism: int = 8
) -> tuple[DataFrame, DataFrame]:
    """Download the weather that fire days lack: the plan made before any answer, and the report of the requests.

    The plan comes from the fire days and the weather known so far, in
    ``weather_docs`` and in documents already under ``landing_root``; a rerun
    therefore asks again only for what failed or brought no usable days.
    """
    activity = cell_day_activity(detection_cells(typed_detections(fire_rows)))
    days = weather_days(weather_docs).unionByName(weather_days(read_weather_json(spark, landing_root)))
    plan = store(ingest_ops.missing_weather_manifest(activity, days), "weather-plan")
    return plan, fetch_and_store(spark, plan, landing_root, transport, parallelism)
