"""Multi-step runs: every analysis over one stored fact table, and the end-to-end run.

The end-to-end run executes download, transformation and verification in
order and stops at the first failed stage.  A stage log in the run folder
records finished stages, so rerunning with the same folder skips what is
done and continues where the run stopped; every stage is itself safe to
repeat (landing replaces objects, the refresh replaces the table).
"""

from __future__ import annotations

import time
import traceback

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firegrid.functions.parsing import region_of_key
from firegrid.operators import model as model_ops
from firegrid.operators import stats as stat_ops
from firegrid.operators.facts import build_facts
from firegrid.operators.ingest import choose_landed
from firegrid.plans import ingest_jobs
from firegrid.plans.fact_table import read_fact_table, refresh_facts
from firegrid.session import run_dir
from firegrid.sources.raw_files import detection_headers, read_detection_csv, read_weather_json
from firegrid.sources.schemas import DETECTION_USED_COLUMNS
from firegrid.sources.tables import read_fetch_responses, read_fire_rows, read_regions, read_weather_docs
from firegrid.sources.versions import complete_versions, next_version

REPORT_SCHEMA = "stage string, status string, rows bigint, seconds double, message string"


def analysis_tables(facts: DataFrame) -> dict[str, DataFrame]:
    """Every analysis of the fact table, by name."""
    importances = model_ops.forest_feature_importances(facts)
    return {
        "dataset_summary": stat_ops.dataset_summary(facts),
        "region_counts": stat_ops.region_counts(facts),
        "regional_means": stat_ops.regional_means(facts),
        "correlation_matrix": stat_ops.correlation_matrix(facts),
        "box_stats": stat_ops.box_stats(facts),
        "box_outliers": stat_ops.box_outliers(facts),
        "forest_feature_importances": importances,
    }


def fact_analyses(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Build the facts once, store them, run every analysis on the stored table.

    Each analysis is saved as its own table under ``output``; the result
    lists the tables with their row counts.
    """
    output = output or run_dir(spark, "analyses")
    table = f"{output}/facts"
    refresh_facts(spark, build_facts(read_fire_rows(spark, root), read_weather_docs(spark, root)), table)
    facts = read_fact_table(spark, table)
    rows = []
    for name, result in analysis_tables(facts).items():
        path = f"{output}/{name}"
        result.write.mode("errorifexists").parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "analysis string, path string, rows bigint")


def store_downloads(spark: SparkSession, responses: DataFrame, folder: str) -> DataFrame:
    """Store the body that each key ends up with under ``folder`` and return the report of the writes."""
    reports = f"{folder}/reports"
    report = next_version(complete_versions(spark, reports), reports)
    return ingest_jobs.land_chosen(spark, choose_landed(responses), f"{folder}/objects", report)


def stored_contents(spark: SparkSession, fire_rows: DataFrame, weather_docs: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Detection lines and weather documents of the whole store, new objects included.

    ``fire_rows`` and ``weather_docs`` hold what was stored before.  An object
    under ``folder`` takes the place of an older one with its key, also if it
    holds no readable file.
    """
    objects, reports = f"{folder}/objects", complete_versions(spark, f"{folder}/reports")
    lines = fire_rows.select("object_key", *DETECTION_USED_COLUMNS)
    docs = weather_docs.dropDuplicates(["object_key"])
    if reports:
        new = spark.read.parquet(*reports).where("written").select("object_key").distinct()
        lines, docs = (old.join(new, "object_key", "left_anti") for old in (lines, docs))
        read = read_detection_csv(spark, objects, columns=DETECTION_USED_COLUMNS, skip_unreadable=True)
        lines = lines.unionByName(read.drop("line_no"))
        docs = docs.unionByName(read_weather_json(spark, objects))
    return lines.withColumn("line_no", F.lit(None).cast("bigint")), docs


def unreadable_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of stored bodies that hold no readable file, with the reason."""
    headers = detection_headers(spark, f"{folder}/objects")
    names = F.transform(F.split("header", ","), lambda name: F.trim(F.translate(name, '"', "")))
    lacking = headers.where(~F.forall(F.array(*map(F.lit, DETECTION_USED_COLUMNS)), lambda name: F.array_contains(names, name)))
    docs = read_weather_json(spark, f"{folder}/objects").where("daily IS NULL AND error IS NULL")
    key = F.regexp_extract("path", ".*/(detections/.+)$", 1).alias("object_key")
    return lacking.select(key, F.lit("header lacks columns").alias("reason")).union(docs.select("object_key", F.lit("no daily series")))


def rebuild_from_store(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Replace the fact table under ``folder`` with the facts of the whole store; rows per region."""
    lines, docs = stored_contents(spark, read_fire_rows(spark, root), read_weather_docs(spark, root), folder)
    return refresh_facts(spark, build_facts(lines, docs), f"{folder}/facts")


def download_to_facts_run(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store the latest downloads, rebuild the facts from everything stored, and report per region.

    ``folder`` holds the new objects, the fact table and a table of stored
    bodies without a readable file (``unreadable``).  Every step can be
    repeated: objects and table are replaced, never added to.  Per region:
    bodies stored by this run, detection lines in the store, and facts.
    """
    folder = folder or run_dir(spark, "download-to-facts")
    report = store_downloads(spark, read_fetch_responses(spark, root), folder)
    bad = next_version(complete_versions(spark, f"{folder}/unreadable"), f"{folder}/unreadable")
    unreadable_objects(spark, folder).write.mode("errorifexists").parquet(bad)
    facts = rebuild_from_store(spark, root, folder)
    lines, _ = stored_contents(spark, read_fire_rows(spark, root), read_weather_docs(spark, root), folder)
    by_region = lambda df, name: df.groupBy(region_of_key("object_key").alias("region")).agg(F.count("object_key").alias(name))
    regions = read_regions(spark, root).select("region").distinct()
    joined = regions.join(by_region(report.where("written"), "new_objects"), "region", "left")
    joined = joined.join(by_region(lines, "detections"), "region", "left").join(facts, "region", "left")
    return joined.select("region", *(F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("new_objects", "detections", "fact_count")))


def _stage_log(spark: SparkSession, folder: str) -> set[str]:
    try:
        return {r["stage"] for r in spark.read.parquet(f"{folder}/_stages").where("status = 'ok'").collect()}
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return set()
        raise


def end_to_end_run(spark: SparkSession, root: str, folder: str | None = None, fail_stage: str | None = None) -> DataFrame:
    """Download, transform and verify in order; stop at the first failed stage.

    The facts come from the whole store, the objects just downloaded included.
    ``folder`` holds the landed objects, the fact table and the stage log;
    rerunning with the same folder skips finished stages.  ``fail_stage``
    makes the named stage fail, to exercise a stop and a rerun.
    """
    folder = folder or run_dir(spark, "end-to-end")
    finished = _stage_log(spark, folder)

    def download(prefix: str) -> int:
        responses = read_fetch_responses(spark, root).where(F.col("object_key").startswith(prefix))
        return store_downloads(spark, responses, folder).where("written").count()

    def transform():
        counts = rebuild_from_store(spark, root, folder)
        return counts.agg(F.coalesce(F.sum("fact_count"), F.lit(0))).first()[0]

    def verify():
        stored = read_fact_table(spark, f"{folder}/facts")
        counts = stat_ops.region_counts(stored, read_regions(spark, root))
        if stored.where(F.col("detection_count") < 1).limit(1).count():
            raise AssertionError("a fact has no detections")
        return counts.agg(F.sum("fact_count")).first()[0]

    stages = [
        ("download_detections", lambda: download("detections/")),
        ("download_weather", lambda: download("weather/")),
        ("transform", transform),
        ("verify", verify),
    ]
    report = []
    for name, step in stages:
        if name in finished:
            report.append((name, "skipped", None, 0.0, "finished in an earlier run"))
            continue
        started = time.time()
        try:
            if name == fail_stage:
                raise RuntimeError(f"stage {name} was asked to fail")
            rows = step()
            entry = (name, "ok", int(rows) if rows is not None else None, time.time() - started, None)
        except Exception as exc:
            message = "".join(traceback.format_exception_only(type(exc), exc)).strip()
            entry = (name, "failed", None, time.time() - started, message)
        spark.createDataFrame([entry], REPORT_SCHEMA).write.mode("append").parquet(f"{folder}/_stages")
        report.append(entry)
        if entry[1] == "failed":
            break
    return spark.createDataFrame(report, REPORT_SCHEMA)
