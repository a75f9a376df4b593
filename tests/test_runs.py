"""Multi-step runs: stopping and rerunning, all analyses at once, and landing downloads."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from firegrid.operators.ingest import choose_landed
from firegrid.plans.ingest_jobs import detection_ingest_run, weather_ingest_run
from firegrid.plans.detection_jobs import set_aside_failing_rows
from firegrid.plans.ingest_jobs import download_missing_weather
from firegrid.plans.runs import download_to_facts_run, end_to_end_run, fact_analyses, stored_contents, store_downloads
from firegrid.sources.tables import read_fetch_responses, read_fire_rows, read_weather_docs


def test_a_stopped_run_resumes_where_it_stopped(spark, small, tmp_path):
    folder = str(tmp_path / "run")
    first = {r["stage"]: r["status"] for r in end_to_end_run(spark, small, folder, fail_stage="transform").collect()}
    assert first == {"download_detections": "ok", "download_weather": "ok", "transform": "failed"}
    second = {r["stage"]: r["status"] for r in end_to_end_run(spark, small, folder).collect()}
    assert second == {"download_detections": "skipped", "download_weather": "skipped", "transform": "ok", "verify": "ok"}
    third = {r["stage"]: r["status"] for r in end_to_end_run(spark, small, folder).collect()}
    assert set(third.values()) == {"skipped"}


def test_all_analyses_are_stored_once(spark, small, tmp_path):
    result = {r["analysis"]: r["rows"] for r in fact_analyses(spark, small, str(tmp_path / "analyses")).collect()}
    assert result["correlation_matrix"] == 49
    assert result["forest_feature_importances"] == 5
    assert result["dataset_summary"] == 1
    assert {"region_counts", "regional_means", "box_stats", "box_outliers"} <= set(result)


def _stored(root, key):
    with open(os.path.join(root, key), encoding="utf-8") as f:
        return f.read()


def test_ingest_runs_store_the_chosen_bodies_verbatim(spark, small, tmp_path):
    landing = str(tmp_path / "store")
    summary = detection_ingest_run(spark, small, landing)
    landed = summary.where("landed").select("object_key", "landed_request_id").collect()
    bodies = {r["request_id"]: r["body"] for r in read_fetch_responses(spark, small).select("request_id", "body").collect()}
    for row in landed:
        assert _stored(landing, row["object_key"]) == bodies[row["landed_request_id"]]
    for row in summary.where("NOT landed").collect():
        assert not os.path.exists(os.path.join(landing, row["object_key"]))

    weather_root = str(tmp_path / "weather")
    weather = weather_ingest_run(spark, small, weather_root)
    chosen = choose_landed(read_fetch_responses(spark, small).where(F.col("object_key").startswith("weather/")))
    for row in chosen.collect():
        assert _stored(weather_root, row["object_key"]) == row["body"]
    assert weather.where("landed").count() == chosen.count()


# Responses made up for the tests: a new detection, its weather, and bodies that hold no readable file.
WEATHER = (
    '{"latitude":%s,"longitude":%s,"daily":{"time":["%s"],"temperature_2m_max":[30.0],"temperature_2m_min":[15.0],'
    '"precipitation_sum":[0.0],"windspeed_10m_max":[10.0],"relative_humidity_2m_mean":[40]}}'
)
BODIES = {
    "detections/new/2020-01-01.csv": "frp,latitude,longitude,acq_date\n7.5,10.0,20.0,2020-01-02\n",
    "detections/new/2020-01-06.csv": "<html>busy</html>\n",
    "weather/new/2020-01-01_to_2020-12-31.json": WEATHER % ("10.01", "19.99", "2020-01-02"),
    "weather/new/2021-01-01_to_2021-12-31.json": "busy",
}


def _study_with_responses(spark, small, folder) -> str:
    """A study folder whose only downloads are the bodies above."""
    shutil.copytree(small, folder)
    rows = [(i, "new", "https://example.invalid", key, 200, body) for i, (key, body) in enumerate(BODIES.items())]
    responses = spark.createDataFrame(rows, "request_id bigint, region string, url string, object_key string, status int, body string")
    responses.withColumn("fetched_at", F.current_timestamp()).write.mode("overwrite").parquet(f"{folder}/fetch_responses.parquet")
    regions = spark.read.parquet(f"{small}/regions.parquet").union(spark.createDataFrame([("new", "19,9,21,11", 10.0, 20.0)]))
    regions.write.mode("overwrite").parquet(f"{folder}/regions.parquet")
    return folder


def test_a_new_object_replaces_the_older_one(spark, small, tmp_path):
    rows, docs = read_fire_rows(spark, small), read_weather_docs(spark, small)
    key = rows.select("object_key").first()[0]
    response = spark.createDataFrame([(1, key, 200, BODIES["detections/new/2020-01-01.csv"])], "request_id bigint, object_key string, status int, body string")
    store_downloads(spark, response.withColumn("fetched_at", F.current_timestamp()), str(tmp_path))
    lines, _ = stored_contents(spark, rows, docs, str(tmp_path))
    assert lines.where(F.col("object_key") == key).count() == 1
    assert lines.where(F.col("object_key") != key).count() == rows.where(F.col("object_key") != key).count()


def test_missing_weather_is_asked_for_until_it_comes(spark, small, tmp_path):
    """The service made up here answers for one year only; its document ends the search for that day."""
    rows = spark.createDataFrame(
        [("detections/new/2020-01-01.csv", "10.0", "20.0", day, "1") for day in ("2020-01-02", "2020-01-03", "2021-05-05")],
        "object_key string, latitude string, longitude string, acq_date string, frp string",
    ).withColumn("line_no", F.lit(1).cast("bigint"))
    docs = read_weather_docs(spark, small).limit(0)

    def service(url):
        return (200, WEATHER % ("10.0", "20.0", "2020-01-02")) if "start_date=2020" in url else (503, "busy")

    plan, report = download_missing_weather(spark, rows, docs, str(tmp_path), service)
    assert sorted((r.year, r.fire_days) for r in plan.collect()) == [(2020, 2), (2021, 1)]
    assert {r.status: r.stored for r in report.collect()} == {200: True, 503: False}
    plan, _ = download_missing_weather(spark, rows, docs, str(tmp_path), service)
    assert sorted((r.year, r.fire_days) for r in plan.collect()) == [(2020, 1), (2021, 1)]


def test_failing_and_passing_rows_add_up(spark, odd, tmp_path):
    rows = read_fire_rows(spark, odd)
    failing, passing = set_aside_failing_rows(spark, rows, str(tmp_path / "checked"))
    assert failing.count() > 0 and failing.count() + passing.count() == rows.count()
    both = failing.select("object_key", "line_no").unionAll(passing.select("object_key", "line_no"))
    assert both.exceptAll(rows.select("object_key", "line_no")).count() == 0


def test_the_quarantine_table_holds_failing_rows_alone(spark, odd, tmp_path):
    failing, _ = set_aside_failing_rows(spark, read_fire_rows(spark, odd), str(tmp_path))
    stored = spark.read.parquet(str(tmp_path / "quarantine"))
    assert stored.columns == ["object_key", "line_no", "reason", "raw_value"]
    assert stored.count() == failing.count() > 0 and stored.where("reason IS NULL").count() == 0
