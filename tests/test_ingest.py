"""Download planning, error flags, fetching through an injected transport, and landing."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from firegrid.operators.ingest import (
    attempt_summary,
    choose_landed,
    detection_manifest,
    flag_error_payloads,
    pending_requests,
    request_windows,
)

REGIONS = [("california", "-124.5,32.5,-114,42", 36.78, -119.42), ("aegean", "20.5, 34.5, 30.0, 41.5", 38.27, 23.81)]


def _regions(spark):
    return spark.createDataFrame(REGIONS, "region string, bbox string, point_lat double, point_lon double")


def test_windows_tile_the_period(spark):
    windows = request_windows(_regions(spark)).where("region = 'california'")
    assert windows.count() == 895
    last = windows.orderBy(F.desc("window_start")).first()
    assert (last["window_start"], last["window_end"]) == (dt.date(2025, 3, 29), dt.date(2025, 4, 2))
    day = dt.date(2020, 1, 1)
    assert request_windows(_regions(spark), day, day).count() == 2
    assert request_windows(_regions(spark), day, day - dt.timedelta(days=1)).count() == 0


def test_manifest_urls_hold_a_placeholder_and_no_spaces(spark):
    row = detection_manifest(_regions(spark)).where("region = 'aegean'").orderBy("window_start").first()
    assert row["url"] == "https://fire-api.example.invalid/api/area/csv/{KEY}/VIIRS_SNPP_SP/20.5,34.5,30.0,41.5/5/2013-01-01"
    assert row["object_key"] == "detections/aegean/2013-01-01.csv"


def test_pending_requests_are_the_unstored_ones(spark):
    manifest = detection_manifest(_regions(spark), dt.date(2020, 1, 1), dt.date(2020, 1, 21))
    stored = ["detections/california/2020-01-01.csv", "detections/california/2020-01-06.csv",
              "detections/California/2020-01-11.csv", "detections/california/2020-01-16.CSV"]
    listing = spark.createDataFrame([(k,) for k in stored], "object_key string")
    pending = pending_requests(manifest, listing)
    assert pending.count() == manifest.count() - 2


def test_error_flag_looks_at_the_first_fifty_characters(spark):
    at_46 = "x" * 45 + "ERROR"
    at_47 = "x" * 46 + "ERROR"
    rows = [(1, "k", 200, at_46), (2, "k", 200, at_47), (3, "k", 200, None), (4, "k", 200, "Error" + "y" * 400)]
    df = spark.createDataFrame(rows, "request_id long, object_key string, status int, body string")
    got = {r["request_id"]: (r["is_error"], r["error_excerpt"]) for r in flag_error_payloads(df).collect()}
    assert got[1] == (True, at_46)
    assert got[2] == (False, None)
    assert got[3] == (False, None)
    assert got[4][0] and len(got[4][1]) == 300


class FakeTransport:
    """A made-up server: the status depends only on the URL."""

    def __call__(self, url):
        if url.endswith("2020-01-06"):
            return 500, "server error"
        if url.endswith("2020-01-11"):
            return None, None
        return 200, "latitude,longitude,acq_date,frp\n" + url[-10:] + "\n"


def test_latest_good_attempt_wins_and_failures_stay_pending(spark):
    t = dt.datetime(2025, 4, 1, 12, 0)
    rows = [
        (1, "a", t, 200, "first"),
        (2, "a", t + dt.timedelta(minutes=1), 429, "slow down"),
        (3, "a", t + dt.timedelta(minutes=2), 200, "second"),
        (4, "b", t, 500, "boom"),
        (5, "c", t, 200, "error: bad request"),
        (6, "d", t, None, None),
    ]
    attempts = spark.createDataFrame(rows, "request_id long, object_key string, fetched_at timestamp, status int, body string")
    summary = {r["object_key"]: r for r in attempt_summary(attempts).collect()}
    assert summary["a"]["attempts"] == 3 and summary["a"]["landed_request_id"] == 3 and summary["a"]["last_status"] == 200
    assert not summary["b"]["landed"] and summary["b"]["last_status"] == 500
    assert not summary["c"]["landed"] and summary["c"]["flagged_attempts"] == 1
    assert summary["d"]["last_status"] is None and not summary["d"]["landed"]
    chosen = {r["object_key"]: r["body"] for r in choose_landed(attempts).collect()}
    assert chosen == {"a": "second"}


class FlakyTransport:
    """A made-up server that fails some windows on the first run only."""

    def __init__(self, failing):
        self.failing = set(failing)

    def __call__(self, url):
        day = url[-10:]
        if day in self.failing:
            return 503, "service unavailable"
        return 200, f"latitude,longitude,acq_date,frp\n1.0,2.0,{day},3.0\n"


def test_download_run_fetches_only_missing_windows_on_rerun(spark, tmp_path):
    from firegrid.plans.ingest_jobs import download_detections

    root = str(tmp_path / "store")
    regions = _regions(spark).limit(1)
    start, end = dt.date(2020, 1, 1), dt.date(2020, 1, 16)
    first = download_detections(spark, regions, root, FlakyTransport({"2020-01-06", "2020-01-16"}), 2, start, end)
    got = {r["object_key"]: (r["status"], r["stored"]) for r in first.collect()}
    assert len(got) == 4
    assert sum(stored for _, stored in got.values()) == 2
    second = download_detections(spark, regions, root, FlakyTransport(set()), 2, start, end)
    assert sorted(r["object_key"] for r in second.collect()) == [
        "detections/california/2020-01-06.csv",
        "detections/california/2020-01-16.csv",
    ]
    assert all(r["stored"] for r in second.collect())
    third = download_detections(spark, regions, root, FlakyTransport(set()), 2, start, end)
    assert third.count() == 0
