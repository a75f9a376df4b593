"""Malformed input and repeated runs: jobs keep going and give the stated result.

The broken lines are made up for the tests.
"""

from __future__ import annotations

from firegrid.functions.parsing import parse_number
from firegrid.operators.regions import boxes_containing
from firegrid.plans import ingest_jobs


def test_number_before_a_line_break_is_null(spark):
    rows = spark.createDataFrame([("36.5",), ("36.5\n",), (" 36.5\t",)], "x string")
    assert [r[0] for r in rows.select(parse_number("x")).collect()] == [36.5, None, 36.5]


def test_huge_coordinate_lies_in_no_box(spark):
    points = spark.createDataFrame([(1.5, 2.5), (99999999999.0, 1.0), (1e300, -1e300)], "latitude double, longitude double")
    boxes = spark.createDataFrame([("a", 1.0, 2.0, 2.0, 3.0)], "region string, min_lat double, max_lat double, min_lon double, max_lon double")
    assert [r.latitude for r in boxes_containing(points, boxes).collect()] == [1.5]


def test_landing_jobs_run_again_into_one_root(spark, small, tmp_path):
    for job in (ingest_jobs.landed_payloads, ingest_jobs.detection_ingest_run, ingest_jobs.weather_ingest_run):
        first, second = (sorted(map(str, job(spark, small, str(tmp_path)).collect())) for _ in range(2))
        assert first == second
