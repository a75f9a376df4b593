"""Edge cases on hand-made rows: overlapping boxes, nearest-point ties, URL numbers."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from firegrid.operators.detections import out_of_box_detections, select_detections
from firegrid.operators.ingest import weather_manifest
from firegrid.operators.nearest import nearest_point_facts
from firegrid.operators.regions import region_catalog

REGIONS = "region string, bbox string, point_lat double, point_lon double"
TYPED = "object_key string, line_no bigint, region string, latitude double, longitude double, acq_date date, frp double"
D = dt.date(2020, 8, 1)


def _catalog(spark):
    rows = [("west", "-10, 0, 0, 10", 5.0, -5.0), ("east", "0,0,10,10", 5.0, 5.0), ("far", "100,50,110,60", 55.0, 105.0)]
    return region_catalog(spark.createDataFrame(rows, REGIONS))


def test_a_point_on_a_shared_edge_belongs_to_both_boxes(spark):
    typed = spark.createDataFrame(
        [
            ("detections/west/2020-08-01.csv", 1, "west", 5.0, 0.0, D, 1.0),
            ("detections/west/2020-08-01.csv", 2, "west", 5.0, -3.0, D, 1.0),
            ("detections/west/2020-08-01.csv", 3, "west", 40.0, 40.0, D, 1.0),
            ("detections/west/2020-08-01.csv", 4, "west", 5.0, -3.0, dt.date(2012, 12, 31), 1.0),
        ],
        TYPED,
    )
    got = sorted((r["line_no"], r["region"]) for r in select_detections(typed, _catalog(spark)).collect())
    assert got == [(1, "east"), (1, "west"), (2, "west")]


def test_out_of_box_names_the_smallest_containing_region(spark):
    typed = spark.createDataFrame(
        [
            ("detections/far/2020-08-01.csv", 1, "far", 5.0, 0.0, D, 1.0),
            ("detections/nowhere/2020-08-01.csv", 2, "nowhere", 5.0, 5.0, D, 1.0),
            ("detections/west/2020-08-01.csv", 3, "west", 5.0, -5.0, D, 1.0),
            ("detections/west/2020-08-01.csv", 4, "west", 80.0, 5.0, D, 1.0),
        ],
        TYPED,
    )
    got = sorted((r["line_no"], r["box_region"]) for r in out_of_box_detections(typed, _catalog(spark)).collect())
    assert got == [(1, "east"), (2, "east"), (4, None)]


ACTIVITY = "region string, grid_lat double, grid_lon double, date date, detection_count bigint, total_frp double"
DAYS = ("object_key string, region string, day_index int, latitude double, longitude double, grid_lat double, "
        "grid_lon double, date date, temp_max double, temp_min double, precipitation double, wind_max double, humidity double")


def _day(region, lat, lon, temp, date=D):
    return ("k", region, 1, lat, lon, None, None, date, temp, None, None, None, None)


def test_nearest_point_ties_go_to_the_smaller_latitude_and_range_is_fifty_km(spark):
    activity = spark.createDataFrame(
        [("r", 10.0, 20.0, D, 2, 5.0), ("r", 30.0, 30.0, D, 1, 1.0), ("r", 10.0, 20.0, D + dt.timedelta(days=1), 1, None)],
        ACTIVITY,
    )
    days = spark.createDataFrame(
        [
            _day("r", 10.1, 20.0, 30.0),
            _day("r", 9.9, 20.0, 20.0),
            _day("r", 9.9, 20.0, 22.0),
            _day("other", 10.0, 20.0, 99.0),
            _day("r", 30.5, 30.0, 10.0),
        ],
        DAYS,
    )
    rows = nearest_point_facts(activity, days).collect()
    assert len(rows) == 1
    (row,) = rows
    assert (row["point_lat"], row["point_lon"]) == (9.9, 20.0)
    assert row["temp_max"] == pytest.approx(21.0)
    assert row["distance_km"] == pytest.approx(6371.0 * math.radians(0.1), rel=1e-6)


def test_weather_urls_write_plain_decimals(spark):
    regions = spark.createDataFrame([("a", "0,0,1,1", 40.0, -120.18), ("b", "0,0,1,1", 0.00001, 37.31)], REGIONS)
    urls = {r["region"]: r["url"] for r in weather_manifest(regions).collect()}
    assert "latitude=40.0&longitude=-120.18&" in urls["a"]
    assert "latitude=0.00001&longitude=37.31&" in urls["b"]
    assert urls["a"].endswith("&timezone=auto")
