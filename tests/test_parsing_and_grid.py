"""Text parsing and grid snapping on hand-made rows, including malformed ones."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firegrid.functions import parse_iso_date, parse_number, region_of_key, snap, window_start_of_key


def _values(spark, column_fn, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    return [r[0] for r in df.select(column_fn(F.col("x"))).collect()]


def test_numbers_trim_spaces_and_tabs_and_reject_junk(spark):
    texts = [" 36.5", "\t-119.25 ", "1e3", "+2", "12", "n/a", "-", "NA", "12,5", "１２.５", "0x1F", "", " ", "1e999",
             "5.", ".5", "1 2", "unknown", None]
    assert _values(spark, parse_number, texts) == [
        36.5, -119.25, 1000.0, 2.0, 12.0, None, None, None, None, None, None, None, None, None, None, None, None,
        None, None,
    ]


def test_dates_must_be_exact_iso_calendar_days(spark):
    texts = ["2020-08-14", "2020/08/14", "14-08-2020", "20200814", "2020-8-14", "2020-02-30", "2020-02-29",
             " 2020-08-14", None]
    assert _values(spark, parse_iso_date, texts) == [
        dt.date(2020, 8, 14), None, None, None, None, None, dt.date(2020, 2, 29), None, None,
    ]


def test_region_and_window_start_come_from_the_key(spark):
    keys = ["detections/aegean_rim/2020-08-17.csv", "detections", "weather/x/p1_2/2013-01-01_to_2013-12-31.json", None]
    assert _values(spark, region_of_key, keys) == ["aegean_rim", None, "x", None]
    assert _values(spark, window_start_of_key, keys[:1]) == [dt.date(2020, 8, 17)]


def test_snapping_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame([(v,) for v in [36.625, -119.375, 0.125, -34.875, -0.1, 36.7, None]], "x double")
    got = [r[0] for r in df.select(snap("x")).collect()]
    assert got == [36.75, -119.5, 0.25, -35.0, 0.0, 36.75, None]
    assert str(got[4]) == "0.0"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-180, max_value=180, allow_nan=False), min_size=1, max_size=20))
def test_snapping_is_idempotent_and_moves_at_most_half_a_cell(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double").select("x", snap("x").alias("g"))
    df = df.select("x", "g", snap("g").alias("gg"))
    for x, g, gg in df.collect():
        assert g == gg
        assert abs(g - x) <= 0.125 + 1e-12
