"""Statistics on hand-built fact rows, checked against worked examples and NumPy."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from firegrid.operators.stats import box_outliers, box_stats, correlation_matrix, frp_log_histogram


def _facts(spark, values, region="r"):
    rows = [(1.0, 1.0, None, 1, v, None, None, None, None, None, region) for v in values]
    schema = ("grid_lat double, grid_lon double, date date, detection_count bigint, total_frp double, "
              "temp_max double, temp_min double, precipitation double, wind_max double, humidity double, region string")
    return spark.createDataFrame(rows, schema)


def test_pairwise_null_removal_and_constant_columns(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 5.0), (2.0, None, 5.0), (3.0, 7.0, 5.0), (4.0, 8.0, 5.0), (10.0, 3.0, 5.0)], "a double, b double, c double"
    )
    r = {(x, y): v for x, y, v in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert r[("a", "b")] == pytest.approx(-0.146176, abs=1e-6)
    assert r[("b", "a")] == r[("a", "b")]
    assert r[("a", "c")] is None and r[("c", "c")] is None
    assert r[("a", "a")] == 1.0
    assert len(r) == 9


def test_a_single_row_gives_null_everywhere(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    assert all(v is None for _, _, v in correlation_matrix(df, ["a", "b"]).collect())


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, float("nan")), (3.0, 7.0), (4.0, 8.0)], "a double, b double")
    expected = np.corrcoef([1.0, 3.0, 4.0], [2.0, 7.0, 8.0])[0, 1]
    r = {(x, y): v for x, y, v in correlation_matrix(df, ["a", "b"]).collect()}
    assert r[("a", "b")] == pytest.approx(expected)


@pytest.mark.parametrize(
    "values, quartiles, whiskers, outliers",
    [
        ([1, 2, 3, 4, 5, 100], (2.25, 3.5, 4.75), (1, 5), [100]),
        ([1, 1, 1, 100], (1, 1, 25.75), (1, 25.75), [100]),
        ([7], (7, 7, 7), (7, 7), []),
    ],
)
def test_box_statistics_examples(spark, values, quartiles, whiskers, outliers):
    facts = _facts(spark, [float(v) for v in values] + [None, float("nan")])
    (row,) = box_stats(facts).collect()
    assert row["n"] == len(values)
    assert (row["q1"], row["median"], row["q3"]) == pytest.approx(quartiles)
    assert (row["whisker_low"], row["whisker_high"]) == pytest.approx(whiskers)
    got = sorted(r["total_frp"] for r in box_outliers(facts).collect())
    assert got == outliers


def test_log_histogram_bins_by_powers_of_ten(spark):
    facts = _facts(spark, [0.5, 1.0, 99.9, 100.0, 1000.0, 0.0, -3.0, None, float("nan")])
    got = {r["bin"]: r["n"] for r in frp_log_histogram(facts).collect()}
    assert got == {-1: 1, 0: 1, 1: 1, 2: 1, 3: 1}
    assert all(math.isfinite(b) for b in got)
