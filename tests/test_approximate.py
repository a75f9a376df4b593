"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import bisect
import os

import pytest
from pyspark.sql import functions as F

from firegrid.plans.analysis_jobs import approx_box_stats, approx_frp_quantiles
from firegrid.plans.detection_jobs import approx_active_cells, detection_cells
from firegrid.plans.fact_jobs import facts_of


@pytest.fixture(scope="module")
def medium(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_active_cell_estimates_are_within_five_percent(spark, medium):
    exact = {
        r["region"]: r["n"]
        for r in detection_cells(spark, medium)
        .where(F.col("grid_lat").isNotNull() & F.col("grid_lon").isNotNull())
        .groupBy("region")
        .agg(F.countDistinct("grid_lat", "grid_lon").alias("n"))
        .collect()
    }
    for row in approx_active_cells(spark, medium).collect():
        assert abs(row["active_cells_estimate"] - exact[row["region"]]) <= 0.05 * exact[row["region"]]


def _values_by_region(spark, root):
    rows = facts_of(spark, root).where(F.col("total_frp").isNotNull() & ~F.isnan("total_frp")).collect()
    values = {}
    for r in rows:
        values.setdefault(r["region"], []).append(r["total_frp"])
    return {k: sorted(v) for k, v in values.items()}


def _rank_ok(sorted_values, value, wanted_rank):
    """Some occurrence of ``value`` (1-based ranks first..last) lies near ``wanted_rank``."""
    first = bisect.bisect_left(sorted_values, value) + 1
    last = bisect.bisect_right(sorted_values, value)
    if first > last:
        return False
    nearest = min(max(wanted_rank, first), last)
    return abs(nearest - wanted_rank) <= max(1, 0.01 * len(sorted_values))


def test_sketch_percentiles_are_values_near_their_rank(spark, medium):
    values = _values_by_region(spark, medium)
    for row in approx_frp_quantiles(spark, medium).collect():
        v = values[row["region"]]
        assert row["n"] == len(v)
        for name, p in (("p10", 10), ("p25", 25), ("p50", 50), ("p75", 75), ("p90", 90)):
            assert _rank_ok(v, row[name], p / 100 * len(v))


def test_sketch_box_statistics_have_near_quartiles_and_exact_whiskers(spark, medium):
    values = _values_by_region(spark, medium)
    for row in approx_box_stats(spark, medium).collect():
        v = values[row["region"]]
        n = len(v)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _rank_ok(v, row[name], 1 + p * (n - 1))
        iqr = row["q3"] - row["q1"]
        inside_low = [x for x in v if x >= row["q1"] - 1.5 * iqr]
        inside_high = [x for x in v if x <= row["q3"] + 1.5 * iqr]
        assert row["whisker_low"] == min(row["q1"], min(inside_low))
        assert row["whisker_high"] == max(row["q3"], max(inside_high))
