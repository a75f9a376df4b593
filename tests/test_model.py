"""Random-forest importances on a planted signal and edge cases."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from firegrid.operators import forest
from firegrid.operators.forest import best_splits
from firegrid.operators.model import (
    fire_risk_scores,
    fit_forest,
    forest_feature_importances,
    forest_holdout_error,
    forest_importances_by_region,
    model_features,
)

SCHEMA = ("grid_lat double, grid_lon double, date date, detection_count bigint, total_frp double, temp_max double, "
          "temp_min double, precipitation double, wind_max double, humidity double, region string")


def _planted(spark, n=600, seed=3, region="r", constant=None):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        t_max, t_min, rain, wind, hum = (rng.random() for _ in range(5))
        label = constant if constant is not None else 10 * t_max + 3 * wind + rng.gauss(0, 0.1)
        rows.append((0.0, 0.0, None, 1, label, t_max, t_min, rain, wind, hum, region))
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_planted_signal_ranks_temperature_then_wind(spark):
    result = {r["feature"]: r for r in forest_feature_importances(_planted(spark), max_depth=8).collect()}
    assert result["temp_max"]["rank"] == 1
    assert result["wind_max"]["rank"] == 2
    assert sum(r["importance"] for r in result.values()) == pytest.approx(1.0)
    assert all(r["importance"] >= 0 for r in result.values())


def test_best_split_lowers_the_squared_error_most():
    rng = np.random.default_rng(5)
    bins, labels = rng.integers(0, 6, (40, 2)), rng.normal(size=40)
    sums = np.stack([[np.bincount(b, w, 6)[None] for b in bins.T] for w in (np.ones(40), labels)])
    (feature,), (cut,), (gain,), (left,), (right,) = best_splits(sums)
    error = lambda values: ((values - values.mean()) ** 2).sum()
    gains = {(f, c): error(labels) - error(labels[bins[:, f] <= c]) - error(labels[bins[:, f] > c]) for f in (0, 1) for c in range(5)}
    assert gains[feature, cut] == pytest.approx(max(gains.values())) == pytest.approx(gain)
    below = bins[:, feature] <= cut
    assert (left, right) == pytest.approx((labels[below].mean(), labels[~below].mean()))


def test_trees_do_not_depend_on_the_memory_of_a_task(spark):
    facts = _planted(spark).coalesce(1).cache()  # one file, so that both forests draw the same samples
    whole, parts = (fit_forest(facts, num_trees=5, max_depth=4, max_memory_mb=mb) for mb in (128, 0))
    assert (whole.cut == parts.cut).all() and (whole.feature == parts.feature).all()
    assert whole.value == pytest.approx(parts.value)


def test_trees_do_not_depend_on_shares_and_small_tables_send_no_sums(spark, monkeypatch):
    facts = _planted(spark).coalesce(1).cache()  # one file, so that both forests draw the same samples
    dealt, deal = [], type(facts).repartition
    monkeypatch.setattr(type(facts), "repartition", lambda *args: dealt.append(args) or deal(*args))
    whole = fit_forest(facts, num_trees=5, max_depth=3)
    assert not dealt
    monkeypatch.setattr(forest, "_SHARE", 100)
    shared = fit_forest(facts, num_trees=5, max_depth=3)
    assert len(dealt) == 3
    assert (whole.cut == shared.cut).all() and (whole.feature == shared.feature).all()
    assert whole.value == pytest.approx(shared.value)


def test_constant_label_gives_zero_importances(spark):
    result = forest_feature_importances(_planted(spark, n=50, constant=5.0), num_trees=5).collect()
    assert len(result) == 5
    assert all(r["importance"] == 0.0 for r in result)


def test_missing_features_become_zero_and_missing_labels_stay(spark):
    rows = [(0.0, 0.0, None, 1, None, None, float("nan"), 1.0, None, 2.0, "r")]
    got = model_features(spark.createDataFrame(rows, SCHEMA)).collect()[0]
    assert tuple(got) == (0.0, 0.0, 1.0, 0.0, 2.0, None)


def test_one_forest_per_region(spark):
    facts = _planted(spark, n=200, region="a").unionByName(_planted(spark, n=200, seed=9, region="b"))
    facts = facts.unionByName(facts.limit(3).withColumn("total_frp", F.lit(None).cast("double")))
    result = forest_importances_by_region(facts, num_trees=10, max_depth=6).collect()
    assert {r["region"] for r in result} == {"a", "b"}
    for region in ("a", "b"):
        rows = [r for r in result if r["region"] == region]
        assert sorted(r["rank"] for r in rows) == [1, 2, 3, 4, 5]
        assert sum(r["importance"] for r in rows) == pytest.approx(1.0)


def test_holdout_error_is_below_the_baseline_where_weather_tells_power(spark):
    day = F.when(F.rand(1) < 0.7, F.lit(dt.date(2021, 5, 1))).otherwise(F.lit(dt.date(2022, 5, 1)))
    facts = _planted(spark, n=1500).withColumn("date", day).cache()
    (row,) = forest_holdout_error(facts, num_trees=30).collect()
    assert row["n_test"] == facts.where("date > '2022-01-01'").count()
    assert 0 <= row["rmse"] < row["baseline_rmse"] / 2
    assert forest_holdout_error(facts.where("date > '2022-01-01'")).count() == 0


def test_fire_risk_follows_temperature(spark):
    # Made-up days: fire exactly where it is warmer than 25 degrees.
    rows = [
        (float(i), 0.0, dt.date(2021 + i % 2, 6, 1), int(i // 2 * 7 % 40 > 25), 1.0, float(i // 2 * 7 % 40), None, 0.0, 5.0, 30.0, "r")
        for i in range(800)
    ]
    panel = spark.createDataFrame(rows, SCHEMA)
    for row in fire_risk_scores(panel).join(panel, ["region", "grid_lat", "grid_lon", "date"]).collect():
        if not 20 <= row["temp_max"] <= 30:
            assert (row["fire_probability"] > 0.5) == row["had_fire"]
    calm = panel.withColumn("detection_count", F.lit(0).cast("bigint"))
    assert {r["fire_probability"] for r in fire_risk_scores(calm).collect()} == {0.0}
    assert fire_risk_scores(panel.where("date > '2022-01-01'")).count() == 0
