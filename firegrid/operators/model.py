"""Random-forest regression of fire radiative power on daily weather.

Training is distributed over the fact rows.  The forest uses 100 bootstrap
trees, every feature at every split and variance impurity; depth and split
candidates are bounded by parameters.  Importances are impurity-decrease
importances averaged over trees and normalised to sum to one (all zero when
the label is constant).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firegrid.config import FEATURES, HOLDOUT_START, LABEL
from firegrid.functions.parsing import nan_to_null
from firegrid.operators.forest import Forest, grow_forest
from firegrid.session import store


def model_features(
    facts: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL, keep: Sequence[str] = ()
) -> DataFrame:
    """The feature columns with null and NaN set to 0.0, and the label and the ``keep`` columns unchanged."""
    return facts.select(
        *[F.coalesce(nan_to_null(F.col(f).cast("double")), F.lit(0.0)).alias(f) for f in features],
        F.col(label),
        *keep,
    )


def training_rows(
    facts: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL, keep: Sequence[str] = ()
) -> DataFrame:
    """Model features of the rows with a known label, assembled into a vector."""
    from pyspark.ml.feature import VectorAssembler

    rows = model_features(facts, features, label, keep).where(nan_to_null(label).isNotNull())
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(rows)


def fit_forest(
    facts: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    num_trees: int = 100,
    seed: int = 42,
    max_depth: int = 10,
    max_bins: int = 64,
    max_memory_mb: int = 128,
) -> Forest:
    """Fit a random-forest regressor on the facts with a known label."""
    known = facts.where(nan_to_null(label).isNotNull())
    # Stored first, so that the facts are built once and by as many tasks as they need.
    stored = store(model_features(known, features, label), "model-features")
    return grow_forest(stored, features, label, num_trees, max_depth, max_bins, seed, max_memory_mb)


def feature_importances(model: Forest, features: Sequence[str] = FEATURES, spark=None) -> DataFrame:
    """Feature, importance and rank (1 = most important, ties by name)."""
    from pyspark.sql import SparkSession

    spark = spark or SparkSession.getActiveSession()
    importances = model.importances()
    total = sum(importances)
    if total > 0:
        importances = [v / total for v in importances]
    # One value per feature: ranked here, ties by name.
    ordered = sorted(zip(features, importances), key=lambda fv: (-fv[1], fv[0]))
    rows = [(name, float(value), rank) for rank, (name, value) in enumerate(ordered, start=1)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def forest_feature_importances(facts: DataFrame, **params) -> DataFrame:
    """Importances of the weather features in one forest over all facts."""
    return feature_importances(fit_forest(facts, **params), spark=facts.sparkSession)


def forest_holdout_error(facts: DataFrame, before: _dt.date = HOLDOUT_START, **params) -> DataFrame:
    """Error of the forest on facts from ``before`` on, trained on earlier ones, per region.

    ``baseline_rmse`` is the error of always predicting the earlier facts' mean.
    Without earlier facts there is nothing to test and no row.
    """
    known = store(facts.where(nan_to_null(LABEL).isNotNull()), "labelled-facts")
    earlier = known.where(F.col("date") < F.lit(before))
    mean = earlier.agg(F.avg(LABEL)).first()[0]
    if mean is None:
        return known.sparkSession.createDataFrame([], "region string, n_test bigint, rmse double, baseline_rmse double")
    later = model_features(known.where(F.col("date") >= F.lit(before)), keep=["region"])
    error = F.col("prediction") - F.col(LABEL)
    return (
        later.withColumn("prediction", fit_forest(earlier, **params).predict())
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("n_test"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.sqrt(F.avg(F.pow(F.col(LABEL) - mean, 2))).alias("baseline_rmse"),
        )
    )


def fire_risk_scores(
    panel: DataFrame, before: _dt.date = HOLDOUT_START, num_trees: int = 50, max_depth: int = 8, seed: int = 42
) -> DataFrame:
    """Probability of fire on each cell-day from ``before`` on, learnt from the weather of earlier ones.

    ``panel`` holds days with and without fire.  If all earlier days are alike,
    their share of fire days (0 or 1) is every day's probability; without
    earlier days there are no rows.
    """
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.functions import vector_to_array

    fire = panel.withColumn("had_fire", F.col("detection_count") > 0).withColumn("label", F.col("had_fire").cast("double"))
    rows = training_rows(store(fire, "fire-panel"), label="label", keep=["region", "grid_lat", "grid_lon", "date", "had_fire"])
    earlier, later = rows.where(F.col("date") < F.lit(before)), rows.where(F.col("date") >= F.lit(before))
    share = earlier.agg(F.avg("label")).first()[0]
    if share is None:
        later, probability = later.limit(0), F.lit(0.0)
    elif share in (0.0, 1.0):
        probability = F.lit(share)
    else:
        forest = RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=seed)
        later, probability = forest.fit(earlier).transform(later), vector_to_array("probability")[1]
    return later.select("region", "grid_lat", "grid_lon", "date", "had_fire", probability.alias("fire_probability"))


def forest_importances_by_region(facts: DataFrame, parallel_fits: int = 8, **params) -> DataFrame:
    """One forest per region, each trained on that region's facts.

    The region list is configuration-sized.  Each fit is distributed over
    the region's rows; ``parallel_fits`` fits run at once so small regions
    share the cluster instead of queueing.
    """
    from concurrent.futures import ThreadPoolExecutor

    spark = facts.sparkSession
    # Stored once, so the per-region fits do not rebuild the facts each time.
    labelled = store(facts.where(nan_to_null(LABEL).isNotNull()), "labelled-facts")
    regions = [row["region"] for row in labelled.select("region").distinct().orderBy("region").collect()]

    def fit_region(region):
        subset = labelled.where(F.col("region").eqNullSafe(F.lit(region)))
        importances = feature_importances(fit_forest(subset, **params), spark=spark)
        rows = [(region, r["feature"], r["importance"], r["rank"]) for r in importances.collect()]
        return rows

    with ThreadPoolExecutor(max_workers=max(1, int(parallel_fits))) as pool:
        per_region = list(pool.map(fit_region, regions))
    schema = "region string, feature string, importance double, rank int"
    tables = [spark.createDataFrame(rows, schema) for rows in per_region]
    if not tables:
        return spark.createDataFrame([], "region string, feature string, importance double, rank int")
    result = tables[0]
    for table in tables[1:]:
        result = result.unionByName(table)
    return result
