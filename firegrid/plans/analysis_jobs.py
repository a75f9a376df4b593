"""Analyses of the fact table built from a study folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firegrid.operators import model as model_ops
from firegrid.operators import stats as stat_ops
from firegrid.plans.fact_jobs import facts_of, fire_occurrence_panel


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number of fact rows and of distinct regions."""
    return stat_ops.dataset_summary(facts_of(spark, root))


def regional_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean total FRP and mean detection count per cell-day, by region."""
    return stat_ops.regional_means(facts_of(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson matrix of fire and weather columns over all facts."""
    return stat_ops.correlation_matrix(facts_of(spark, root))


def correlation_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Pearson matrix of fire and weather columns within each region."""
    return stat_ops.correlation_matrix(facts_of(spark, root), by=("region",))


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles and whiskers of total FRP per region."""
    return stat_ops.box_stats(facts_of(spark, root))


def box_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows outside their region's box-plot fences."""
    return stat_ops.box_outliers(facts_of(spark, root))


def approx_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics of total FRP per region from sketch quartiles."""
    return stat_ops.approx_box_stats(facts_of(spark, root))


def approx_frp_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch percentiles of total FRP per region."""
    return stat_ops.approx_frp_quantiles(facts_of(spark, root))


def frp_log_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows per region and power of ten of total FRP."""
    return stat_ops.frp_log_histogram(facts_of(spark, root))


def frp_by_temperature_bins(spark: SparkSession, root: str) -> DataFrame:
    """Fire intensity per region and 5-degree band of maximum temperature."""
    return stat_ops.frp_by_temperature_bins(facts_of(spark, root))


def model_features(spark: SparkSession, root: str) -> DataFrame:
    """The model's feature matrix with missing values set to zero."""
    return model_ops.model_features(facts_of(spark, root))


def forest_feature_importances(spark: SparkSession, root: str) -> DataFrame:
    """Weather features ranked by random-forest importance for total FRP."""
    return model_ops.forest_feature_importances(facts_of(spark, root))


def forest_importances_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Random-forest importances fitted separately in each region."""
    return model_ops.forest_importances_by_region(facts_of(spark, root))


def forest_holdout_error(spark: SparkSession, root: str) -> DataFrame:
    """How well weather predicts fire power: the forest's error on later facts, per region."""
    return model_ops.forest_holdout_error(facts_of(spark, root))


def fire_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of fire on every later cell-day with weather."""
    return model_ops.fire_risk_scores(fire_occurrence_panel(spark, root))
