"""Statistics over the fact table.

All statistics are aggregates that Spark computes partially per task and
merges after the shuffle; none brings the facts to the driver.  NaN is
treated as missing everywhere, as the analysis has always done.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firegrid.config import CORRELATION_COLUMNS, MEASURES
from firegrid.functions.parsing import nan_to_null
from firegrid.operators.quantiles import approx_quantiles, exact_quantiles
from firegrid.plans.broadcast import broadcast_if_small
from firegrid.session import store

BOX_PROBS = (0.25, 0.5, 0.75)
BOX_NAMES = ("q1", "median", "q3")


def dataset_summary(facts: DataFrame) -> DataFrame:
    """Number of fact rows and exact number of distinct non-null regions."""
    return facts.agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("region").alias("n_regions"),
    )


def region_counts(facts: DataFrame, regions: DataFrame | None = None) -> DataFrame:
    """Fact rows per region; configured regions without facts get 0."""
    counts = facts.groupBy("region").agg(F.count(F.lit(1)).alias("fact_count"))
    if regions is None:
        return counts
    configured = regions.select("region").distinct()
    return (
        configured.join(counts, "region", "full_outer")
        .select("region", F.coalesce("fact_count", F.lit(0)).cast("bigint").alias("fact_count"))
    )


def regional_means(facts: DataFrame) -> DataFrame:
    """Unweighted means per region of total FRP and detection count over fact rows."""
    return (
        facts.groupBy("region")
        .agg(
            F.avg(nan_to_null("total_frp")).alias("mean_total_frp"),
            F.avg("detection_count").alias("mean_detection_count"),
        )
        # One row per region: ordering a single small partition avoids a
        # sampling pass over the facts that a global sort would start.
        .coalesce(1)
        .sortWithinPartitions("region")
    )


def _pearson(x: str, y: str):
    """Pearson r over rows where both are non-null; null if fewer than two or constant."""
    cx = nan_to_null(F.col(x).cast("double"))
    cy = nan_to_null(F.col(y).cast("double"))
    if x == y:
        return F.when(F.regr_sxx(cx, cx) > 0, F.lit(1.0))
    sxy = F.regr_sxy(cy, cx)
    sxx = F.regr_sxx(cy, cx)
    syy = F.regr_syy(cy, cx)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when((sxx > 0) & (syy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def correlation_matrix(
    facts: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS, by: Sequence[str] = ()
) -> DataFrame:
    """Pearson matrix of ``columns`` with pairwise null removal, one row per ordered pair.

    One aggregation computes every unordered pair (co-moments are algebraic,
    so they combine across tasks); the matrix is then mirrored.
    """
    columns = list(columns)
    pairs = list(itertools.combinations_with_replacement(range(len(columns)), 2))
    aggs = [_pearson(columns[i], columns[j]).alias(f"r_{i}_{j}") for i, j in pairs]
    grouped = facts.groupBy(*by).agg(*aggs) if by else facts.agg(*aggs)
    cells = []
    for i, x in enumerate(columns):
        for j, y in enumerate(columns):
            a, b = min(i, j), max(i, j)
            cells.append(F.struct(F.lit(x).alias("col_x"), F.lit(y).alias("col_y"), F.col(f"r_{a}_{b}").alias("r")))
    return grouped.select(*by, F.inline(F.array(*cells)))


def _frp_values(facts: DataFrame, by: str) -> DataFrame:
    """Non-missing total FRP per group, stored once: quantiles and whiskers read it several times."""
    return store(facts.select(by, nan_to_null("total_frp").alias("value")).where(F.col("value").isNotNull()), "frp-values")


def _whiskers(values: DataFrame, quartiles: DataFrame, by: str, whis: float, max_groups: int) -> DataFrame:
    """Most extreme values within the fences, never inside the box."""
    fences = quartiles.select(
        by,
        (F.col("q1") - whis * (F.col("q3") - F.col("q1"))).alias("low_fence"),
        (F.col("q3") + whis * (F.col("q3") - F.col("q1"))).alias("high_fence"),
    )
    reach = (
        values.join(broadcast_if_small(fences, max_groups), by)
        .groupBy(by)
        .agg(
            F.min(F.when(F.col("value") >= F.col("low_fence"), F.col("value"))).alias("lowest_inside"),
            F.max(F.when(F.col("value") <= F.col("high_fence"), F.col("value"))).alias("highest_inside"),
        )
    )
    return quartiles.join(reach, by).select(
        by,
        "n",
        "q1",
        "median",
        "q3",
        F.least("q1", "lowest_inside").alias("whisker_low"),
        F.greatest("q3", "highest_inside").alias("whisker_high"),
    )


def box_stats(facts: DataFrame, by: str = "region", whis: float = 1.5, max_groups: int = 100_000) -> DataFrame:
    """Quartiles (linear interpolation) and whiskers of raw total FRP per group."""
    values = _frp_values(facts, by)
    quartiles = exact_quantiles(values, [by], "value", BOX_PROBS, BOX_NAMES)
    return _whiskers(values, quartiles, by, whis, max_groups)


def approx_box_stats(
    facts: DataFrame, by: str = "region", whis: float = 1.5, accuracy: int = 10_000, max_groups: int = 100_000
) -> DataFrame:
    """Box statistics from sketch quartiles; whiskers are exact for those quartiles."""
    values = _frp_values(facts, by)
    quartiles = approx_quantiles(values, [by], "value", BOX_PROBS, BOX_NAMES, accuracy)
    return _whiskers(values, quartiles, by, whis, max_groups)


def box_outliers(facts: DataFrame, by: str = "region", whis: float = 1.5, max_groups: int = 100_000) -> DataFrame:
    """Fact rows whose total FRP lies strictly outside its group's fences, with the side."""
    facts = store(facts, "facts")
    values = _frp_values(facts, by)
    quartiles = exact_quantiles(values, [by], "value", BOX_PROBS, BOX_NAMES)
    fences = quartiles.select(
        by,
        (F.col("q1") - whis * (F.col("q3") - F.col("q1"))).alias("low_fence"),
        (F.col("q3") + whis * (F.col("q3") - F.col("q1"))).alias("high_fence"),
    )
    frp = nan_to_null("total_frp")
    side = F.when(frp < F.col("low_fence"), F.lit("low")).when(frp > F.col("high_fence"), F.lit("high"))
    columns = [c for c in facts.columns]
    return (
        facts.join(broadcast_if_small(fences, max_groups), by)
        .withColumn("side", side)
        .where(F.col("side").isNotNull())
        .select(*columns, "side")
    )


def approx_frp_quantiles(facts: DataFrame, by: str = "region", accuracy: int = 10_000) -> DataFrame:
    """Sketch percentiles p10..p90 of total FRP per group, with the exact count."""
    probs = (0.10, 0.25, 0.50, 0.75, 0.90)
    names = ("p10", "p25", "p50", "p75", "p90")
    return approx_quantiles(_frp_values(facts, by), [by], "value", probs, names, accuracy)


def frp_log_histogram(facts: DataFrame) -> DataFrame:
    """Fact rows per region and power of ten of total FRP (10^bin <= frp < 10^(bin+1))."""
    frp = nan_to_null("total_frp")
    guess = F.floor(F.log10(frp)).cast("int")
    exact = (
        F.when(F.pow(F.lit(10.0), guess) > frp, guess - 1)
        .when(F.pow(F.lit(10.0), guess + 1) <= frp, guess + 1)
        .otherwise(guess)
    )
    return (
        facts.where(frp > 0)
        .groupBy("region", exact.alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def frp_by_temperature_bins(facts: DataFrame, width: float = 5.0) -> DataFrame:
    """Fire intensity per region and band of daily maximum temperature."""
    bin_low = F.lit(width) * F.floor(F.col("temp_max") / F.lit(width)) + F.lit(0.0)
    return (
        facts.where(nan_to_null("temp_max").isNotNull())
        .groupBy("region", bin_low.cast("double").alias("bin_low"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(nan_to_null("total_frp")).alias("mean_total_frp"),
            F.avg("detection_count").alias("mean_detection_count"),
            F.avg(nan_to_null("humidity")).alias("mean_humidity"),
        )
    )


def fire_vs_all_days_weather(facts: DataFrame, days: DataFrame) -> DataFrame:
    """Mean of each measure on fire cell-days and on all days at the same cells."""
    cells = facts.select("region", "grid_lat", "grid_lon").distinct()
    fire = facts.groupBy("region").agg(*[F.avg(nan_to_null(m)).alias(m) for m in MEASURES])
    all_days = (
        days.where(F.col("date").isNotNull())
        .join(cells, ["region", "grid_lat", "grid_lon"], "left_semi")
        .groupBy("region")
        .agg(*[F.avg(nan_to_null(m)).alias(m) for m in MEASURES])
    )

    def long(df, name):
        stacked = F.inline(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias(name)) for m in MEASURES])
        )
        return df.select("region", stacked)

    return (
        long(fire, "fire_mean")
        .join(long(all_days, "all_mean"), ["region", "measure"], "left")
        .withColumn("difference", F.col("fire_mean") - F.col("all_mean"))
    )


def approx_active_cells(cells: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per region: exact detections and a HyperLogLog estimate of distinct cells."""
    gridded = cells.where(F.col("grid_lat").isNotNull() & F.col("grid_lon").isNotNull())
    return gridded.groupBy("region").agg(
        F.count(F.lit(1)).alias("detections"),
        F.approx_count_distinct(F.struct("grid_lat", "grid_lon"), rsd).alias("active_cells_estimate"),
    )


def heavy_hitter_cells(cells: DataFrame, share: float = 0.01, max_groups: int = 100_000) -> DataFrame:
    """Cells holding at least ``share`` of their region's gridded detections.

    Counts are exact: a partial aggregate per task, then one row per cell
    after the shuffle.  A hot cell costs one row per task.
    """
    gridded = cells.where(F.col("grid_lat").isNotNull() & F.col("grid_lon").isNotNull())
    per_cell = gridded.groupBy("region", "grid_lat", "grid_lon").agg(F.count(F.lit(1)).alias("c"))
    per_region = per_cell.groupBy("region").agg(F.sum("c").alias("d"))
    return (
        per_cell.join(broadcast_if_small(per_region, max_groups), "region")
        .where(F.col("c") >= F.lit(share) * F.col("d"))
        .select("region", "grid_lat", "grid_lon", F.col("c").alias("estimated_detections"))
    )
