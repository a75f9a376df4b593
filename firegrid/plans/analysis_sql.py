"""Reference SQL (DuckDB) for the analyses in ``analysis_jobs``."""

from __future__ import annotations

from firegrid.plans.sql_terms import FACT_CTES, nan_null

DATASET_SUMMARY_SQL = FACT_CTES + "SELECT count(*)::BIGINT AS n_records, count(DISTINCT region)::BIGINT AS n_regions FROM facts"

REGIONAL_MEANS_SQL = (
    FACT_CTES
    + f"""SELECT region, avg({nan_null('total_frp')}) AS mean_total_frp, avg(detection_count) AS mean_detection_count
FROM facts GROUP BY region"""
)

_CORR_COLUMNS = ("detection_count", "total_frp", "temp_max", "temp_min", "precipitation", "wind_max", "humidity")


def _pearson(x: str, y: str) -> str:
    cx = nan_null(f"{x}::DOUBLE")
    cy = nan_null(f"{y}::DOUBLE")
    if x == y:
        return f"(CASE WHEN regr_sxx({cx}, {cx}) > 0 THEN 1.0 END)"
    sxx = f"regr_sxx({cy}, {cx})"
    syy = f"regr_syy({cy}, {cx})"
    return f"(CASE WHEN {sxx} > 0 AND {syy} > 0 THEN greatest(-1.0, least(1.0, regr_sxy({cy}, {cx}) / sqrt({sxx} * {syy}))) END)"


def _correlation(by: str) -> str:
    parts = []
    select_by = f"{by}, " if by else ""
    group_by = f" GROUP BY {by}" if by else ""
    for x in _CORR_COLUMNS:
        for y in _CORR_COLUMNS:
            parts.append(
                f"SELECT {select_by}'{x}' AS col_x, '{y}' AS col_y, {_pearson(x, y)} AS r FROM facts{group_by}"
            )
    return FACT_CTES + "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _correlation("")

CORRELATION_BY_REGION_SQL = _correlation("region")

_QUARTILES = """vals AS (SELECT region, total_frp AS v FROM facts WHERE total_frp IS NOT NULL AND NOT isnan(total_frp)),
quart AS (
  SELECT region, count(*)::BIGINT AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM vals GROUP BY region),
fences AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM quart)"""

BOX_STATS_SQL = (
    FACT_CTES
    + ", "
    + _QUARTILES
    + """
SELECT f.region, f.n, f.q1, f.median, f.q3,
       least(f.q1, min(v.v) FILTER (WHERE v.v >= f.lo)) AS whisker_low,
       greatest(f.q3, max(v.v) FILTER (WHERE v.v <= f.hi)) AS whisker_high
FROM fences f JOIN vals v USING (region)
GROUP BY f.region, f.n, f.q1, f.median, f.q3"""
)

BOX_OUTLIERS_SQL = (
    FACT_CTES
    + ", "
    + _QUARTILES
    + """
SELECT x.*, CASE WHEN x.total_frp < f.lo THEN 'low' ELSE 'high' END AS side
FROM facts x JOIN fences f USING (region)
WHERE x.total_frp IS NOT NULL AND NOT isnan(x.total_frp) AND (x.total_frp < f.lo OR x.total_frp > f.hi)"""
)

FRP_LOG_HISTOGRAM_SQL = (
    FACT_CTES
    + """, binned AS (
  SELECT region, total_frp AS v, floor(log10(total_frp))::INTEGER AS g FROM facts
  WHERE total_frp > 0 AND NOT isnan(total_frp))
SELECT region, (CASE WHEN pow(10.0, g) > v THEN g - 1 WHEN pow(10.0, g + 1) <= v THEN g + 1 ELSE g END)::INTEGER AS bin,
       count(*)::BIGINT AS n
FROM binned GROUP BY ALL"""
)

FRP_BY_TEMPERATURE_BINS_SQL = (
    FACT_CTES
    + f"""SELECT region, (5 * floor(temp_max / 5) + 0.0)::DOUBLE AS bin_low, count(*)::BIGINT AS n,
       avg({nan_null('total_frp')}) AS mean_total_frp, avg(detection_count) AS mean_detection_count,
       avg({nan_null('humidity')}) AS mean_humidity
FROM facts WHERE temp_max IS NOT NULL AND NOT isnan(temp_max) GROUP BY ALL"""
)

MODEL_FEATURES_SQL = (
    FACT_CTES
    + "SELECT "
    + ", ".join(f"coalesce({nan_null(m)}, 0.0) AS {m}" for m in ("temp_max", "temp_min", "precipitation", "wind_max", "humidity"))
    + ", total_frp FROM facts"
)
