"""Reference SQL (DuckDB) for the weather jobs in ``weather_jobs``."""

from __future__ import annotations

from firegrid.plans.sql_terms import CATALOG_CTE, WEATHER_CTES, day, segment, snap

WEATHER_DAYS_SQL = WEATHER_CTES + "SELECT * FROM wdays"

SELECT_WEATHER_SQL = (
    WEATHER_CTES.rstrip("\n")
    + ",\n"
    + CATALOG_CTE
    + f"""
SELECT w.region, w.latitude, w.longitude, w.date, w.temp_max, w.temp_min, w.precipitation, w.wind_max, w.humidity
FROM wdays w JOIN catalog c
  ON w.region = c.region AND w.grid_lat = {snap('c.lat')} AND w.grid_lon = {snap('c.lon')}
WHERE w.date BETWEEN DATE '2013-01-01' AND DATE '2025-03-31'"""
)

REGION_WEATHER_COVERAGE_SQL = (
    WEATHER_CTES.rstrip("\n")
    + ",\n"
    + CATALOG_CTE
    + f""",
found AS (
  SELECT DISTINCT w.region, w.date FROM wdays w JOIN catalog c
    ON w.region = c.region AND w.grid_lat = {snap('c.lat')} AND w.grid_lon = {snap('c.lon')}
  WHERE w.date BETWEEN DATE '2013-01-01' AND DATE '2025-03-31'),
years AS (
  SELECT y::INTEGER AS year, (least(make_date(y, 12, 31), DATE '2025-03-31') - make_date(y, 1, 1) + 1)::INTEGER AS days
  FROM (SELECT unnest(range(2013, 2026)) AS y))
SELECT r.region, y.year, y.days, count(f.date)::BIGINT AS weather_days, count(f.date) / y.days AS share
FROM (SELECT DISTINCT region FROM regions) r CROSS JOIN years y
LEFT JOIN found f ON f.region = r.region AND year(f.date) = y.year
GROUP BY r.region, y.year, y.days"""
)

WEATHER_POINT_CATALOG_SQL = (
    WEATHER_CTES
    + """SELECT region, latitude, longitude, min(grid_lat) AS grid_lat, min(grid_lon) AS grid_lon,
       count(DISTINCT object_key)::BIGINT AS n_docs, count(DISTINCT date)::BIGINT AS n_days,
       min(date) AS first_date, max(date) AS last_date,
       (max(date) - min(date) + 1 - count(DISTINCT date))::BIGINT AS missing_days
FROM wdays WHERE date IS NOT NULL GROUP BY region, latitude, longitude"""
)

OVERLAPPING_WEATHER_DAYS_SQL = (
    WEATHER_CTES
    + """SELECT region, grid_lat, grid_lon, date, count(*)::BIGINT AS rows,
       count(DISTINCT object_key)::BIGINT AS docs,
       (count(DISTINCT temp_max) > 1 OR count(DISTINCT temp_min) > 1 OR count(DISTINCT precipitation) > 1
        OR count(DISTINCT wind_max) > 1 OR count(DISTINCT humidity) > 1) AS conflicting
FROM wdays WHERE date IS NOT NULL GROUP BY region, grid_lat, grid_lon, date HAVING count(*) > 1"""
)

_LISTS = ("time", "temperature_2m_max", "temperature_2m_min", "precipitation_sum", "windspeed_10m_max",
          "relative_humidity_2m_mean")
_NULL_LISTS = " + ".join(f"(daily.{n} IS NULL)::INTEGER" for n in _LISTS)
_LENGTHS = "list_filter([" + ", ".join(f"len(daily.{n})" for n in _LISTS) + "], lambda x: x IS NOT NULL)"
_NULL_VALUES = " + ".join(f"coalesce(len(list_filter(daily.{n}, lambda x: x IS NULL)), 0)" for n in _LISTS[1:])

WEATHER_DOC_PROFILE_SQL = f"""SELECT object_key, {segment('object_key', 2)} AS region,
       coalesce(error, false) AS is_error, daily IS NULL AS daily_null,
       (CASE WHEN daily IS NULL THEN 6 ELSE {_NULL_LISTS} END)::INTEGER AS null_lists,
       coalesce(len(daily.time), 0)::INTEGER AS n_time,
       coalesce(daily IS NOT NULL AND list_max({_LENGTHS}) <> list_min({_LENGTHS}), false) AS ragged,
       (CASE WHEN daily IS NULL THEN 0 ELSE {_NULL_VALUES} END)::BIGINT AS null_values,
       CASE WHEN len(daily.time) > 0 THEN {day('daily.time[1]')} END AS first_day,
       CASE WHEN len(daily.time) > 0 THEN {day('daily.time[len(daily.time)]')} END AS last_day
FROM weather_docs"""
