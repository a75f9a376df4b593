"""Shared DuckDB SQL building blocks for the reference queries.

Each job's reference SQL (in the ``*_sql`` modules beside the jobs) states
what the job returns, in plain SQL over the stored tables registered as
views under their names.  Tests run it in DuckDB and compare with the Spark
result.  These fragments spell out the common terms once.
"""

from __future__ import annotations

TAB = "chr(9)"


def number(x: str) -> str:
    """Text trimmed of spaces and tabs read as a finite plain decimal, else NULL."""
    trimmed = f"trim({x}, ' ' || {TAB})"
    return (
        f"(CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST({trimmed} AS DOUBLE)) THEN TRY_CAST({trimmed} AS DOUBLE) END)"
    )


def day(x: str) -> str:
    """Text as a DATE when exactly yyyy-mm-dd and a real calendar day, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)"
    )


def segment(key: str, i: int) -> str:
    return f"(CASE WHEN len(string_split({key}, '/')) >= {i} THEN string_split({key}, '/')[{i}] END)"


def snap(x: str) -> str:
    return f"(round({x} * 4) / 4 + 0.0)"


def nan_null(x: str) -> str:
    return f"(CASE WHEN NOT isnan({x}) THEN {x} END)"


TYPED_CTE = f"""typed AS (
  SELECT object_key, line_no, {segment('object_key', 2)} AS region,
         {number('latitude')} AS latitude, {number('longitude')} AS longitude,
         {day('acq_date')} AS acq_date, {number('frp')} AS frp
  FROM fire_rows)"""

CELLS_CTE = f"""cells AS (
  SELECT *, {snap('latitude')} AS grid_lat, {snap('longitude')} AS grid_lon FROM typed)"""

ACTIVITY_CTE = """activity AS (
  SELECT region, grid_lat, grid_lon, acq_date AS date,
         count(*)::BIGINT AS detection_count, sum(frp) AS total_frp
  FROM cells GROUP BY region, grid_lat, grid_lon, acq_date)"""

_LISTS = (
    "time",
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "windspeed_10m_max",
    "relative_humidity_2m_mean",
)
_LONGEST = "greatest(" + ", ".join(f"len(daily.{n})" for n in _LISTS) + ")"
_COMPLETE = " AND ".join(["daily IS NOT NULL"] + [f"daily.{n} IS NOT NULL" for n in _LISTS])

WEATHER_DAYS_CTE = f"""wpos AS (
  SELECT object_key, latitude, longitude, daily, unnest(range(1, {_LONGEST} + 1)) AS i
  FROM weather_docs WHERE {_COMPLETE}),
wdays AS (
  SELECT object_key, {segment('object_key', 2)} AS region, i::INTEGER AS day_index,
         latitude, longitude, {snap('latitude')} AS grid_lat, {snap('longitude')} AS grid_lon,
         {day('daily.time[i]')} AS date,
         daily.temperature_2m_max[i] AS temp_max, daily.temperature_2m_min[i] AS temp_min,
         daily.precipitation_sum[i] AS precipitation, daily.windspeed_10m_max[i] AS wind_max,
         daily.relative_humidity_2m_mean[i] AS humidity
  FROM wpos)"""

FACTS_CTE = """facts AS (
  SELECT a.grid_lat, a.grid_lon, a.date, a.detection_count, a.total_frp,
         w.temp_max, w.temp_min, w.precipitation, w.wind_max, w.humidity, a.region
  FROM activity a JOIN wdays w
    ON a.region = w.region AND a.grid_lat = w.grid_lat AND a.grid_lon = w.grid_lon AND a.date = w.date)"""

DETECTION_CTES = "WITH " + ",\n".join([TYPED_CTE, CELLS_CTE, ACTIVITY_CTE]) + "\n"
WEATHER_CTES = "WITH " + WEATHER_DAYS_CTE + "\n"
FACT_CTES = "WITH " + ",\n".join([TYPED_CTE, CELLS_CTE, ACTIVITY_CTE, WEATHER_DAYS_CTE, FACTS_CTE]) + "\n"

CATALOG_CTE = """catalog AS (
  SELECT region,
         TRY_CAST(trim(string_split(bbox, ',')[1]) AS DOUBLE) AS min_lon,
         TRY_CAST(trim(string_split(bbox, ',')[2]) AS DOUBLE) AS min_lat,
         TRY_CAST(trim(string_split(bbox, ',')[3]) AS DOUBLE) AS max_lon,
         TRY_CAST(trim(string_split(bbox, ',')[4]) AS DOUBLE) AS max_lat,
         point_lat AS lat, point_lon AS lon
  FROM regions)"""

WINDOWS_CTE = """windows AS (
  SELECT r.region, r.bbox, CAST(s.ws AS DATE) AS window_start
  FROM regions r,
       (SELECT unnest(generate_series(DATE '2013-01-01', DATE '2025-03-31', INTERVAL 5 DAY)) AS ws) s)"""
