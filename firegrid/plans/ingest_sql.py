"""Reference SQL (DuckDB) for the planning and download jobs in ``ingest_jobs``."""

from __future__ import annotations

from firegrid.plans.sql_terms import CATALOG_CTE, FACT_CTES, WINDOWS_CTE, segment

REGION_CATALOG_SQL = "WITH " + CATALOG_CTE + "\nSELECT * FROM catalog"

REQUEST_WINDOWS_SQL = "WITH " + WINDOWS_CTE + "\nSELECT region, window_start, window_start + 4 AS window_end FROM windows"

_KEY = "'detections/' || region || '/' || strftime(window_start, '%Y-%m-%d') || '.csv'"

DETECTION_MANIFEST_SQL = (
    "WITH "
    + WINDOWS_CTE
    + f"""
SELECT region, window_start,
       'https://fire-api.example.invalid/api/area/csv/{{KEY}}/VIIRS_SNPP_SP/' || replace(bbox, ' ', '') || '/5/'
         || strftime(window_start, '%Y-%m-%d') AS url,
       {_KEY} AS object_key
FROM windows"""
)

WEATHER_MANIFEST_SQL = """SELECT region,
       'https://wx-archive.example.invalid/v1/archive?latitude=' ||
         CASE WHEN point_lat = trunc(point_lat) THEN printf('%.1f', point_lat) ELSE point_lat::VARCHAR END ||
       '&longitude=' ||
         CASE WHEN point_lon = trunc(point_lon) THEN printf('%.1f', point_lon) ELSE point_lon::VARCHAR END ||
       '&start_date=2013-01-01&end_date=2025-03-31&daily=temperature_2m_max,temperature_2m_min,precipitation_sum,windspeed_10m_max,relative_humidity_2m_mean&timezone=auto' AS url,
       'weather/' || region || '/2013-01-01_to_2025-03-31.json' AS object_key
FROM regions"""

PENDING_DETECTION_REQUESTS_SQL = (
    "WITH "
    + WINDOWS_CTE
    + f"""
SELECT region, window_start, {_KEY} AS object_key FROM windows
WHERE {_KEY} NOT IN (SELECT object_key FROM object_listing)"""
)

_FLAG = "coalesce(contains(lower(substr(body, 1, 50)), 'error'), false)"

FLAG_ERROR_PAYLOADS_SQL = f"""SELECT request_id, object_key, status, {_FLAG} AS is_error,
       CASE WHEN {_FLAG} THEN substr(body, 1, 300) END AS error_excerpt
FROM fetch_responses"""

UNEXPECTED_LANDED_OBJECTS_SQL = (
    "WITH "
    + WINDOWS_CTE
    + f"""
SELECT object_key, size_bytes, last_modified FROM object_listing
WHERE object_key NOT IN (SELECT {_KEY} FROM windows)"""
)

LANDING_COVERAGE_BY_REGION_SQL = (
    "WITH "
    + WINDOWS_CTE
    + f"""
SELECT w.region, count(*)::BIGINT AS expected_windows, count(l.object_key)::BIGINT AS stored_windows,
       (count(*) - count(l.object_key))::BIGINT AS pending_windows,
       min(w.window_start) FILTER (WHERE l.object_key IS NULL) AS first_pending_start,
       coalesce(sum(l.size_bytes), 0)::BIGINT AS stored_bytes
FROM windows w LEFT JOIN object_listing l ON l.object_key = {_KEY.replace('region', 'w.region').replace('window_start', 'w.window_start')}
GROUP BY w.region"""
)

_GOOD = f"(status = 200 AND NOT {_FLAG})"

_ATTEMPTS = f"""summary AS (
  SELECT object_key, count(*)::BIGINT AS attempts,
         arg_max(status, (fetched_at, request_id)) AS last_status,
         count(*) FILTER (WHERE {_FLAG})::BIGINT AS flagged_attempts,
         coalesce(bool_or({_GOOD}), false) AS landed,
         arg_max(request_id, (fetched_at, request_id)) FILTER (WHERE {_GOOD}) AS landed_request_id,
         arg_max(substr(body, 1, 300), (fetched_at, request_id)) FILTER (WHERE {_FLAG}) AS error_excerpt
  FROM fetch_responses GROUP BY object_key)"""

DETECTION_INGEST_RUN_SQL = (
    "WITH "
    + WINDOWS_CTE
    + ",\n"
    + _ATTEMPTS
    + f""",
pending AS (
  SELECT region, window_start, {_KEY} AS object_key FROM windows
  WHERE {_KEY} NOT IN (SELECT object_key FROM object_listing))
SELECT p.region, p.window_start, p.object_key, coalesce(s.attempts, 0)::BIGINT AS attempts,
       s.last_status::INTEGER AS last_status, coalesce(s.landed, false) AS landed, s.landed_request_id
FROM pending p LEFT JOIN summary s USING (object_key)"""
)

WEATHER_INGEST_RUN_SQL = (
    "WITH "
    + _ATTEMPTS
    + f"""
SELECT object_key, {segment('object_key', 2)} AS region, attempts, last_status::INTEGER AS last_status,
       flagged_attempts, landed, landed_request_id, error_excerpt
FROM summary WHERE starts_with(object_key, 'weather/')"""
)

LANDED_PAYLOADS_SQL = f"""SELECT object_key, {segment('object_key', 2)} AS region,
       arg_max(request_id, (fetched_at, request_id)) AS request_id,
       max(fetched_at) AS fetched_at,
       arg_max(octet_length(encode(body)), (fetched_at, request_id))::BIGINT AS body_bytes
FROM fetch_responses WHERE {_GOOD} GROUP BY object_key"""

LATEST_RESPONSE_SQL = """SELECT object_key, arg_max(request_id, (fetched_at, request_id)) AS request_id,
       arg_max(status, (fetched_at, request_id)) AS status, max(fetched_at) AS fetched_at,
       count(*)::BIGINT AS attempts
FROM fetch_responses GROUP BY object_key"""

MISSING_WEATHER_PLAN_SQL = (
    FACT_CTES
    + """, lacking AS (
  SELECT region, grid_lat + 0.0 AS grid_lat, grid_lon + 0.0 AS grid_lon, year(date)::INTEGER AS year, count(*)::BIGINT AS fire_days
  FROM activity a
  WHERE region IS NOT NULL AND grid_lat BETWEEN -90 AND 90 AND grid_lon BETWEEN -180 AND 180
    AND date BETWEEN DATE '2013-01-01' AND DATE '2025-03-31'
    AND NOT EXISTS (SELECT 1 FROM wdays w WHERE w.region = a.region AND w.grid_lat = a.grid_lat
                    AND w.grid_lon = a.grid_lon AND w.date = a.date)
  GROUP BY ALL),
named AS (
  SELECT *, printf('%.2f', grid_lat) AS lat, printf('%.2f', grid_lon) AS lon, year || '-01-01' AS first,
         CASE WHEN year = 2025 THEN '2025-03-31' ELSE year || '-12-31' END AS last
  FROM lacking)
SELECT region, grid_lat, grid_lon, year, fire_days,
       'https://wx-archive.example.invalid/v1/archive?latitude=' || lat || '&longitude=' || lon || '&start_date=' || first
         || '&end_date=' || last || '&daily=temperature_2m_max,temperature_2m_min,precipitation_sum,windspeed_10m_max,'
         || 'relative_humidity_2m_mean&timezone=auto' AS url,
       'weather/' || region || '/p' || lat || '_' || lon || '/' || first || '_to_' || last || '.json' AS object_key
FROM named"""
)
