"""Reference SQL (DuckDB) for the detection jobs in ``detection_jobs``.

Each constant states in plain SQL what the job of the same name returns,
over the stored tables registered as views.  Tests compare the two.
"""

from __future__ import annotations

from firegrid.plans.sql_terms import CATALOG_CTE, DETECTION_CTES, TYPED_CTE, day, number, segment

TYPED_DETECTIONS_SQL = "WITH " + TYPED_CTE + "\nSELECT * FROM typed"

DETECTION_CELLS_SQL = DETECTION_CTES + "SELECT * FROM cells"

CELL_DAY_ACTIVITY_SQL = DETECTION_CTES + "SELECT * FROM activity"

SELECT_DETECTIONS_SQL = (
    DETECTION_CTES.replace("WITH ", "WITH " + CATALOG_CTE + ",\n", 1)
    + """SELECT t.object_key, t.line_no, t.latitude, t.longitude, t.acq_date, t.frp, c.region
FROM typed t JOIN catalog c
  ON t.latitude BETWEEN c.min_lat AND c.max_lat AND t.longitude BETWEEN c.min_lon AND c.max_lon
WHERE t.acq_date BETWEEN DATE '2013-01-01' AND DATE '2025-03-31'"""
)

_CHECKS = f"""checked AS (
  SELECT object_key, line_no,
    CASE WHEN {number('latitude')} IS NULL OR abs({number('latitude')}) > 90 THEN 'bad_latitude'
         WHEN {number('longitude')} IS NULL OR abs({number('longitude')}) > 180 THEN 'bad_longitude'
         WHEN {day('acq_date')} IS NULL THEN 'bad_date'
         WHEN frp IS NOT NULL AND ({number('frp')} IS NULL OR {number('frp')} < 0) THEN 'bad_frp' END AS reason,
    latitude AS raw_latitude, longitude AS raw_longitude, acq_date AS raw_acq_date, frp AS raw_frp
  FROM fire_rows)"""

QUARANTINE_DETECTION_ROWS_SQL = (
    "WITH "
    + _CHECKS
    + """
SELECT object_key, line_no, reason,
       CASE reason WHEN 'bad_latitude' THEN raw_latitude WHEN 'bad_longitude' THEN raw_longitude
                   WHEN 'bad_date' THEN raw_acq_date ELSE raw_frp END AS raw_value
FROM checked WHERE reason IS NOT NULL"""
)

_INVALID = f"""({number('latitude')} IS NULL OR abs({number('latitude')}) > 90
  OR {number('longitude')} IS NULL OR abs({number('longitude')}) > 180
  OR {day('acq_date')} IS NULL
  OR (frp IS NOT NULL AND ({number('frp')} IS NULL OR {number('frp')} < 0)))"""

VALIDATED_DETECTIONS_SQL = f"""SELECT object_key, line_no, {segment('object_key', 2)} AS region,
       {number('latitude')} AS latitude, {number('longitude')} AS longitude,
       {day('acq_date')} AS acq_date, {number('frp')} AS frp
FROM fire_rows WHERE NOT {_INVALID}"""

_TIMED = "regexp_full_match(acq_time, '([01][0-9]|2[0-3])[0-5][0-9]')"

DETECTION_ARCHIVE_SQL = f"""WITH typed AS (
  SELECT {segment('object_key', 2)} AS region, object_key, line_no,
         {number('latitude')} AS latitude, {number('longitude')} AS longitude, {day('acq_date')} AS acq_date,
         CASE WHEN {_TIMED} THEN {day('acq_date')} + to_minutes(TRY_CAST(acq_time[1:2] AS INTEGER) * 60
              + TRY_CAST(acq_time[3:4] AS INTEGER)) END AS acquired_at,
         satellite, instrument, confidence, version, daynight,
         {number('bright_ti4')} AS bright_ti4, {number('bright_ti5')} AS bright_ti5,
         {number('scan')} AS scan, {number('track')} AS track, {number('frp')} AS frp
  FROM (SELECT DISTINCT ON (object_key, line_no) * FROM fire_rows) WHERE NOT {_INVALID}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY region, latitude, longitude, acquired_at, satellite
                               ORDER BY object_key, line_no) AS place FROM typed)
SELECT * EXCLUDE (place) FROM ranked
WHERE place = 1 OR region IS NULL OR latitude IS NULL OR longitude IS NULL OR acquired_at IS NULL OR satellite IS NULL"""

_WINDOW_START = day("regexp_extract(object_key, '([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$', 1)")

LATE_DETECTION_ROWS_SQL = (
    "WITH "
    + TYPED_CTE
    + f"""
SELECT object_key, line_no, {_WINDOW_START} AS window_start, acq_date,
       (acq_date - {_WINDOW_START})::INTEGER AS days_from_window
FROM typed
WHERE acq_date IS NOT NULL AND ((acq_date - {_WINDOW_START}) < 0 OR (acq_date - {_WINDOW_START}) > 4)"""
)

OUT_OF_BOX_DETECTIONS_SQL = (
    "WITH "
    + TYPED_CTE
    + ",\n"
    + CATALOG_CTE
    + """
SELECT t.object_key, t.line_no, t.region, t.latitude, t.longitude,
       (SELECT min(c2.region) FROM catalog c2
         WHERE t.latitude BETWEEN c2.min_lat AND c2.max_lat
           AND t.longitude BETWEEN c2.min_lon AND c2.max_lon) AS box_region
FROM typed t LEFT JOIN catalog c ON t.region = c.region
WHERE t.latitude IS NOT NULL AND t.longitude IS NOT NULL
  AND (c.region IS NULL OR NOT (t.latitude BETWEEN c.min_lat AND c.max_lat
                                AND t.longitude BETWEEN c.min_lon AND c.max_lon))"""
)

_OFF_WINDOW = f"""({day('acq_date')} IS NOT NULL AND ({day('acq_date')} - {_WINDOW_START} < 0
  OR {day('acq_date')} - {_WINDOW_START} > 4))"""

DETECTION_FILE_PROFILE_SQL = f"""SELECT object_key, {segment('object_key', 2)} AS region, {_WINDOW_START} AS window_start,
       count(*)::BIGINT AS rows, count(DISTINCT line_no)::BIGINT AS distinct_lines,
       (count(*) - count(DISTINCT line_no))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE {_INVALID})::BIGINT AS invalid_rows,
       count(*) FILTER (WHERE {_OFF_WINDOW})::BIGINT AS off_window_rows,
       min({day('acq_date')}) AS min_date, max({day('acq_date')}) AS max_date
FROM fire_rows GROUP BY object_key"""

REPEATED_DETECTION_ROWS_SQL = """SELECT object_key, line_no, count(*)::BIGINT AS copies
FROM fire_rows GROUP BY object_key, line_no HAVING count(*) > 1"""

CROSS_FILE_DUPLICATE_DETECTIONS_SQL = """SELECT latitude, longitude, acq_date, acq_time, satellite,
       count(DISTINCT object_key)::BIGINT AS files, min(object_key) AS first_key, count(*)::BIGINT AS rows
FROM fire_rows
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND acq_date IS NOT NULL
  AND acq_time IS NOT NULL AND satellite IS NOT NULL
GROUP BY latitude, longitude, acq_date, acq_time, satellite
HAVING count(DISTINCT object_key) > 1"""

_COMPLETE_ACTIVITY = "SELECT * FROM activity WHERE region IS NOT NULL AND grid_lat IS NOT NULL AND grid_lon IS NOT NULL AND date IS NOT NULL"

CELL_ACTIVITY_TOTALS_SQL = (
    DETECTION_CTES
    + f"""SELECT region, grid_lat, grid_lon, count(*)::BIGINT AS active_days,
       sum(detection_count)::BIGINT AS detections, sum(total_frp) AS total_frp,
       min(date) AS first_date, max(date) AS last_date
FROM ({_COMPLETE_ACTIVITY}) GROUP BY region, grid_lat, grid_lon"""
)

DAILY_REGION_ACTIVITY_SQL = (
    DETECTION_CTES
    + """SELECT region, acq_date AS date, count(*)::BIGINT AS detections, sum(frp) AS total_frp,
       count(DISTINCT CASE WHEN grid_lat IS NOT NULL AND grid_lon IS NOT NULL THEN (grid_lat, grid_lon) END)::BIGINT AS active_cells,
       max(frp) AS max_frp
FROM cells WHERE acq_date IS NOT NULL GROUP BY region, acq_date"""
)

MONTHLY_FIRE_CLIMATOLOGY_SQL = (
    "WITH "
    + TYPED_CTE
    + """
SELECT region, month(acq_date)::INTEGER AS month, count(*)::BIGINT AS detections, sum(frp) AS total_frp,
       count(DISTINCT acq_date)::BIGINT AS active_days, count(DISTINCT year(acq_date))::BIGINT AS years
FROM typed WHERE acq_date IS NOT NULL GROUP BY region, month(acq_date)"""
)

ANNUAL_REGION_TREND_SQL = (
    DETECTION_CTES.rstrip("\n")
    + """,
yearly AS (
  SELECT region, year(acq_date)::INTEGER AS year, count(*)::BIGINT AS detections, sum(frp) AS total_frp,
         count(DISTINCT CASE WHEN grid_lat IS NOT NULL AND grid_lon IS NOT NULL THEN (grid_lat, grid_lon) END)::BIGINT AS active_cells,
         count(DISTINCT acq_date)::BIGINT AS active_days
  FROM cells WHERE acq_date IS NOT NULL GROUP BY region, year(acq_date))
SELECT y.*, (y.detections - p.detections)::BIGINT AS detections_change
FROM yearly y LEFT JOIN yearly p ON p.region IS NOT DISTINCT FROM y.region AND p.year = y.year - 1"""
)

TOP_FIRE_CELL_DAYS_SQL = (
    DETECTION_CTES
    + f"""SELECT region, rank::INTEGER AS rank, grid_lat, grid_lon, date, detection_count, total_frp FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY total_frp DESC, detection_count DESC,
                                date, grid_lat, grid_lon) AS rank
  FROM ({_COMPLETE_ACTIVITY}) WHERE total_frp IS NOT NULL)
WHERE rank <= 10"""
)

FIRE_DAY_STREAKS_SQL = (
    DETECTION_CTES
    + f"""SELECT region, grid_lat, grid_lon, min(date) AS start_date, max(date) AS end_date,
       (max(date) - min(date) + 1)::INTEGER AS days, sum(detection_count)::BIGINT AS detections,
       sum(total_frp) AS total_frp
FROM (SELECT *, date - (row_number() OVER (PARTITION BY region, grid_lat, grid_lon ORDER BY date))::INTEGER AS island
      FROM ({_COMPLETE_ACTIVITY}))
GROUP BY region, grid_lat, grid_lon, island"""
)

HEAVY_HITTER_CELLS_SQL = (
    DETECTION_CTES.rstrip("\n")
    + """,
per_cell AS (
  SELECT region, grid_lat, grid_lon, count(*) AS c FROM cells
  WHERE grid_lat IS NOT NULL AND grid_lon IS NOT NULL GROUP BY ALL),
per_region AS (SELECT region, sum(c) AS d FROM per_cell GROUP BY region)
SELECT region, grid_lat, grid_lon, c::BIGINT AS estimated_detections
FROM per_cell JOIN per_region USING (region) WHERE c >= 0.01 * d"""
)

REGION_TOTALS_SQL = (
    "WITH "
    + TYPED_CTE
    + """
SELECT region, count(*)::BIGINT AS detections, count(frp)::BIGINT AS frp_rows, sum(frp) AS total_frp
FROM typed GROUP BY region"""
)
