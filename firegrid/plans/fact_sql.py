"""Reference SQL (DuckDB) for the fact jobs in ``fact_jobs`` and ``fact_table``."""

from __future__ import annotations

from firegrid.plans.sql_terms import FACT_CTES, TYPED_CTE, WEATHER_DAYS_CTE, snap

BUILD_CELL_DAY_FACTS_SQL = FACT_CTES + "SELECT * FROM facts"

REGION_FACT_COUNTS_SQL = (
    FACT_CTES
    + """SELECT coalesce(r.region, c.region) AS region, coalesce(c.n, 0)::BIGINT AS fact_count
FROM (SELECT DISTINCT region FROM regions) r
FULL OUTER JOIN (SELECT region, count(*) AS n FROM facts GROUP BY region) c ON r.region = c.region"""
)

_WITHOUT_REPEATS_CTES = (
    "WITH "
    + TYPED_CTE.replace("FROM fire_rows)", "FROM (SELECT DISTINCT ON (object_key, line_no) * FROM fire_rows))")
    + f""",
cells AS (SELECT *, {snap('latitude')} AS grid_lat, {snap('longitude')} AS grid_lon FROM typed),
activity AS (
  SELECT region, grid_lat, grid_lon, acq_date AS date, count(*)::BIGINT AS detection_count, sum(frp) AS total_frp
  FROM cells GROUP BY ALL),
{WEATHER_DAYS_CTE},
combined AS (
  SELECT region, grid_lat, grid_lon, date, avg(temp_max) AS temp_max, avg(temp_min) AS temp_min,
         avg(precipitation) AS precipitation, avg(wind_max) AS wind_max, avg(humidity) AS humidity
  FROM wdays WHERE date IS NOT NULL GROUP BY ALL)
"""
)

FACTS_WITHOUT_REPEATS_SQL = (
    _WITHOUT_REPEATS_CTES
    + """SELECT a.grid_lat, a.grid_lon, a.date, a.detection_count, a.total_frp,
       w.temp_max, w.temp_min, w.precipitation, w.wind_max, w.humidity, a.region
FROM activity a JOIN combined w
  ON a.region = w.region AND a.grid_lat = w.grid_lat AND a.grid_lon = w.grid_lon AND a.date = w.date"""
)

FIRE_OCCURRENCE_PANEL_SQL = (
    _WITHOUT_REPEATS_CTES
    + """SELECT w.grid_lat, w.grid_lon, w.date, coalesce(a.detection_count, 0)::BIGINT AS detection_count,
       CASE WHEN a.date IS NULL THEN 0.0::DOUBLE ELSE a.total_frp END AS total_frp,
       w.temp_max, w.temp_min, w.precipitation, w.wind_max, w.humidity, w.region
FROM combined w LEFT JOIN activity a
  ON a.region = w.region AND a.grid_lat = w.grid_lat AND a.grid_lon = w.grid_lon AND a.date = w.date
WHERE a.date IS NOT NULL OR (w.date >= DATE '2013-01-01' AND 'detections/' || w.region || '/' ||
      strftime(w.date - ((w.date - DATE '2013-01-01') % 5)::INTEGER, '%Y-%m-%d') || '.csv'
      IN (SELECT object_key FROM object_listing WHERE object_key IS NOT NULL))"""
)

WEATHER_MATCH_RATE_SQL = (
    FACT_CTES
    + """, flagged AS (
  SELECT a.*, EXISTS (SELECT 1 FROM wdays w WHERE w.region = a.region AND w.grid_lat = a.grid_lat
                       AND w.grid_lon = a.grid_lon AND w.date = a.date) AS matched
  FROM activity a)
SELECT region, count(*)::BIGINT AS cell_days, count(*) FILTER (WHERE matched)::BIGINT AS matched_cell_days,
       sum(detection_count)::BIGINT AS detections,
       coalesce(sum(detection_count) FILTER (WHERE matched), 0)::BIGINT AS matched_detections,
       coalesce(sum(detection_count) FILTER (WHERE matched), 0) / sum(detection_count) AS match_share
FROM flagged GROUP BY region"""
)

_DAILY_RAIN = """rain AS (
  SELECT region, grid_lat, grid_lon, date, avg(precipitation) AS p
  FROM wdays WHERE date IS NOT NULL GROUP BY ALL),
fire AS (SELECT DISTINCT region, grid_lat, grid_lon, date FROM facts)"""

ANTECEDENT_PRECIPITATION_SQL = (
    FACT_CTES
    + ", "
    + _DAILY_RAIN
    + """
SELECT f.region, f.grid_lat, f.grid_lon, f.date,
       sum(r.p) FILTER (WHERE r.date < f.date) AS precip_prev_7d,
       count(r.p) FILTER (WHERE r.date < f.date)::INTEGER AS days_with_data,
       max(r.p) FILTER (WHERE r.date = f.date) AS precip_same_day
FROM fire f LEFT JOIN rain r
  ON r.region = f.region AND r.grid_lat = f.grid_lat AND r.grid_lon = f.grid_lon
 AND r.date BETWEEN f.date - 7 AND f.date
GROUP BY f.region, f.grid_lat, f.grid_lon, f.date"""
)

DAYS_SINCE_RAIN_SQL = (
    FACT_CTES
    + ", "
    + _DAILY_RAIN
    + """
SELECT f.region, f.grid_lat, f.grid_lon, f.date, max(r.date) AS last_rain_date,
       (f.date - max(r.date))::INTEGER AS days_since_rain
FROM fire f LEFT JOIN rain r
  ON r.region = f.region AND r.grid_lat = f.grid_lat AND r.grid_lon = f.grid_lon
 AND r.date < f.date AND r.p >= 1.0
GROUP BY f.region, f.grid_lat, f.grid_lon, f.date"""
)

_MEASURES = ("temp_max", "temp_min", "precipitation", "wind_max", "humidity")

FIRE_VS_ALL_DAYS_WEATHER_SQL = (
    FACT_CTES
    + """, cellset AS (SELECT DISTINCT region, grid_lat, grid_lon FROM facts),
alldays AS (SELECT w.* FROM wdays w JOIN cellset c USING (region, grid_lat, grid_lon) WHERE w.date IS NOT NULL),
fire_long AS ("""
    + " UNION ALL ".join(
        f"SELECT region, '{m}' AS measure, avg(CASE WHEN NOT isnan({m}) THEN {m} END) AS v FROM facts GROUP BY region"
        for m in _MEASURES
    )
    + """),
all_long AS ("""
    + " UNION ALL ".join(
        f"SELECT region, '{m}' AS measure, avg(CASE WHEN NOT isnan({m}) THEN {m} END) AS v FROM alldays GROUP BY region"
        for m in _MEASURES
    )
    + """)
SELECT f.region, f.measure, f.v AS fire_mean, a.v AS all_mean, f.v - a.v AS difference
FROM fire_long f LEFT JOIN all_long a ON a.region = f.region AND a.measure = f.measure"""
)


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    dp = f"(radians({lat2}) - radians({lat1}))"
    dl = f"(radians({lon2}) - radians({lon1}))"
    h = f"(pow(sin({dp} / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin({dl} / 2), 2))"
    return f"(2 * 6371.0 * asin(least(1.0, sqrt({h}))))"


NEAREST_POINT_FACTS_SQL = (
    FACT_CTES
    + f""", points AS (
  SELECT region, date, latitude, longitude, avg(temp_max) AS temp_max, avg(temp_min) AS temp_min,
         avg(precipitation) AS precipitation, avg(wind_max) AS wind_max, avg(humidity) AS humidity
  FROM wdays WHERE date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL),
cand AS (
  SELECT a.region, a.grid_lat, a.grid_lon, a.date, a.detection_count, a.total_frp,
         p.latitude AS point_lat, p.longitude AS point_lon,
         {_haversine('a.grid_lat', 'a.grid_lon', 'p.latitude', 'p.longitude')} AS distance_km,
         p.temp_max, p.temp_min, p.precipitation, p.wind_max, p.humidity
  FROM activity a JOIN points p ON a.region = p.region AND a.date = p.date
  WHERE a.grid_lat IS NOT NULL AND a.grid_lon IS NOT NULL)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY region, grid_lat, grid_lon, date
                               ORDER BY distance_km, point_lat, point_lon) AS rn
  FROM cand WHERE distance_km <= 50.0)
WHERE rn = 1"""
)

FIRE_WEATHER_ANOMALIES_SQL = (
    _WITHOUT_REPEATS_CTES
    + ", normal AS ("
    + " UNION ALL ".join(f"SELECT region, grid_lat, grid_lon, date, '{m}' AS measure, {m} AS value FROM combined" for m in _MEASURES)
    + """), fire AS (
  SELECT n.* FROM normal n JOIN activity a
    ON a.region = n.region AND a.grid_lat = n.grid_lat AND a.grid_lon = n.grid_lon AND a.date = n.date
  WHERE n.value IS NOT NULL),
years AS (SELECT DISTINCT year(date) + unnest([-1, 0, 1]) AS y FROM combined),
asked AS (
  SELECT f.*, make_date(y, month(f.date), least(day(f.date), day(last_day(make_date(y, month(f.date), 1)))))
              + unnest(range(-7, 8))::INTEGER AS near
  FROM fire f, years WHERE y <> year(f.date))
SELECT f.region, f.grid_lat, f.grid_lon, f.date, f.measure, f.value, count(w.value)::BIGINT AS normal_days,
       avg(w.value) AS normal_mean,
       (count(*) FILTER (round(w.value, 6) < round(f.value, 6)) + count(*) FILTER (round(w.value, 6) = round(f.value, 6)) / 2)
         / nullif(count(w.value), 0) AS percentile
FROM asked f LEFT JOIN normal w
  ON w.region = f.region AND w.grid_lat = f.grid_lat AND w.grid_lon = f.grid_lon AND w.measure = f.measure AND w.date = f.near
GROUP BY ALL"""
)
