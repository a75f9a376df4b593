"""Study parameters shared by every job.

These are the defaults of the fire/weather study: the period, the request
window length, the grid resolution and the weather variables.  Every job
takes them as parameters so another study can change them without code
changes.
"""

from __future__ import annotations

import datetime as _dt

# Study period, inclusive on both ends.
STUDY_START = _dt.date(2013, 1, 1)
STUDY_END = _dt.date(2025, 3, 31)

# Detection requests cover this many days each (the largest the fire API allows).
WINDOW_DAYS = 5

# Grid cells per degree: 4 gives the 0.25-degree grid.
CELLS_PER_DEGREE = 4

# Satellite product requested from the fire API.
FIRE_SOURCE = "VIIRS_SNPP_SP"

# Request templates.  '{KEY}' is a literal placeholder for the caller's secret;
# the secret itself is filled in only inside the fetching task.
FIRE_API_BASE = "https://fire-api.example.invalid/api/area/csv"
WEATHER_API_BASE = "https://wx-archive.example.invalid/v1/archive"
KEY_PLACEHOLDER = "{KEY}"

# Daily weather variables requested from the weather service, in request order,
# with the fact-table column each one becomes.
WEATHER_VARIABLES = (
    ("temperature_2m_max", "temp_max"),
    ("temperature_2m_min", "temp_min"),
    ("precipitation_sum", "precipitation"),
    ("windspeed_10m_max", "wind_max"),
    ("relative_humidity_2m_mean", "humidity"),
)
MEASURES = tuple(name for _, name in WEATHER_VARIABLES)

# Columns of the fact table, in order.
FACT_COLUMNS = (
    "grid_lat",
    "grid_lon",
    "date",
    "detection_count",
    "total_frp",
    "temp_max",
    "temp_min",
    "precipitation",
    "wind_max",
    "humidity",
    "region",
)

# Columns correlated by the correlation analyses, in report order.
CORRELATION_COLUMNS = (
    "detection_count",
    "total_frp",
    "temp_max",
    "temp_min",
    "precipitation",
    "wind_max",
    "humidity",
)

# Model features and label of the forest analyses.
FEATURES = ("temp_max", "temp_min", "precipitation", "wind_max", "humidity")
LABEL = "total_frp"
# Models that are tested on later days learn from the days before this one.
HOLDOUT_START = _dt.date(2022, 1, 1)

# A response body is an error when this many leading characters mention 'error'.
ERROR_PREFIX_CHARS = 50
# Characters of an error body kept as an excerpt.
ERROR_EXCERPT_CHARS = 300

# Mean Earth radius used for great-circle distances, in km.
EARTH_RADIUS_KM = 6371.0
