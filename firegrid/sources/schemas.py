"""Declared schemas of raw inputs and stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

from firegrid.config import WEATHER_VARIABLES

# Columns of a detection CSV file from the fire API, in file order.
DETECTION_CSV_COLUMNS = (
    "latitude",
    "longitude",
    "bright_ti4",
    "scan",
    "track",
    "acq_date",
    "acq_time",
    "satellite",
    "instrument",
    "confidence",
    "version",
    "bright_ti5",
    "frp",
    "daynight",
)

# The detection columns the fact job needs.
DETECTION_USED_COLUMNS = ("latitude", "longitude", "acq_date", "frp")

FIRE_ROW_COLUMNS = ("object_key", "line_no") + DETECTION_CSV_COLUMNS

REGION_COLUMNS = ("region", "bbox", "point_lat", "point_lon")
LISTING_COLUMNS = ("object_key", "size_bytes", "last_modified")
FETCH_RESPONSE_COLUMNS = (
    "request_id",
    "region",
    "url",
    "object_key",
    "status",
    "fetched_at",
    "body",
)

DAILY_SCHEMA = T.StructType(
    [T.StructField("time", T.ArrayType(T.StringType()))]
    + [T.StructField(name, T.ArrayType(T.DoubleType())) for name, _ in WEATHER_VARIABLES]
)

# One weather document as the weather service returns it.
WEATHER_JSON_SCHEMA = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("generationtime_ms", T.DoubleType()),
        T.StructField("utc_offset_seconds", T.IntegerType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("daily", DAILY_SCHEMA),
        T.StructField("error", T.BooleanType()),
        T.StructField("reason", T.StringType()),
    ]
)

WEATHER_DOC_COLUMNS = ("object_key",) + tuple(f.name for f in WEATHER_JSON_SCHEMA.fields)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("grid_lat", T.DoubleType()),
        T.StructField("grid_lon", T.DoubleType()),
        T.StructField("date", T.DateType()),
        T.StructField("detection_count", T.LongType()),
        T.StructField("total_frp", T.DoubleType()),
        T.StructField("temp_max", T.DoubleType()),
        T.StructField("temp_min", T.DoubleType()),
        T.StructField("precipitation", T.DoubleType()),
        T.StructField("wind_max", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("region", T.StringType()),
    ]
)

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

LANDING_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("written", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)
