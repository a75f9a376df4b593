"""Nearest-neighbour join of fire cell-days to weather points within a radius.

Which points lie near a cell does not depend on the day, so it is found once
for each distinct cell and point.  Candidate pairs come from an equi-join on
(region, space bucket): the sphere's unit vectors are bucketed into cubes
whose side is the chord of the search radius, so every point within the radius
of a cell lies in one of the 27 cubes around it.  Exact great-circle distances
then decide.  Each cell keeps its points by distance, with the periods in which
they have weather, so a cell-day picks its point without meeting the others.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firegrid.config import EARTH_RADIUS_KM, MEASURES
from firegrid.functions.grid import great_circle_km, unit_vector
from firegrid.operators.activity import complete_keys
from firegrid.session import store

CELL = ("region", "grid_lat", "grid_lon")


def _bucket_columns(lat, lon, side: float):
    x, y, z = unit_vector(lat, lon)
    return [F.floor(c / F.lit(side)).cast("long") for c in (x, y, z)]


def _periods(points: DataFrame) -> DataFrame:
    """Each point of a region with its runs of consecutive days, as ``periods``.

    ``points`` has one row per point and day.
    """
    point = ("region", "latitude", "longitude")
    by_day = Window.partitionBy(*point).orderBy("date")
    runs = points.select(*point, "date", F.date_sub("date", F.row_number().over(by_day)).alias("run"))
    runs = runs.groupBy(*point, "run").agg(F.struct(F.min("date").alias("first"), F.max("date").alias("last")).alias("period"))
    return runs.groupBy(*point).agg(F.collect_list("period").alias("periods"))


def _points_near(cells: DataFrame, points: DataFrame, radius_km: float, radius_earth_km: float) -> DataFrame:
    """Each cell with the points of its region within the radius, nearest first, as ``near``."""
    # Chord length of the radius on the unit sphere, widened slightly so
    # rounding never drops a neighbour cube.
    side = 2.0 * math.sin(radius_km / (2.0 * radius_earth_km)) * 1.001
    bx, by, bz = _bucket_columns("latitude", "longitude", side)
    points = points.select("*", bx.alias("bx"), by.alias("by"), bz.alias("bz"))
    steps = F.array(F.lit(-1), F.lit(0), F.lit(1))
    asks = cells
    for name, bucket in zip(("bx", "by", "bz"), _bucket_columns("grid_lat", "grid_lon", side)):
        asks = asks.select("*", F.explode(steps).alias("step")).withColumn(name, bucket + F.col("step")).drop("step")
    distance = great_circle_km("grid_lat", "grid_lon", "latitude", "longitude", radius_earth_km)
    pairs = asks.join(points, ["region", "bx", "by", "bz"]).withColumn("distance_km", distance)
    point = F.struct("distance_km", "latitude", "longitude", "periods")
    near = pairs.where(F.col("distance_km") <= radius_km).groupBy("region", "grid_lat", "grid_lon")
    return near.agg(F.array_sort(F.collect_list(point)).alias("near"))


def nearest_point_facts(
    activity: DataFrame, days: DataFrame, radius_km: float = 50.0, radius_earth_km: float = EARTH_RADIUS_KM
) -> DataFrame:
    """Each activity row with the weather of the nearest point of its region that day.

    Candidates are weather rows of the same region and date with known
    coordinates.  The nearest point within ``radius_km`` wins (ties: smaller
    latitude, then smaller longitude); a point's several rows for the day are
    averaged per measure.  Activity without a point in range is absent.
    """
    points = (
        days.where(F.col("date").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy("region", "date", "latitude", "longitude")
        .agg(*[F.avg(m).alias(m) for m in MEASURES])
    )
    # Stored, as the cells are needed before the cell-days.
    activity = store(complete_keys(activity), "activity")
    near = _points_near(activity.select(*CELL).distinct(), _periods(points), radius_km, radius_earth_km)

    has_weather = lambda point: F.exists(point["periods"], lambda p: F.col("date").between(p["first"], p["last"]))
    nearest = F.slice(F.filter("near", has_weather), 1, 1)
    chosen = activity.join(near, list(CELL)).select(*activity.columns, F.explode(nearest).alias("point"))
    chosen = chosen.select(*activity.columns, "point.distance_km", "point.latitude", "point.longitude")
    return chosen.join(points, ["region", "date", "latitude", "longitude"]).select(
        *CELL,
        "date",
        "detection_count",
        "total_frp",
        F.col("latitude").alias("point_lat"),
        F.col("longitude").alias("point_lon"),
        "distance_km",
        *MEASURES,
    )
