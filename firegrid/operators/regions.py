"""Region dimension and the point-in-box range join.

Regions are configuration: a name, a box written as text (longitude
first) and the one point whose weather is requested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firegrid.plans.broadcast import broadcast_if_small


def region_catalog(regions: DataFrame) -> DataFrame:
    """Parse each region's box text into four bounds and keep its weather point.

    The text holds min_lon, min_lat, max_lon, max_lat separated by commas;
    spaces around each number are ignored.
    """
    parts = F.split(F.col("bbox"), ",")

    def bound(i):
        return F.trim(F.try_element_at(parts, F.lit(i))).try_cast("double")

    return regions.select(
        "region",
        bound(1).alias("min_lon"),
        bound(2).alias("min_lat"),
        bound(3).alias("max_lon"),
        bound(4).alias("max_lat"),
        F.col("point_lat").alias("lat"),
        F.col("point_lon").alias("lon"),
    )


def box_tiles(catalog: DataFrame) -> DataFrame:
    """One row per region and one-degree tile its box touches.

    The tile table grows with the area of the boxes, not with the data, so
    it can usually be broadcast; its size is checked before that happens.
    """
    lat_tiles = F.sequence(F.floor("min_lat"), F.floor("max_lat"))
    lon_tiles = F.sequence(F.floor("min_lon"), F.floor("max_lon"))
    return (
        catalog.where(
            F.col("min_lat").isNotNull()
            & F.col("max_lat").isNotNull()
            & F.col("min_lon").isNotNull()
            & F.col("max_lon").isNotNull()
            & (F.col("min_lat") <= F.col("max_lat"))
            & (F.col("min_lon") <= F.col("max_lon"))
        )
        .select(
            "region",
            "min_lat",
            "max_lat",
            "min_lon",
            "max_lon",
            F.explode(lat_tiles).alias("tile_lat"),
            lon_tiles.alias("lon_tiles"),
        )
        .select("*", F.explode("lon_tiles").alias("tile_lon"))
        .drop("lon_tiles")
    )


def boxes_containing(points: DataFrame, catalog: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Pair each point (latitude, longitude) with every region whose box holds it.

    Bounds are inclusive.  Points and boxes meet on the one-degree tile of
    the point, then the exact bounds are checked, so the work per point is
    the number of boxes sharing its tile.  The tile table is broadcast when
    its counted size allows, which also avoids shuffling (and skewing) the
    points; otherwise both sides are shuffled on the tile.
    """
    tiles = broadcast_if_small(box_tiles(catalog), max_broadcast_rows)
    keyed = points.withColumn("tile_lat", F.floor("latitude")).withColumn(
        "tile_lon", F.floor("longitude")
    )
    matched = keyed.join(tiles, ["tile_lat", "tile_lon"], "inner").where(
        F.col("latitude").between(F.col("min_lat"), F.col("max_lat"))
        & F.col("longitude").between(F.col("min_lon"), F.col("max_lon"))
    )
    return matched.drop("tile_lat", "tile_lon", "min_lat", "max_lat", "min_lon", "max_lon")
