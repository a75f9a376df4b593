"""Grid snapping and distances on the sphere.

Fires and weather are matched by grid cell: a coordinate moves to the
nearest cell centre of a regular grid, ``round(x * n) / n`` for ``n`` cells
per degree, halves rounded away from zero.  Quarter degrees are exact
doubles, so cells can be compared with plain equality joins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firegrid.config import CELLS_PER_DEGREE, EARTH_RADIUS_KM
from firegrid.functions.columns import as_column


def snap(coordinate, cells_per_degree: int = CELLS_PER_DEGREE) -> Column:
    """Centre of the grid cell nearest to a coordinate; null stays null.

    ``round`` rounds halves away from zero, so 36.625 goes to 36.75 and
    -119.375 to -119.5.  Adding 0.0 turns a negative zero into zero.
    """
    n = int(cells_per_degree)
    return F.round(as_column(coordinate) * F.lit(n), 0) / F.lit(n) + F.lit(0.0)


def cell_index(grid_value, cells_per_degree: int = CELLS_PER_DEGREE) -> Column:
    """Integer index of a cell centre (``grid_value * n``), for neighbour arithmetic."""
    return F.round(as_column(grid_value) * F.lit(int(cells_per_degree)), 0).cast("int")


def great_circle_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees."""
    p1 = F.radians(as_column(lat1))
    p2 = F.radians(as_column(lat2))
    dp = p2 - p1
    dl = F.radians(as_column(lon2)) - F.radians(as_column(lon1))
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """Point on the unit sphere for a latitude and longitude in degrees."""
    p = F.radians(as_column(lat))
    lam = F.radians(as_column(lon))
    return F.cos(p) * F.cos(lam), F.cos(p) * F.sin(lam), F.sin(p)
