"""Column-level functions: text parsing, grid snapping, distances, body checks."""

from firegrid.functions.grid import cell_index, great_circle_km, snap, unit_vector
from firegrid.functions.parsing import (
    nan_to_null,
    parse_iso_date,
    parse_number,
    region_of_key,
    window_start_of_key,
)

__all__ = [
    "cell_index",
    "great_circle_km",
    "nan_to_null",
    "parse_iso_date",
    "parse_number",
    "region_of_key",
    "snap",
    "unit_vector",
    "window_start_of_key",
]
