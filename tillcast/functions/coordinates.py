"""Coordinate rounding for grid joins, and three levels of coordinate validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions import ColumnOrName, as_column

GRID_PLACES = 2


def _cells_per_degree(places: int) -> float:
    if places < 0:
        raise ValueError(f"places must not be negative, got {places}")
    return 10.0**places


def grid_index(degrees: ColumnOrName, places: int = GRID_PLACES) -> Column:
    """Return the index of the grid line nearest to a coordinate as a bigint. NaN maps to 0."""
    return F.floor(as_column(degrees) * _cells_per_degree(places) + 0.5)


def grid_degrees(index: ColumnOrName, places: int = GRID_PLACES) -> Column:
    """Convert a grid index to a coordinate in degrees."""
    return as_column(index) / _cells_per_degree(places)


def round_half_up(value: ColumnOrName, places: int = GRID_PLACES) -> Column:
    """Round with ties towards positive infinity, based on the scaled floating-point value.

    This differs from Spark's ``round``: -0.125 gives -0.12 and 1.005 gives 1.0. Many coordinates
    fall on a tie, so the difference determines which receipts join to a weather reading.
    """
    return grid_degrees(grid_index(value, places), places)


def has_coordinates(lat: str = "lat", lng: str = "lng") -> Column:
    """Check that both coordinates are non-null, without validating their values."""
    return F.expr(f"{lat} IS NOT NULL AND {lng} IS NOT NULL")


def has_coordinates_in_range(lat: str = "lat", lng: str = "lng") -> Column:
    """Check that both coordinates are in range, which also excludes NaN."""
    return F.expr(f"abs({lat}) <= 90 AND abs({lng}) <= 180")


def is_plausible_position(lat: str = "lat", lng: str = "lng") -> Column:
    """Check that coordinates are in range and not (0, 0), which devices send without a fix."""
    return has_coordinates_in_range(lat, lng) & F.expr(f"{lat} != 0 OR {lng} != 0")
