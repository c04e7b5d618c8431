"""Distance calculations in Earth-centred Cartesian coordinates.

The straight-line (chord) distance between two points on the globe increases with their
great-circle distance. Comparing chords needs no trigonometry and no special handling at the poles
or the antimeridian. A point is a struct of ``x``, ``y`` and ``z`` in metres from the Earth's
centre; a bounding box is a struct of two points, ``low`` and ``high``. String arguments name
columns or struct fields.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def to_cartesian(lat: str = "lat", lng: str = "lng") -> Column:
    """Convert latitude and longitude in degrees to a Cartesian point."""
    xy_radius = f"{EARTH_RADIUS_M}D * cos(radians({lat}))"
    return F.expr(
        f"struct({xy_radius} * cos(radians({lng})) AS x, {xy_radius} * sin(radians({lng})) AS y,"
        f" {EARTH_RADIUS_M}D * sin(radians({lat})) AS z)"
    )


def _vector_norm(component_template: str) -> Column:
    """Return a vector's Euclidean norm, given a SQL template for its ``{axis}`` component."""
    components = [component_template.format(axis=axis) for axis in AXES]
    return F.expr(f"sqrt({' + '.join(f'({c}) * ({c})' for c in components)})")


def chord_distance(a: str, b: str) -> Column:
    """Return the Euclidean distance between two points."""
    return _vector_norm(f"{a}.{{axis}} - {b}.{{axis}}")


def chord_to_arc_metres(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance, rounded to the nearest metre."""
    diameter = 2 * EARTH_RADIUS_M
    sine = chord_m / diameter
    return F.floor(F.asin(F.when(sine > 1.0, 1.0).otherwise(sine)) * diameter + 0.5)


def chord_limit(radius_m: int) -> float:
    """Return the exclusive upper bound on chords whose rounded arc is at most ``radius_m``."""
    if radius_m < 0:
        raise ValueError(f"a radius must not be negative, got {radius_m}")
    half_angle = (radius_m + 0.5) / (2 * EARTH_RADIUS_M)
    if half_angle >= math.pi / 2:
        return 2 * EARTH_RADIUS_M + 1
    return 2 * EARTH_RADIUS_M * math.sin(half_angle)


def bounding_box(point: str) -> Column:
    """Aggregate a group's points into their minimum axis-aligned bounding box."""
    low, high = (
        ", ".join(f"{agg_func}({point}.{axis}) AS {axis}" for axis in AXES)
        for agg_func in ("min", "max")
    )
    return F.expr(f"struct(struct({low}) AS low, struct({high}) AS high)")


def min_distance_to_box(point: str, box: str) -> Column:
    """Return the minimum distance from ``point`` to any point in ``box``."""
    return _vector_norm(
        f"greatest({box}.low.{{axis}} - {point}.{{axis}}, {point}.{{axis}} - {box}.high.{{axis}}, 0D)"
    )


def max_distance_to_box(point: str, box: str) -> Column:
    """Return the maximum distance from ``point`` to any point in ``box``."""
    return _vector_norm(
        f"greatest({point}.{{axis}} - {box}.low.{{axis}}, {box}.high.{{axis}} - {point}.{{axis}})"
    )


def min_distance_between_boxes(a: str, b: str) -> Column:
    """Return the minimum distance between the bounding boxes ``a`` and ``b``."""
    return _vector_norm(
        f"greatest({a}.low.{{axis}} - {b}.high.{{axis}}, {b}.low.{{axis}} - {a}.high.{{axis}}, 0D)"
    )
