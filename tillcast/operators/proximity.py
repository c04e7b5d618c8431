"""Distance-based joins and clustering that avoid a cross join.

Points are bucketed into a grid of cubes and compared only within the same or adjacent cubes.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.sphere import (
    AXES,
    bounding_box,
    min_distance_between_boxes,
    chord_distance,
    chord_limit,
    min_distance_to_box,
    chord_to_arc_metres,
    to_cartesian,
)
from tillcast.operators.components import assign_node_ids, with_component
from tillcast.operators.hot_keys import lookup_join, with_group_totals
from tillcast.operators.salting import salted_join
from tillcast.sources.scratch import materialize

CUBE_KEY = tuple(f"cube_{axis}" for axis in AXES)


def with_cube_key(df: DataFrame, point_column: str, side_m: float) -> DataFrame:
    """Add the key of the grid cube containing the point in ``point_column``."""
    key_exprs = [
        f"int(floor({point_column}.{axis} / {side_m!r}D)) AS cube_{axis}"
        for axis in AXES
    ]
    return df.selectExpr("*", *key_exprs)


def explode_neighbour_cubes(
    df: DataFrame, point_column: str, side_m: float
) -> DataFrame:
    """Explode each row into the eight cubes covering a ``side_m / 2`` radius around its point."""
    exploded = df.selectExpr("*", "explode(array(0, 1, 2, 3, 4, 5, 6, 7)) AS _corner")
    key_exprs = [
        f"int(floor({point_column}.{axis} / {side_m!r}D - 0.5D)) + getbit(_corner, {bit}) AS cube_{axis}"
        for bit, axis in enumerate(AXES)
    ]
    return exploded.selectExpr("*", *key_exprs).drop("_corner")


def cube_side(radius_m: float) -> float:
    """Return the cube side length for a search radius, plus 1 mm for floating-point error."""
    return 2 * radius_m + 0.001


def join_within_radius(
    locations: DataFrame,
    other_locations: DataFrame,
    radius_m: int,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join locations at most ``radius_m`` apart that match on ``on``, adding ``distance_m``.

    Expects ``lat`` and ``lng`` in ``locations``, and ``other_lat`` and ``other_lng`` in
    ``other_locations``. Use this when every pair contributes to the result, and aggregate
    immediately afterwards to avoid shuffling the pairs.
    """
    limit = chord_limit(radius_m)
    side_m = cube_side(limit)
    left = explode_neighbour_cubes(
        locations.withColumn("_here", to_cartesian()), "_here", side_m
    )
    other_point = to_cartesian("other_lat", "other_lng")
    right = with_cube_key(
        other_locations.withColumn("_there", other_point), "_there", side_m
    )
    distance = chord_distance("_here", "_there")
    return (
        salted_join(left, right, [*on, *CUBE_KEY])
        .filter(distance < limit)
        .withColumn("distance_m", chord_to_arc_metres(distance))
        .drop("_here", "_there", *CUBE_KEY)
    )


def cluster_by_distance(
    locations: DataFrame, radius_m: int, on: Sequence[str] = ()
) -> DataFrame:
    """Cluster ids by transitively linking locations within ``radius_m`` that match on ``on``.

    Expects ``id``, ``lat`` and ``lng``; an id may have several locations. Returns one row per id
    with ``group_id``, the smallest id in its cluster, and ``group_size``.

    Locations are bucketed into patches: grid cubes small enough that all their points are within
    the radius of each other. Even a dense patch is then a single graph node, and the grid geometry
    bounds the number of edges between patches.
    """
    limit = chord_limit(radius_m)
    points = locations.select("id", *on, to_cartesian().alias("point"))
    keyed_points = with_cube_key(points, "point", 0.999 * limit / math.sqrt(3))
    bounds_aggs = bounding_box("point").alias("box"), _extreme_points("point").alias(
        "outermost"
    )
    patches = assign_node_ids(
        keyed_points.groupBy(*on, *CUBE_KEY).agg(*bounds_aggs), "patch"
    )
    patch_points = lookup_join(
        keyed_points, patches.select(*on, *CUBE_KEY, "patch"), [*on, *CUBE_KEY], "inner"
    )
    members = materialize(patch_points.select("id", "point", "patch").distinct())
    id_patches = materialize(
        with_group_totals(members.drop("point"), ["id"], home=F.min("patch"))
    )
    same_id_edges = id_patches.selectExpr("home AS a", "patch AS b")
    edges = _find_connected_patches(patches, members, limit, on).unionByName(
        same_id_edges
    )

    primary_patches = id_patches.select("id", "home").distinct()
    components = materialize(
        with_component(primary_patches, "home", edges).select("id", "component")
    )
    totals = {"group_id": F.min("id"), "group_size": F.count("*")}
    return with_group_totals(components, ["component"], **totals).select("id", *totals)


def _find_connected_patches(
    patches: DataFrame, members: DataFrame, limit: float, on: Sequence[str]
) -> DataFrame:
    """Return patch pairs (``a``, ``b``) whose closest points are less than ``limit`` apart.

    Bounding boxes prune most pairs, and the patches' extreme points confirm most of the others.
    For the rest, only points within ``limit`` of the other patch's bounding box are compared.
    """
    patch_struct = F.struct("patch", "box", "outermost")
    side_m = cube_side(2 * limit)
    left = explode_neighbour_cubes(
        patches.select(*on, patch_struct.alias("a")), "a.box.low", side_m
    )
    right = with_cube_key(
        patches.select(*on, patch_struct.alias("b")), "b.box.low", side_m
    )
    squared_distance = " + ".join(f"pow(p.{axis} - q.{axis}, 2)" for axis in AXES)
    candidates = materialize(
        left.join(right, [*on, *CUBE_KEY])
        .filter(
            (F.col("a.patch") < F.col("b.patch"))
            & (min_distance_between_boxes("a.box", "b.box") < limit)
        )
        .selectExpr(
            "a.patch AS a",
            "b.patch AS b",
            "a.box AS a_box",
            "b.box AS b_box",
            f"exists(a.outermost, p -> exists(b.outermost, q -> sqrt({squared_distance}) < {limit!r}D))"
            " AS proven",
        )
    )

    def get_candidate_points(source: str, target: str) -> DataFrame:
        points = members.selectExpr(f"patch AS {source}", f"point AS {source}_point")
        return (
            candidates.filter("NOT proven")
            .join(points, source)
            .filter(min_distance_to_box(f"{source}_point", f"{target}_box") < limit)
            .select("a", "b", f"{source}_point")
            .distinct()
        )

    point_pairs = salted_join(
        get_candidate_points("a", "b"), get_candidate_points("b", "a"), ["a", "b"]
    )
    return (
        candidates.filter("proven")
        .select("a", "b")
        .unionByName(
            point_pairs.filter(chord_distance("a_point", "b_point") < limit).select(
                "a", "b"
            )
        )
    )


def _extreme_points(point_column: str) -> Column:
    """Aggregate a group into the points with the minimum and maximum value on each axis."""
    extremes = [
        f"{agg_func}({point_column}, {point_column}.{axis})"
        for axis in AXES
        for agg_func in ("min_by", "max_by")
    ]
    return F.expr(f"array_distinct(array({', '.join(extremes)}))")
