"""A hierarchical bounding-box index for efficient radius searches over dense data.

A plain grid join compares each location with every point in the neighbouring cubes, which is
quadratic in a dense city centre. This index recursively splits dense cubes into smaller bounding
boxes, with one DataFrame per level. A search joins each level in turn, prunes boxes that are out
of range and stops early at boxes whose aggregates answer the query. Individual points are only
compared within boxes of a bounded size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.sphere import (
    AXES,
    bounding_box,
    chord_distance,
    chord_limit,
    max_distance_to_box,
    min_distance_to_box,
    chord_to_arc_metres,
    to_cartesian,
)
from tillcast.operators.proximity import (
    CUBE_KEY,
    cube_side,
    with_cube_key,
    explode_neighbour_cubes,
)
from tillcast.operators.salting import salted_join
from tillcast.session import task_count
from tillcast.sources.scratch import materialize, materialize_counting

BOX_CAPACITY = 128
_MAX_SPLITS_PER_AXIS = 8

# Distances are rounded to metres, so a point up to a metre farther away can still tie.
_TIE_MARGIN_M = 1.001

_VISIT_COLUMNS = ("box_id", "size", "gap", "settled")


@dataclass(frozen=True)
class NestedBoxes:
    """A spatial index of points (``other_lat``, ``other_lng``) for fixed-radius searches.

    ``levels`` holds the boxes from coarsest to finest, each with ``box_id``, ``parent_id``,
    ``box``, ``size``, ``crowded`` and the caller's aggregates. ``members`` has one row per point
    and containing box.

    A search returns candidate (location, box) pairs with the box's ``box_id`` and ``size``, the
    minimum chord distance to it (``gap``), and whether it can be resolved without scanning its
    members (``settled``).
    """

    limit: float
    levels: Sequence[DataFrame]
    members: DataFrame
    has_crowds: bool

    @classmethod
    def build(
        cls,
        other_locations: DataFrame,
        radius_m: int,
        summaries: Sequence[Column] = (),
        capacity: int = BOX_CAPACITY,
    ) -> "NestedBoxes":
        """Build the index, splitting boxes down to at most ``capacity`` rows or a single point."""
        limit = chord_limit(radius_m)
        points = other_locations.withColumn(
            "there", to_cartesian("other_lat", "other_lng")
        )
        members = with_cube_key(points, "there", cube_side(limit)).select(
            *points.columns, _cube_id().alias("parent_id"), _cube_id().alias("box_id")
        )
        levels = []
        memberships = []
        has_dense_boxes = False
        while True:
            boxes, dense_box_count = materialize_counting(
                members.groupBy("parent_id", "box_id")
                .agg(
                    bounding_box("there").alias("box"),
                    F.count("*").alias("size"),
                    *summaries,
                )
                .withColumn("crowded", F.col("size") > capacity),
                "crowded",
            )
            levels.append(boxes)
            memberships.append(members.drop("parent_id"))
            if not dense_box_count:
                return cls(
                    limit,
                    levels,
                    reduce(DataFrame.unionByName, memberships),
                    has_dense_boxes,
                )
            has_dense_boxes = True
            members = materialize(
                _subdivide_boxes(members, boxes.filter(_is_split()), capacity)
            )

    def cover(self, locations: DataFrame) -> DataFrame:
        """Return disjoint boxes covering all points within the radius of each location.

        A box is ``settled`` if it lies entirely within the radius. The rest are within capacity.
        """
        is_contained = max_distance_to_box("here", "box") < self.limit
        return self._descend(
            locations, lambda candidates: candidates, settled=is_contained
        )

    def nearest(
        self, locations: DataFrame, enough: Column, relevant: Column | None = None
    ) -> DataFrame:
        """Return the leaf boxes that may contain the nearest matches of each distinct location.

        ``relevant`` is true if a box may contain a match. ``enough`` is true if it is guaranteed
        to contain the required number of matches, so anything beyond it can be pruned. Such a box
        is ``settled`` if its members share one point, in which case ``gap`` is their distance.
        """
        upper_bound = F.when(enough, max_distance_to_box("here", "box") + _TIE_MARGIN_M)
        search_radius = F.least(
            "reach", F.min(upper_bound).over(Window.partitionBy(*locations.columns))
        )

        def prune(candidates: DataFrame) -> DataFrame:
            candidates = candidates if relevant is None else candidates.filter(relevant)
            return candidates.withColumn("reach", search_radius).filter("gap < reach")

        return self._descend(
            locations, prune, settled=enough & F.expr("box.low = box.high")
        )

    def pairs(
        self, candidates: DataFrame, members: DataFrame, on: Sequence[str] = ("box_id",)
    ) -> DataFrame:
        """Join candidates to their boxes' ``members`` within the radius, adding ``distance_m``."""
        queries = candidates.withColumn("here", to_cartesian())
        joined = (
            salted_join(queries, members, on)
            if self.has_crowds
            else queries.join(members, list(on))
        )
        distance = chord_distance("here", "there")
        return joined.filter(distance < self.limit).withColumn(
            "distance_m", chord_to_arc_metres(distance)
        )

    def _descend(
        self,
        locations: DataFrame,
        prune: Callable[[DataFrame], DataFrame],
        settled: Column,
    ) -> DataFrame:
        repartitioned = locations.repartition(
            task_count(locations.sparkSession), *locations.columns
        )
        points = repartitioned.withColumns(
            {"here": to_cartesian(), "reach": F.lit(self.limit)}
        )
        frontier = explode_neighbour_cubes(
            points, "here", cube_side(self.limit)
        ).select(*points.columns, _cube_id().alias("parent_id"))
        box_metrics = {"gap": min_distance_to_box("here", "box"), "settled": settled}
        should_descend = (_is_split() & ~F.col("settled")).alias("deeper")
        level_results = []
        for boxes in self.levels:
            in_range = (
                frontier.join(boxes, "parent_id")
                .withColumns(box_metrics)
                .filter("gap < reach")
            )
            candidates = prune(in_range).select(
                *locations.columns, *_VISIT_COLUMNS, "reach", should_descend
            )
            if boxes is not self.levels[-1]:
                candidates = materialize(candidates)
            level_results.append(
                candidates.filter("NOT deeper").select(
                    *locations.columns, *_VISIT_COLUMNS
                )
            )
            frontier = candidates.filter("deeper").select(
                *locations.columns,
                to_cartesian().alias("here"),
                "reach",
                F.col("box_id").alias("parent_id"),
            )
        result = reduce(DataFrame.union, level_results)
        return materialize(result) if self.has_crowds else result


def _cube_id() -> Column:
    return F.concat_ws(",", *CUBE_KEY)


def _is_split() -> Column:
    return F.expr("crowded AND box.low != box.high")


def _subdivide_boxes(members: DataFrame, boxes: DataFrame, capacity: int) -> DataFrame:
    """Assign the members of ``boxes`` to child boxes sized from each parent's longest side.

    Points lie on a surface, so n splits per axis give about n * n children. The number of splits
    is chosen to leave the children about half full.
    """
    num_splits = F.least(
        F.ceil(F.sqrt(2 * F.col("size") / capacity)), F.lit(_MAX_SPLITS_PER_AXIS)
    )
    longest_side = (
        f"greatest({', '.join(f'box.high.{axis} - box.low.{axis}' for axis in AXES)})"
    )
    child_indices = ", ".join(
        f"least(floor((there.{axis} - box.low.{axis}) / {longest_side} * cuts), cuts - 1)"
        for axis in AXES
    )
    return (
        members.join(boxes.select("box_id", "box", num_splits.alias("cuts")), "box_id")
        .withColumn("parent_id", F.col("box_id"))
        .withColumn("box_id", F.expr(f"concat(parent_id, '/', {child_indices})"))
        .drop("box", "cuts")
    )
