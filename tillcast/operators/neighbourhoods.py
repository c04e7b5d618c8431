"""Spatial analysis of restaurants: clustering, duplicate detection and competitor density."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions import all_not_null
from tillcast.functions.coordinates import is_plausible_position
from tillcast.functions.sphere import chord_limit, chord_to_arc_metres, to_cartesian
from tillcast.operators.hot_keys import lookup_join, with_group_totals
from tillcast.operators.nested_boxes import BOX_CAPACITY, NestedBoxes
from tillcast.operators.proximity import (
    CUBE_KEY,
    cluster_by_distance,
    cube_side,
    with_cube_key,
    explode_neighbour_cubes,
)
from tillcast.sources.scratch import materialize

_PLACE_COLUMNS = ("id", "franchise_id", "lat", "lng")


def dining_districts(restaurants: DataFrame, radius_m: int = 500) -> DataFrame:
    """Cluster restaurants into districts by transitively linking those within ``radius_m``."""
    locations = restaurants.filter(all_not_null("id") & is_plausible_position())
    return cluster_by_distance(locations, radius_m).toDF(
        "id", "district_id", "district_size"
    )


def duplicate_listing_groups(restaurants: DataFrame, radius_m: int = 100) -> DataFrame:
    """Group duplicate listings, using the smallest id in each group as ``master_id``.

    Listings are duplicates if they are within ``radius_m`` and their names match after trimming
    and lowercasing. Ids without a duplicate are excluded.
    """
    listings = (
        restaurants.filter(all_not_null("id") & is_plausible_position())
        .withColumn("name", F.lower(F.trim("franchise_name")))
        .filter("name != ''")
    )
    groups = cluster_by_distance(listings, radius_m, on=["name"])
    return groups.filter("group_size > 1").withColumnRenamed("group_id", "master_id")


def competitor_density(
    restaurants: DataFrame, radius_m: int = 1000, box_capacity: int = BOX_CAPACITY
) -> DataFrame:
    """Count competitors (``rivals``) and same-franchise restaurants near each location.

    In dense areas, boxes entirely within the radius use pre-aggregated counts. An id in such a box
    is only counted individually if it has another location near the box, to avoid double counting.
    """
    valid = restaurants.filter(all_not_null(*_PLACE_COLUMNS) & is_plausible_position())
    locations = materialize(
        _with_same_id_count(
            materialize(valid.select(*_PLACE_COLUMNS).distinct()), radius_m
        )
    )

    member_key = F.struct("other_franchise_id", "other_id")
    index = NestedBoxes.build(
        locations.toDF(*(f"other_{name}" for name in locations.columns)),
        radius_m,
        summaries=[
            F.min(member_key).alias("first"),
            F.max(member_key).alias("last"),
            (F.min("other_id") == F.max("other_id")).alias("one_id"),
        ],
        capacity=box_capacity,
    )
    candidates = index.cover(locations)
    if index.has_crowds:
        partial_stats = _dense_neighbour_stats(index, locations, candidates)
    else:
        partial_stats = _count_neighbours_pairwise(
            index.pairs(candidates, index.members)
        )

    # Subtract 1 because each location's same-franchise count includes its own id.
    return partial_stats.groupBy(*_PLACE_COLUMNS).agg(
        F.sum("rivals").alias("rivals"),
        (F.sum("siblings") - 1).alias("siblings"),
        F.min("rival_m").alias("nearest_rival_m"),
    )


def _with_same_id_count(locations: DataFrame, radius_m: int) -> DataFrame:
    """Add ``kin``, the number of nearby locations with the same id, including this one.

    The count covers at least all those that one radius search could return with this location.
    """
    side_m = cube_side(2 * chord_limit(radius_m))
    points = locations.withColumn("here", to_cartesian())
    counts = materialize(
        with_cube_key(points, "here", side_m).groupBy("id", *CUBE_KEY).count()
    )
    nearby_counts = lookup_join(
        explode_neighbour_cubes(points, "here", side_m),
        counts,
        ["id", *CUBE_KEY],
        "inner",
    )
    return nearby_counts.groupBy(*_PLACE_COLUMNS).agg(F.sum("count").alias("kin"))


def _dense_neighbour_stats(
    index: NestedBoxes, locations: DataFrame, candidates: DataFrame
) -> DataFrame:
    # For boxes entirely in range, keep one representative per id and franchise. An id is enclosed
    # if all its nearby locations are in the box, so the same search cannot match it in another box.
    representatives = materialize(
        index.members.groupBy("box_id", "other_id", "other_franchise_id").agg(
            F.min("there").alias("there"),
            F.max("other_kin").alias("other_kin"),
            F.count("*").alias("places"),
        )
    )
    totals = {
        "in_box": F.sum("places"),
        "nearby": F.max("other_kin"),
        "chains": F.count("*"),
    }
    representatives = materialize(
        with_group_totals(representatives, ["box_id", "other_id"], **totals)
    )
    enclosed = representatives.filter("in_box = nearby")

    member_columns = ("box_id", "other_id", "other_franchise_id", "other_kin", "there")
    cross_boundary = representatives.filter("in_box != nearby").select(
        *member_columns, F.lit(True).alias("settled")
    )
    members = cross_boundary.union(index.members.select(*member_columns, F.lit(False)))
    box_counts = _count_neighbours_by_box(enclosed, candidates.filter("settled"))
    return (
        _count_neighbours_pairwise(
            index.pairs(candidates, members, on=["box_id", "settled"])
        )
        .unionByName(box_counts, allowMissingColumns=True)
        .unionByName(
            _find_nearest_competitors(index, locations), allowMissingColumns=True
        )
    )


def _is_competitor_sql(prefix: str = "") -> str:
    return f"{prefix}other_franchise_id != franchise_id AND {prefix}other_id != id"


def _count_neighbours_pairwise(pairs: DataFrame) -> DataFrame:
    is_competitor = _is_competitor_sql()
    return (
        pairs.groupBy(
            *_PLACE_COLUMNS, F.expr("if(other_kin = 1, NULL, other_id) AS repeating_id")
        )
        .agg(
            F.expr(f"count_if({is_competitor}) AS rivals"),
            F.expr("count_if(other_franchise_id = franchise_id) AS siblings"),
            F.expr(f"min(distance_m) FILTER (WHERE {is_competitor}) AS rival_m"),
        )
        .selectExpr(
            *_PLACE_COLUMNS,
            "if(repeating_id IS NULL, rivals, least(rivals, 1)) AS rivals",
            "if(repeating_id IS NULL, siblings, least(siblings, 1)) AS siblings",
            "rival_m",
        )
    )


def _count_neighbours_by_box(enclosed: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count each location's neighbours from per-box aggregates.

    Every enclosed id is a competitor, except the location's own id and ids that belong only to
    its franchise.
    """
    enclosed = enclosed.withColumnsRenamed(
        {"other_id": "id", "other_franchise_id": "franchise_id"}
    )
    box_counts = enclosed.groupBy("box_id").agg(F.count_distinct("id").alias("ids"))
    franchise_counts = enclosed.groupBy("box_id", "franchise_id").agg(
        F.count("*").alias("siblings"), F.expr("count_if(chains = 1) AS loyal")
    )
    multi_franchise = enclosed.filter("chains > 1").selectExpr(
        "box_id", "id", "franchise_id", "1 AS itself"
    )
    return (
        candidates.join(materialize(box_counts), "box_id")
        .join(materialize(franchise_counts), ["box_id", "franchise_id"], "left")
        .join(multi_franchise, ["box_id", "id", "franchise_id"], "left")
        .fillna(0, ["siblings", "loyal", "itself"])
        .selectExpr(*_PLACE_COLUMNS, "ids - loyal - itself AS rivals", "siblings")
    )


def _find_nearest_competitors(index: NestedBoxes, locations: DataFrame) -> DataFrame:
    same_franchise_only = "first.other_franchise_id = franchise_id AND last.other_franchise_id = franchise_id"
    candidates = index.nearest(
        locations,
        enough=F.expr(_is_competitor_sql("first."))
        | F.expr(_is_competitor_sql("last.")),
        relevant=~F.expr(same_franchise_only)
        & ~F.expr("one_id AND first.other_id = id"),
    )
    single_point_matches = candidates.filter("settled").select(
        *_PLACE_COLUMNS, chord_to_arc_metres(F.col("gap")).alias("rival_m")
    )
    pairwise_matches = index.pairs(
        candidates.filter("NOT settled"), index.members
    ).filter(_is_competitor_sql())
    return single_point_matches.unionByName(
        pairwise_matches.selectExpr(*_PLACE_COLUMNS, "distance_m AS rival_m")
    )
