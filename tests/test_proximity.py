"""Compare spatial searches with brute force in dense areas, at poles and across the antimeridian."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.odd_tables import generate_edge_case_tables
from tests.rows import (
    NAN,
    create_df,
    make_restaurant,
    make_weather_reading,
    make_receipt,
    write_tables,
)
from tillcast.operators import neighbourhoods, weather_sites
from tillcast.operators.components import with_component
from tillcast.operators.nested_boxes import NestedBoxes
from tillcast.plans import directory, weather
from tillcast.plans.catalog import load_query_sql
from tillcast.sources.tables import read_table, read_tables

CENTRES = [(41.0, 29.0), (0.001, 0.001), (-35.0, 180.0), (89.995, 0.0)]


def generate_random_coordinates(
    rng: random.Random, count: int, spread: float
) -> list[dict]:
    return [
        {
            "lat": min(lat + rng.gauss(0, spread), 90.0),
            "lng": (lng + rng.gauss(0, spread) / math.cos(math.radians(lat)) + 180)
            % 360
            - 180,
        }
        for lat, lng in rng.choices(CENTRES, k=count)
    ]


def haversine_distance_m(a: tuple[float, float], b: tuple[float, float]) -> int:
    lat_a, lng_a, lat_b, lng_b = map(math.radians, (*a, *b))
    lng_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    return round(
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lng_term))
    )


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write tables with dense and sparse clusters, duplicate coordinates and multi-location IDs."""
    rng = random.Random(3)
    positions = [
        p
        for spread in (0.00001, 0.002, 0.02, 0.3)
        for p in generate_random_coordinates(rng, 120, spread)
    ]
    positions += [positions[0]] * 30
    restaurants = [
        make_restaurant(
            id=str(rng.randrange(4000)),
            franchise_id=rng.choice("1111112"),
            franchise_name=rng.choice(["Diner", " DINER", "Grill"]),
            **position,
        )
        for position in positions
    ]
    sites = [
        make_weather_reading(**p)
        for spread in (0.00001, 0.01, 0.5)
        for p in generate_random_coordinates(rng, 80, spread)
    ]
    tables = {
        **generate_edge_case_tables(seed=3),
        "restaurants": restaurants,
        "weather": sites,
    }
    tables["receipts"] = [make_receipt(**row) for row in restaurants]
    return write_tables(tmp_path_factory.mktemp("crowded"), tables)


def test_competitor_density_matches_brute_force(spark, crowded_dir):
    restaurants = read_table(spark, crowded_dir, "restaurants")
    density = neighbourhoods.competitor_density(restaurants, box_capacity=12)
    assert_matches_sql(
        density, load_query_sql(directory.competitor_density), crowded_dir
    )


def test_competitor_density_counts_skewed_id_once(spark, tmp_path):
    rng = random.Random(4)
    positions = [
        p
        for spread in (0.00001, 0.002, 0.02)
        for p in generate_random_coordinates(rng, 120, spread)
    ]
    restaurants = [
        make_restaurant(
            id=str(n) if n % 3 else "hot", franchise_id=rng.choice("1112"), **position
        )
        for n, position in enumerate(positions)
    ]
    # At this location, the only competitor's franchise ID lies between the min and max for "hot".
    restaurants += [
        make_restaurant(id="hot", franchise_id=f"{franchise:02}")
        for franchise in range(20)
    ]
    restaurants += [make_restaurant(id="other", franchise_id="05")]
    data_dir = write_tables(
        tmp_path, {**generate_edge_case_tables(seed=4), "restaurants": restaurants}
    )
    restaurants_df = read_table(spark, data_dir, "restaurants")
    density = neighbourhoods.competitor_density(restaurants_df, box_capacity=12)
    assert_matches_sql(density, load_query_sql(directory.competitor_density), data_dir)


def test_competitor_density_counts_multi_location_ids_once(spark, tmp_path):
    rng = random.Random(5)
    restaurants = [
        make_restaurant(
            id=str(n),
            franchise_id=rng.choice("112"),
            lat=position["lat"] + offset,
            lng=position["lng"],
        )
        for n, position in enumerate(generate_random_coordinates(rng, 200, 0.008))
        for offset in (0, rng.choice([1e-6, 0.004, 0.017, -5]))
    ]
    data_dir = write_tables(
        tmp_path, {**generate_edge_case_tables(seed=5), "restaurants": restaurants}
    )
    restaurants_df = read_table(spark, data_dir, "restaurants")
    density = neighbourhoods.competitor_density(restaurants_df, box_capacity=12)
    assert_matches_sql(density, load_query_sql(directory.competitor_density), data_dir)


def test_nearest_sites_with_box_pruning_match_brute_force(spark, crowded_dir):
    tables = read_tables(spark, crowded_dir, "restaurants", "weather")
    nearest = weather_sites.nearest_weather_sites(*tables, box_capacity=12)
    assert_matches_sql(
        nearest, load_query_sql(weather.nearest_weather_sites), crowded_dir
    )


def test_spatial_index_avoids_pairwise_join_for_dense_cluster_within_radius(spark):
    points = spark.range(5000).selectExpr(
        "10 + id % 71 * 1e-5 AS lat", "20 + id % 73 * 1e-5 AS lng"
    )
    index = NestedBoxes.build(points.toDF("other_lat", "other_lng"), radius_m=1000)
    box_matches, covered_pairs = (
        index.cover(points).agg(F.count("*"), F.sum("size")).first()
    )
    assert covered_pairs == 5000 * 5000
    assert box_matches <= 8 * 5000


def test_connected_components_of_long_path_star_and_isolated_nodes(spark):
    nodes = spark.range(1200)
    edges = nodes.filter("id < 1100").selectExpr(
        "id AS a", "if(id < 599, id + 1, 1099) AS b"
    )
    labelled = with_component(nodes, "id", edges.filter("a != 599"))
    components = labelled.groupBy("component").agg(
        F.min("id").alias("first"), F.count("*").alias("n")
    )
    singletons = [(node, 1) for node in range(1100, 1200)]
    assert collect_sorted_rows(components, "first", "n") == [
        (0, 600),
        (600, 500),
        *singletons,
    ]


@pytest.mark.parametrize(("cells", "spread"), [(300, 0.35), (8, 0.05)])
def test_weather_site_plan_matches_sequential_greedy_selection(spark, cells, spread):
    rng = random.Random(cells)
    positions = [
        (round(p["lat"], 2), round(p["lng"], 2))
        for p in generate_random_coordinates(rng, cells, spread)
    ]
    uncovered = Counter(rng.choices(positions, k=2 * cells))
    receipts = [make_receipt(lat=lat, lng=lng) for lat, lng in uncovered.elements()]
    receipts += [
        make_receipt(),
        make_receipt(lat=NAN),
        make_receipt(lng=None),
        make_receipt(lat=5.0, date_time=None),
    ]
    readings = [
        make_weather_reading(),
        make_weather_reading(
            lat=positions[0][0], lng=positions[0][1], avg_tmpr_c=999.9
        ),
    ]

    neighbours = {
        a: [b for b in uncovered if haversine_distance_m(a, b) <= 25_000]
        for a in sorted(uncovered)
    }
    expected = []
    while uncovered and len(expected) < 10:
        best_cell = max(
            neighbours,
            key=lambda cell: sum(
                uncovered[neighbour] for neighbour in neighbours[cell]
            ),
        )
        covered_count = sum(uncovered.pop(cell, 0) for cell in neighbours[best_cell])
        expected.append((len(expected) + 1, *best_cell, covered_count))
    tables = create_df(spark, "receipts", receipts), create_df(
        spark, "weather", readings
    )
    assert collect_sorted_rows(weather_sites.weather_site_plan(*tables)) == expected
