"""Edge-case tests for column expressions and SQL functions."""

import itertools
import math
import random
from datetime import date, datetime
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tests.rows import INF, NAN
from tillcast.functions.coordinates import round_half_up
from tillcast.functions.fields import (
    parse_header_names,
    split_csv_fields,
    typed_value_sql,
)
from tillcast.functions.geohash import ALPHABET, MAX_CHARS, geohash
from tillcast.functions.orders import (
    COUNT_COLUMN,
    SIZES,
    items_count,
    most_popular_size,
    order_size,
)
from tillcast.functions.sphere import chord_distance, chord_to_arc_metres, to_cartesian
from tillcast.functions.sql import register_sql_functions
from tillcast.functions.temperatures import promo_cold_drinks


def evaluate_column(spark, column, **inputs) -> list:
    df = spark.createDataFrame(
        pa.table({name: list(values) for name, values in inputs.items()})
    )
    return [row[0] for row in df.select(column).collect()]


def assert_column_results(spark, column, cases: dict) -> None:
    """Assert that ``column``, an expression over ``x``, maps each key of ``cases`` to its value."""
    assert evaluate_column(spark, column, x=cases) == list(cases.values())


def reference_geohash(lat: float, lng: float, chars: int) -> str:
    """Compute a geohash using rational arithmetic to avoid floating-point rounding errors."""

    def encode_bits(degrees: float, limit: int) -> str:
        degrees = -limit if math.isnan(degrees) else max(-limit, min(limit, degrees))
        cell = math.floor((Fraction(degrees) + limit) / (2 * limit) * 2**64)
        return f"{min(cell, 2**64 - 1):064b}"

    bits = "".join(map("".join, zip(encode_bits(lng, 180), encode_bits(lat, 90))))
    return "".join(ALPHABET[int(bits[i : i + 5], 2)] for i in range(0, 5 * chars, 5))


@pytest.fixture(scope="module", autouse=True)
def sql_functions(spark):
    register_sql_functions(spark)


def test_round_half_up_rounds_ties_towards_positive_infinity(spark):
    cases = {
        1.005: 1.0,
        -1.005: -1.0,
        0.125: 0.13,
        -0.125: -0.12,
        -2.675: -2.67,
        200.129: 200.13,
    }
    for column in (round_half_up("x"), F.expr("roundCoordinate(x)")):
        assert_column_results(spark, column, {**cases, NAN: 0.0, None: None})
        assert_column_results(
            spark, column.cast("string"), {-0.001: "0.0", -0.005: "0.0", -0.0: "0.0"}
        )


def test_round_half_up_with_custom_precision(spark):
    assert_column_results(spark, round_half_up("x", 0), {2.5: 3.0, -2.5: -2.0})
    assert_column_results(spark, round_half_up("x", 4), {1.23456: 1.2346})
    with pytest.raises(ValueError, match="negative"):
        round_half_up("x", -1)


def test_items_count_is_derived_from_cost(spark):
    typical_cases = {
        -25.0: -2,
        -5.0: 0,
        0.0: 0,
        0.01: 1,
        10.0: 1,
        10.01: 2,
        100.0: 10,
        100.01: 11,
    }
    edge_cases = {
        21474836470.0: 2**31 - 1,
        21474836471.0: None,
        INF: None,
        NAN: 0,
        None: None,
    }
    assert_column_results(spark, items_count("x"), typical_cases | edge_cases)


def test_order_size_is_derived_from_items_count(spark):
    cases = {1: "Tiny", 2: "Small", 3: "Small", 4: "Medium", 10: "Medium", 11: "Large"}
    for column in (order_size("x"), F.expr("calculateOrderSize(int(x))")):
        assert_column_results(
            spark, column, cases | dict.fromkeys([0, -1, None], "Erroneous")
        )


def test_most_popular_size_prefers_smaller_size_on_ties(spark):
    counts = list(itertools.product(range(3), repeat=4))
    columns = {COUNT_COLUMN[size]: values for size, values in zip(SIZES, zip(*counts))}
    expected = [SIZES[row.index(max(row))] for row in counts]
    assert evaluate_column(spark, most_popular_size(), **columns) == expected


def test_promo_requires_temperature_above_threshold(spark):
    assert_column_results(
        spark, promo_cold_drinks("x"), {25.0: False, 25.1: True, NAN: True, None: False}
    )
    assert_column_results(
        spark, promo_cold_drinks("x", 30.0), {30.0: False, 30.1: True}
    )


def test_geohash_matches_known_values(spark):
    positions = {
        "lat": [57.64911, 0.0, NAN, None, 1.0],
        "lng": [10.40744, 0.0, NAN, 1.0, None],
    }
    for column in (geohash(), F.expr("geohashUDF(lat, lng)")):
        assert evaluate_column(spark, column, **positions) == [
            "u4pr",
            "s000",
            "0000",
            None,
            None,
        ]
    assert evaluate_column(spark, geohash(chars=11), **positions)[0] == "u4pruydqqvj"


@pytest.mark.parametrize("chars", [1, 4, 5, 12, MAX_CHARS])
def test_geohash_is_exact_at_and_near_cell_boundaries(spark, chars):
    rng = random.Random(chars)

    def generate_coordinates(limit: int) -> list[float]:
        cells = 2 ** (5 * chars // 2 - 1)
        boundaries = [
            limit * rng.randint(-cells, cells) / cells or limit for _ in range(150)
        ]
        adjacent_values = [
            math.nextafter(boundary, side)
            for boundary in boundaries
            for side in (-INF, INF)
        ]
        random_values = [rng.uniform(-limit, limit) for _ in range(150)]
        values = [
            *boundaries,
            *adjacent_values,
            *random_values,
            0.0,
            -0.0,
            -1e-300,
            1e300,
            -INF,
            INF,
            NAN,
        ]
        return rng.sample([float(value) for value in values], len(values))

    lat = generate_coordinates(90)
    lng = generate_coordinates(180)
    expected = [reference_geohash(*position, chars) for position in zip(lat, lng)]
    assert evaluate_column(spark, geohash(chars=chars), lat=lat, lng=lng) == expected


@pytest.mark.parametrize("chars", [0, MAX_CHARS + 1])
def test_geohash_rejects_unsupported_lengths(chars):
    with pytest.raises(ValueError, match="characters"):
        geohash(chars=chars)


def test_distances_are_correct_across_antimeridian_and_pole(spark):
    cases = {
        (0.0, 0.0, 0.0, 1.0): 111_195,
        (0.0, 179.5, 0.0, -179.5): 111_195,
        (89.5, 0.0, 89.5, 180.0): 111_195,
        (10.0, 180.0, 10.0, -180.0): 0,
        (0.0, 0.0, 0.0, 180.0): 20_015_087,
    }
    endpoints = spark.createDataFrame(
        pa.table(dict(zip("abcd", map(list, zip(*cases)))))
    )
    points = endpoints.select(
        to_cartesian("a", "b").alias("start"), to_cartesian("c", "d").alias("end")
    )
    distances = points.select(
        chord_to_arc_metres(chord_distance("start", "end"))
    ).collect()
    assert [row[0] for row in distances] == list(cases.values())


# The malformed values are synthetic.
@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (StringType(), {" 007 ": " 007 "}, []),
        (
            DoubleType(),
            {
                "12.5": 12.5,
                "-.5": -0.5,
                "+3": 3.0,
                "1E2": 100.0,
                "7.": 7.0,
                "-Infinity": -INF,
            },
            ["12,50", "n/a", "~3.1", "-", "77F", "1d", "0x1p3", "1e", ".", " "],
        ),
        (LongType(), {"+12": 12, "-3": -3}, ["1.5", "1.0", "1e2", "9" * 20, "12L"]),
        (
            DateType(),
            {"2022-02-28": date(2022, 2, 28), "2022-08-03T23:59:59Z": date(2022, 8, 3)},
            ["2022-02-30", "03/08/2022", "unknown", "7500"],
        ),
        (
            TimestampNTZType(),
            {
                "2022-03-13": datetime(2022, 3, 13),
                "2022-03-13 02:30:00": datetime(2022, 3, 13, 2, 30),
                "2022-03-13T02:30:00Z": datetime(2022, 3, 13, 2, 30),
                "2022-03-13T02:30:00.000001": datetime(2022, 3, 13, 2, 30, 0, 1),
            },
            ["2022-02-30 10:00:00", "2022-03-13 25:00:00", "10:00:00", "7500", "now"],
        ),
    ],
)
def test_fields_are_parsed_strictly(spark, kind, readable, unreadable):
    cases = readable | dict.fromkeys([*unreadable, "", None])
    assert_column_results(spark, F.expr(typed_value_sql("x", kind)), cases)


def test_lines_are_split_at_commas_outside_quotes(spark):
    long_text = 'x,"' * 50_000
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""","",c\\': ["a,b", 'say "hi"', "", "c\\"],
        ' a ," b "': [" a ", " b "],
        '"' + long_text.replace('"', '""') + '",1': [long_text, "1"],
    }
    assert_column_results(spark, split_csv_fields("x"), cases)


def test_header_parsing_ignores_case_whitespace_and_bom(spark):
    assert_column_results(
        spark, parse_header_names("x"), {'﻿LAT, Lng ,"City"': ["lat", "lng", "city"]}
    )
