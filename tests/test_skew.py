"""Tests for operators that mitigate data skew by distributing hot keys across partitions."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.rows import (
    day,
    create_df,
    offset_from_noon,
    make_weather_reading,
    make_receipt,
)
from tillcast.models.size_classifier import order_size_predictions
from tillcast.models.suspicion import suspicious_receipt_scores
from tillcast.operators.hot_keys import lookup_join, with_group_totals
from tillcast.operators.ranks import MEDIAN, exact_quantiles
from tillcast.operators.report import join_weather
from tillcast.operators.salting import salted_join
from tillcast.session import settings

# Simulate large-cluster joins: disable auto-broadcast and scale AQE thresholds to the test data.
LARGE_RUN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 3,
}


def create_keyed_df(spark, column: str, key_counts: dict):
    keys = [key for key, count in key_counts.items() for _ in range(count)]
    return spark.createDataFrame(pa.table({"key": keys, column: range(len(keys))}))


@pytest.mark.parametrize("sorted_by", [(), ("city",)])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how, sorted_by):
    left_counts = {
        "both": 30,
        "left": 200,
        "right": 1,
        "lone": 200,
        None: 200,
        "few": 1,
    }
    right_counts = {"both": 30, "left": 1, "right": 200, "idle": 200, None: 9, "few": 1}
    left = create_keyed_df(spark, "a", left_counts).withColumn("city", F.col("a") % 3)
    right = create_keyed_df(spark, "b", right_counts)
    for right_variant in (right, right.withColumn("b", F.lit(None).cast("int"))):
        joined = salted_join(
            left,
            right_variant,
            ["key"],
            how,
            sorted_by=sorted_by,
            min_pairs_per_slice=10,
        )
        assert_same_rows(joined, left.join(right_variant, "key", how))


def test_salted_join_output_ordering_avoids_redundant_sort(spark):
    left = create_keyed_df(spark, "a", {"hot": 60, "cold": 3}).withColumn(
        "city", F.col("a") % 3
    )
    right = create_keyed_df(spark, "b", {"hot": 60})
    joined = salted_join(
        left, right, ["key"], "left", sorted_by=["city"], min_pairs_per_slice=10
    )
    post_join_plan = get_physical_plan(joined.sortWithinPartitions("city")).split(
        "SortMergeJoin"
    )[0]
    assert "Sort" not in post_join_plan


def test_salted_join_distributes_hot_key_across_partitions(spark):
    key_counts = {"hot": 400, **{f"key {n}": 2 for n in range(100)}}
    left = create_keyed_df(spark, "a", key_counts)
    right = create_keyed_df(spark, "b", key_counts)
    joined = salted_join(left, right, ["key"], min_pairs_per_slice=100)
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(
            joined.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def max_partition_fraction(df) -> float:
    partition_sizes = Counter(
        df.select("*", F.spark_partition_id().alias("task")).toArrow()["task"]
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("hot", ["hot", None])
def test_group_totals_and_lookup_join_match_builtins_without_partition_skew(spark, hot):
    key_counts = {hot: 3000, **{f"key {n}": 3 for n in range(1000)}}
    df = create_keyed_df(spark, "a", key_counts).repartition(8, "a")
    lookup = create_keyed_df(
        spark, "b", {"hot": 1, None: 1, **{f"key {n}": 1 for n in range(500)}}
    )
    with settings(spark, LARGE_RUN_CONF):
        totals = with_group_totals(df, ["key"], total=F.sum("a"))
        window_total = F.sum("a").over(Window.partitionBy("key"))
        assert_same_rows(totals, df.withColumn("total", window_total))
        assert max_partition_fraction(totals) < 0.25
        for how in ("inner", "left"):
            joined = lookup_join(df, lookup, ["key"], how)
            assert_same_rows(joined, df.join(lookup, "key", how))
            assert max_partition_fraction(joined) < 0.25


@pytest.mark.parametrize(
    "job",
    [
        join_weather,
        order_size_predictions,
        lambda receipts, _: suspicious_receipt_scores(receipts),
    ],
    ids=["weather", "sizes", "suspicion"],
)
def test_skewed_restaurant_is_distributed_across_partitions(spark, job):
    sites = [n % 80 if n % 2 else 0 for n in range(8000)]
    receipt_rows = [
        make_receipt(
            id=f"{site}",
            lat=float(site),
            receipt_id=f"{hash((n,)):x}",
            date_time=offset_from_noon(160),
        )
        for n, site in enumerate(sites)
    ]
    readings = [
        make_weather_reading(lat=float(site), wthr_date=day(160)) for site in range(80)
    ]
    receipts = create_df(spark, "receipts", receipt_rows).repartition(8, "receipt_id")
    with settings(spark, LARGE_RUN_CONF):
        assert (
            max_partition_fraction(job(receipts, create_df(spark, "weather", readings)))
            < 0.3
        )


def test_exact_quantiles_match_sort_based_reference(spark):
    rng = random.Random(1)
    values = [("hot", 20 + rng.random() * 1e-9) for _ in range(900)] + [
        ("hot", 2e10),
        ("one", 0.0),
    ]
    values += [
        (rng.choice(["a", "b", None]), round(rng.gauss(0, 30))) for _ in range(900)
    ]
    values += [("equal", 7.0)] * 50 + [
        ("far", -1.7e308),
        ("far", 1.7e308),
        ("far", 5e-324),
    ]
    groups = defaultdict(list)
    for key, value in sorted(values, key=lambda pair: pair[1]):
        groups[key].append(value)

    quantiles = {"least": Fraction(1, 1000), "median": MEDIAN, "greatest": Fraction(1)}
    df = spark.createDataFrame(
        pa.table(dict(zip(("name", "cost"), map(list, zip(*values)))))
    )
    actual = exact_quantiles(df, ["name"], "cost", quantiles)
    assert {name: stats for name, *stats in actual.collect()} == {
        key: [
            len(group),
            *(group[math.ceil(q * len(group)) - 1] for q in quantiles.values()),
        ]
        for key, group in groups.items()
    }
