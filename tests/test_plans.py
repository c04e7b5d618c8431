"""Tests for query plan scans and shuffles, and for checkpointing of intermediate results."""

import re
from datetime import date

from pyspark.sql import functions as F

from tests.comparing import list_data_files, get_physical_plan
from tillcast.functions.dates import on_days
from tillcast.operators.areas import area_weather
from tillcast.plans.report import order_size_report_from_tables
from tillcast.plans.sales import weekday_hour_demand
from tillcast.plans.sql_functions import sql_geohash
from tillcast.session import settings
from tillcast.sources.scratch import RollingCheckpoint, materialize
from tillcast.sources.tables import read_table, read_tables


def test_report_pushes_down_year_filter_and_prunes_columns(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        plan = get_physical_plan(order_size_report_from_tables(spark, sample_dir))
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    for date_column in ("date_time", "wthr_date"):
        assert f"GreaterThanOrEqual({date_column},2022-01-01" in pushed_filters
        assert f"LessThan({date_column},2023-01-01" in pushed_filters
    assert (
        "total_cost" in read_schemas
        and "discount" not in read_schemas
        and "receipt_id" not in read_schemas
    )


def test_consecutive_days_are_pushed_down_as_range_filters(spark, odd_dir):
    days = [date(2022, 1, 1), date(2022, 1, 2), date(2022, 12, 31)]
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        plan = get_physical_plan(
            read_table(spark, odd_dir, "receipts").filter(on_days("date_time", days))
        )
    bounds = re.findall(
        r"(\w+)\(date_time,([\d-]+)", re.search("PushedFilters: .*", plan)[0]
    )
    assert bounds == [
        ("GreaterThanOrEqual", "2022-01-01"),
        ("LessThan", "2022-01-03"),
        ("GreaterThanOrEqual", "2022-12-31"),
        ("LessThan", "2023-01-01"),
    ]


def test_area_join_reads_each_input_once(spark, odd_dir):
    rows_read = spark.sparkContext.accumulator(0)
    count_row = F.udf(lambda: rows_read.add(1) is None, "boolean").asNondeterministic()
    inputs = read_tables(spark, odd_dir, "restaurants", "weather")
    area_weather(*(df.filter(count_row()) for df in inputs)).count()
    assert rows_read.value == sum(df.count() for df in inputs)


def test_exact_quantiles_scan_their_input_once(spark, sample_dir):
    demand = weekday_hour_demand(spark, sample_dir)
    demand.collect()
    final_plan = get_physical_plan(demand).split("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1


def test_sql_functions_are_inlined(spark, sample_dir):
    plan = get_physical_plan(sql_geohash(spark, sample_dir))
    assert "UDF" not in plan and "Exchange" not in plan


def test_materialize_writes_to_shared_checkpoint_dir(spark, checkpoint_dir):
    files_before = list_data_files(checkpoint_dir)
    assert materialize(spark.range(5)).count() == 5
    assert list_data_files(checkpoint_dir) > files_before


def test_rolling_checkpoint_retains_only_latest_state(spark, checkpoint_dir):
    paths_before = set(checkpoint_dir.iterdir())
    df = spark.range(5)
    with RollingCheckpoint() as checkpoint:
        for _ in range(3):
            df = checkpoint.store(df.selectExpr("id + 1 AS id"))
            assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
        assert df.agg(F.min("id")).first()[0] == 3
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_settings_are_restored_on_exit(spark):
    original_conf = spark.conf.getAll
    with settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.sql.cbo.enabled": "true"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == original_conf
