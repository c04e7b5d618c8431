"""Tests for jobs that maintain stored tables: partition overwrites, upserts and idempotency."""

import itertools
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.comparing import (
    assert_same_rows,
    list_data_files,
    collect_sorted_rows,
    unreadable,
)
from tests.rows import (
    DAY,
    NAN,
    day,
    make_file_lines,
    create_df,
    make_restaurant,
    offset_from_noon,
    make_weather_reading,
    make_receipt,
    make_weather_revision,
)
from tillcast.jobs import upserts
from tillcast.jobs.areas import read_area_weather, read_city, write_area_weather
from tillcast.jobs.books import ReportWarehouse
from tillcast.jobs.intake import ingest_receipt_lines, write_rows_with_coordinates
from tillcast.jobs.report import (
    read_stored_report,
    refresh_report,
    refresh_report_weather,
    write_report_table,
)
from tillcast.operators.report import MatchRules, order_size_report
from tillcast.sources.partitioned import PartitionedTable
from tillcast.sources.tables import literal_table

COUNTS_SCHEMA = "n bigint, bucket int"


def fail_after_write(monkeypatch, number: int) -> None:
    """Simulate a job failure right after `number` calls to `replace_partitions`."""
    replace_partitions = PartitionedTable.replace_partitions
    write_counter = itertools.count(1)

    def write_and_fail(*args) -> None:
        replace_partitions(*args)
        if next(write_counter) == number:
            raise OSError("lost the cluster")

    monkeypatch.setattr(PartitionedTable, "replace_partitions", write_and_fail)


def test_resent_city_overwrites_only_its_partition(spark, tmp_path):
    weather = create_df(
        spark,
        "weather",
        [make_weather_reading(), make_weather_reading(wthr_date=day(1))],
    )
    initial_rows = [
        make_restaurant(id=city, city=city) for city in ("A", "B", "007", None)
    ]
    write_area_weather(
        create_df(spark, "restaurants", initial_rows), weather, str(tmp_path)
    )
    untouched_files = list_data_files(tmp_path) - list_data_files(tmp_path, "*/city=A")

    resent_rows = [
        make_restaurant(id="new", city="A", lat=50.0),
        make_restaurant(city="B", lat=None),
    ]
    for _ in range(2):
        write_area_weather(
            create_df(spark, "restaurants", resent_rows), weather, str(tmp_path)
        )
    counts_df = read_area_weather(spark, str(tmp_path)).groupBy("city", "id").count()
    assert collect_sorted_rows(counts_df) == [
        (None, None, 2),
        ("007", "007", 2),
        ("A", "new", 1),
        ("B", "B", 2),
    ]
    assert untouched_files and untouched_files < list_data_files(tmp_path)


def test_read_city_prunes_other_partitions(spark, tmp_path):
    restaurants = [
        make_restaurant(),
        make_restaurant(id="2", city="Southport"),
        make_restaurant(id="3", country="XB"),
    ]
    weather = create_df(spark, "weather", [make_weather_reading()])
    write_area_weather(
        create_df(spark, "restaurants", restaurants), weather, str(tmp_path)
    )
    for file in list_data_files(tmp_path) - list_data_files(
        tmp_path, "country=XA/city=Northport"
    ):
        file.write_text("made unreadable for the test")
    assert collect_sorted_rows(
        read_city(spark, str(tmp_path), "XA", "Northport"), "id"
    ) == [("1",)]


def test_read_city_handles_special_partition_values(spark, tmp_path):
    cities = [
        ("XA", name)
        for name in ("a b", "a-b", "a/b", "a, {b}*", "50%25", "港", "007", None)
    ]
    cities += [
        (None, "a b"),
        ("/" * 90, "x" * 300),
        ("XA", "x" * 300),
        ("XA", "x" * 301),
    ]
    cities += [
        ("XA", name) for name in ("a._COPYING_", "__HIVE_DEFAULT_PARTITION__", "a\x00")
    ]
    restaurants = [
        make_restaurant(id=f"{n}", country=c[0], city=c[1])
        for n, c in enumerate(cities)
    ]
    weather = create_df(spark, "weather", [make_weather_reading()])
    write_area_weather(
        create_df(spark, "restaurants", restaurants), weather, str(tmp_path)
    )
    for index, city in enumerate(cities):
        assert collect_sorted_rows(read_city(spark, str(tmp_path), *city), "id") == [
            (f"{index}",)
        ]
    assert set(
        collect_sorted_rows(read_area_weather(spark, str(tmp_path)), "country", "city")
    ) == set(cities)
    assert collect_sorted_rows(read_city(spark, str(tmp_path), "XA", "elsewhere")) == []


def test_initial_load_fails_if_table_exists(spark, tmp_path):
    upserts.load_site_temperatures(
        create_df(spark, "weather", [make_weather_reading()]), str(tmp_path)
    )
    files = list_data_files(tmp_path)
    with pytest.raises(FileExistsError):
        upserts.load_site_temperatures(
            create_df(spark, "weather", [make_weather_reading()]), str(tmp_path)
        )
    assert list_data_files(tmp_path) == files


def test_refresh_overwrites_only_partitions_with_late_receipts(spark, tmp_path):
    receipts = [make_receipt(date_time=offset_from_noon(offset)) for offset in range(3)]
    late_receipts = [
        make_receipt(date_time=timestamp, total_cost=5.0)
        for timestamp in (offset_from_noon(0), offset_from_noon(3), None)
    ]
    weather = create_df(
        spark,
        "weather",
        [make_weather_reading(wthr_date=day(offset)) for offset in range(4)],
    )
    write_report_table(create_df(spark, "receipts", receipts), weather, str(tmp_path))
    untouched_files = list_data_files(tmp_path) - list_data_files(
        tmp_path, f"date={DAY}"
    )

    for _ in range(2):
        receipt_dfs = (
            create_df(spark, "receipts", rows) for rows in (receipts, late_receipts)
        )
        refresh_report(*receipt_dfs, weather, str(tmp_path))
    expected_df = order_size_report(
        create_df(spark, "receipts", receipts + late_receipts), weather
    )
    assert_same_rows(read_stored_report(spark, str(tmp_path)), expected_df)
    assert untouched_files and untouched_files < list_data_files(tmp_path)


def test_late_receipt_merge_is_idempotent_and_order_independent(spark, tmp_path):
    table_path = tmp_path / "table"
    quarantine_path = tmp_path / "quarantine"
    initial_rows = [
        make_receipt(),
        make_receipt(receipt_id="far", date_time=offset_from_noon(90)),
        make_receipt(receipt_id=None),
    ]
    upserts.load_receipts(
        create_df(spark, "receipts", initial_rows),
        str(table_path),
        str(quarantine_path),
    )
    untouched_files = list_data_files(table_path, "*=2022-09-*")

    newer_batch = [
        make_receipt(arrival_no=9, date_time=None),
        make_receipt(arrival_no=8, receipt_id="new"),
    ]
    older_batch = [
        make_receipt(arrival_no=2, date_time=offset_from_noon(-30)),
        make_receipt(arrival_no=1, receipt_id=None),
    ]
    for batch in (newer_batch, older_batch, newer_batch, older_batch):
        batch_df = create_df(spark, "late_receipts", batch)
        upserts.merge_late_receipts(batch_df, str(table_path), str(quarantine_path))
    current_df = upserts.read_current_receipts(spark, str(table_path))
    assert collect_sorted_rows(current_df, "receipt_id", "date_time", "origin") == [
        ("a1", None, "updated"),
        ("far", offset_from_noon(90), "original"),
        ("new", offset_from_noon(), "inserted"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(quarantine_path)), "arrival_no"
    ) == [(None,), (1,)]
    assert untouched_files and untouched_files < list_data_files(table_path)


def test_stale_revision_does_not_restore_withdrawn_reading(spark, tmp_path):
    weather = [make_weather_reading(), make_weather_reading(wthr_date=day(30))]
    upserts.load_site_temperatures(create_df(spark, "weather", weather), str(tmp_path))
    withdrawal_batch = [
        make_weather_revision(
            1, issued_at=offset_from_noon(9), withdrawn=True, avg_tmpr_c=None
        )
    ]
    older_batch = [
        make_weather_revision(2, avg_tmpr_c=30.0),
        make_weather_revision(3, wthr_date=day(60), avg_tmpr_c=None),
    ]
    for batch in (withdrawal_batch, older_batch, older_batch):
        upserts.merge_weather_revisions(
            create_df(spark, "weather_revisions", batch), str(tmp_path)
        )
    current_df = upserts.read_site_temperatures(spark, str(tmp_path))
    assert collect_sorted_rows(current_df.drop("lat", "lng")) == [
        (day(30), 20.0, None),
        (day(60), None, 3),
    ]


@pytest.mark.parametrize("writes_before_failing", [False, True])
def test_retried_merge_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, writes_before_failing
):
    table = PartitionedTable(spark, str(tmp_path), "bucket")
    replace_partitions = PartitionedTable.replace_partitions

    def increment_counts(n: int, change_id: int) -> None:
        changes_df = literal_table(
            spark, [{"n": n, "bucket": bucket} for bucket in (1, None)], COUNTS_SCHEMA
        )
        table.merge(
            changes_df,
            lambda df: df.groupBy("bucket").agg(F.sum("n").alias("n")),
            change_id,
        )

    def fail_write(self, rows) -> None:
        if writes_before_failing:
            replace_partitions(self, rows.filter("bucket = 1"))
        raise OSError("lost the cluster")

    increment_counts(1, change_id=0)
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(PartitionedTable, "replace_partitions", fail_write)
        increment_counts(10, change_id=1)
    increment_counts(10, change_id=1)
    increment_counts(100, change_id=2)
    assert collect_sorted_rows(table.read(COUNTS_SCHEMA)) == [(111, None), (111, 1)]


def test_every_receipt_line_is_accepted_or_rejected(spark, tmp_path):
    # The malformed lines are synthetic test data.
    raw_lines = ["1,2,2022-07-01", "1,2", ",2,x", '"1,5",2,x', "1,2,2022-02-30", " "]
    lines_df = create_df(
        spark,
        "receipt_csv_lines",
        make_file_lines("a.csv", "lat,lng,date_time", *raw_lines),
    )
    accepted_path = f"{tmp_path}/accepted"
    rejected_path = f"{tmp_path}/refused"
    ingest_receipt_lines(lines_df, accepted_path, rejected_path)
    assert collect_sorted_rows(
        spark.read.parquet(accepted_path), "lat", "date_time"
    ) == [(1, datetime(2022, 7, 1))]
    assert collect_sorted_rows(
        spark.read.parquet(rejected_path), "line_no", "reason", "line_text"
    ) == [
        (3, "field_count", raw_lines[1]),
        (4, "missing_location", raw_lines[2]),
        (5, "bad_number", raw_lines[3]),
        (6, "bad_date", raw_lines[4]),
    ]


def test_rows_with_coordinates_are_written_unchanged(spark, tmp_path):
    valid_rows = [
        make_weather_reading(),
        make_weather_reading(),
        make_weather_reading(lat=float("nan"), city=""),
    ]
    weather = create_df(spark, "weather", [*valid_rows, make_weather_reading(lng=None)])
    write_rows_with_coordinates({"weather": weather}, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/weather"),
        create_df(spark, "weather", valid_rows),
    )


def test_interrupted_initial_load_can_be_retried(spark, tmp_path, monkeypatch):
    receipts = create_df(
        spark, "receipts", [make_receipt(), make_receipt(receipt_id=None)]
    )
    late_receipts = create_df(
        spark, "late_receipts", [make_receipt(arrival_no=1, receipt_id="new")]
    )
    paths = f"{tmp_path}/table", f"{tmp_path}/quarantine"
    with monkeypatch.context() as patched, pytest.raises(OSError):
        fail_after_write(patched, number=1)
        upserts.load_receipts(receipts, *paths)
    upserts.load_receipts(receipts, *paths)
    upserts.merge_late_receipts(late_receipts, *paths)
    assert upserts.read_current_receipts(spark, paths[0]).count() == 2
    assert spark.read.parquet(paths[1]).count() == 1
    with pytest.raises(FileExistsError):
        upserts.load_receipts(receipts, *paths)


def test_weather_refresh_replaces_revised_rows_and_clears_withdrawn_days(
    spark, tmp_path
):
    receipts = create_df(
        spark,
        "receipts",
        [make_receipt(date_time=offset_from_noon(offset)) for offset in range(4)],
    )
    readings = [
        make_weather_reading(),
        *(
            make_weather_reading(wthr_date=day(offset), avg_tmpr_c=9.0)
            for offset in range(3)
        ),
    ]
    weather = create_df(spark, "weather", readings)
    revisions = [
        make_weather_revision(1, avg_tmpr_c=30.0, issued_at=offset_from_noon(6)),
        make_weather_revision(2, avg_tmpr_c=31.0),
        make_weather_revision(3, wthr_date=day(1)),
        make_weather_revision(4, wthr_date=day(1), withdrawn=True, avg_tmpr_c=None),
        make_weather_revision(5, wthr_date=day(3)),
    ]
    revisions = create_df(spark, "weather_revisions", revisions)
    write_report_table(receipts, weather, str(tmp_path))
    with unreadable(list_data_files(tmp_path, f"date={day(2)}")):
        for _ in range(2):
            refresh_report_weather(receipts, weather, revisions, str(tmp_path))
    stored_rows = collect_sorted_rows(
        read_stored_report(spark, str(tmp_path)), "date", "avg_tmpr_c"
    )
    assert stored_rows == [(day(0), 30.0), (day(2), 9.0), (day(3), 20.0)]


def test_warehouse_merges_out_of_order_batches_and_refreshes_only_affected_days(
    spark, tmp_path
):
    warehouse = ReportWarehouse(spark, str(tmp_path))
    initial_rows = [
        make_receipt(),
        make_receipt(date_time=offset_from_noon(10)),
        make_receipt(receipt_id=None, date_time=offset_from_noon(90)),
    ]
    readings = [
        make_weather_reading(wthr_date=day(offset), avg_tmpr_c=-1.0)
        for offset in (0, 10, 20, 30, 90)
    ]
    readings += [make_weather_reading(lat=NAN, wthr_date=day(20))]
    input_dfs = create_df(spark, "receipts", initial_rows), create_df(
        spark, "weather", readings
    )
    warehouse.load(*input_dfs, MatchRules(above_c=-5.0))

    newer_batch = [make_receipt(arrival_no=9, lat=0.0, date_time=offset_from_noon(20))]
    older_batch = [
        make_receipt(arrival_no=2, date_time=offset_from_noon(30)),
        make_receipt(arrival_no=1, receipt_id=None),
    ]
    untouched_files = list_data_files(tmp_path, "report/*=2022-09-*") | list_data_files(
        tmp_path, "weather/*-09-*"
    )
    with unreadable(untouched_files):
        for batch in (older_batch, newer_batch, older_batch):
            warehouse.merge_receipts(create_df(spark, "late_receipts", batch))
            warehouse.refresh()
        for revision_no in (2, 1):
            revision = make_weather_revision(
                revision_no, lat=NAN, wthr_date=day(20), avg_tmpr_c=-float(revision_no)
            )
            warehouse.merge_weather(create_df(spark, "weather_revisions", [revision]))
        warehouse.refresh()
    report_rows = collect_sorted_rows(
        warehouse.report(), "date", "avg_tmpr_c", "small_orders"
    )
    assert report_rows == [(day(20), -2.0, 1), (day(90), -1.0, 1)]
    assert collect_sorted_rows(warehouse.quarantined(), "arrival_no") == [(1,)]


def test_warehouse_steps_can_be_retried_after_failure(spark, tmp_path, monkeypatch):
    warehouse = ReportWarehouse(spark, str(tmp_path))
    receipts = create_df(spark, "receipts", [make_receipt()])
    weather = create_df(
        spark,
        "weather",
        [make_weather_reading(), make_weather_reading(wthr_date=day(10))],
    )
    late_receipts = create_df(
        spark,
        "late_receipts",
        [make_receipt(arrival_no=1, date_time=offset_from_noon(10))],
    )
    for step, num_writes in (
        (lambda: warehouse.load(receipts, weather), 3),
        (lambda: warehouse.merge_receipts(late_receipts), 1),
        (warehouse.refresh, 1),
    ):
        with monkeypatch.context() as patched, pytest.raises(
            OSError, match="lost the cluster"
        ):
            fail_after_write(patched, num_writes)
            step()
        step()
    assert collect_sorted_rows(warehouse.report(), "date", "small_orders") == [
        (day(10), 1)
    ]
