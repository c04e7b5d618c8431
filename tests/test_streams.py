"""Tests for streaming queries, restarted from their checkpoints after each input batch."""

import os
from datetime import datetime, timedelta

import pytest

from tests.comparing import (
    assert_same_rows,
    list_data_files,
    collect_sorted_rows,
    unreadable,
)
from tests.rows import (
    NAN,
    day,
    write_stream_input,
    create_df,
    offset_from_noon,
    make_weather_reading,
    make_receipt,
    make_report_row,
)
from tillcast.jobs.compaction import compact_promo_output, read_compacted
from tillcast.operators.report import order_size_report
from tillcast.schemas import RECEIPTS, REPORT_FEED, WEATHER
from tillcast.session import settings
from tillcast.sources.tables import TABLE_SCHEMAS
from tillcast.sources.watched import watch_csv, watch_csv_by_header, watch_parquet
from tillcast.streams import (
    dedup,
    live_sales,
    promo,
    promo_report,
    promo_state,
    weather_join,
)
from tillcast.streams.history import HistoryTable
from tillcast.streams.running import RunConfig


class StreamDirs:
    """Input, output and checkpoint directories for one streaming query."""

    def __init__(self, spark, base_dir):
        self.spark, self.folder = spark, base_dir
        self.output = f"{base_dir}/output"
        self.side = f"{base_dir}/side"
        self.run = RunConfig(f"{base_dir}/checkpoint", available_now=True)

    def receive(self, table: str, *rows: dict):
        """Write the rows to a new input file and return the table's streaming DataFrame."""
        write_stream_input(self.folder / table, table, list(rows))
        return watch_parquet(self.spark, f"{self.folder}/{table}", TABLE_SCHEMAS[table])

    def finish_and_crash(self, query) -> None:
        """Await the query, then drop its last commit to simulate a crash and force a batch replay."""
        query.awaitTermination()
        batch_id = query.lastProgress.batchId
        for name in (f"{batch_id}", f".{batch_id}.crc"):
            (self.folder / "checkpoint" / "commits" / name).unlink()


@pytest.fixture
def site(spark, tmp_path):
    return StreamDirs(spark, tmp_path)


def test_promo_stream_processes_each_file_once_regardless_of_age(spark, site, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # The malformed lines are synthetic test data.
    lines_by_run = {
        1: ["a,,,,,,1,2,2023-05-01,25.0"] * 2 + ["", "b,,,,,,n/a,2,2023-02-30,25.1"],
        2: ["c", "d,,,,,,1,2,2023-06-01,NaN" + ",1" * 20],
    }
    for run_no in (1, 2, 3):
        if run_no in lines_by_run:
            (input_dir / f"{run_no}.csv").write_text(
                "\n".join(["any,names", *lines_by_run[run_no]])
            )
        if run_no == 2:
            os.utime(input_dir / "2.csv", (1e9, 1e9))
        feed = watch_csv(spark, str(input_dir), REPORT_FEED)
        promo.start_promo_stream(
            feed, site.output, site.run, run_no=run_no
        ).awaitTermination()
    flagged_df = promo.read_promo_output(spark, site.output, numbered=True)
    assert collect_sorted_rows(
        flagged_df, "id", "lat", "promo_cold_drinks", "run_no"
    ) == [
        ("a", 1.0, False, 1),
        ("a", 1.0, False, 1),
        ("b", None, True, 1),
        ("c", None, False, 2),
        ("d", 1.0, True, 2),
    ]


def test_running_stream_picks_up_new_files(spark, site):
    feed = site.receive("report_feed", make_report_row())
    query = promo.start_promo_stream(feed, site.output, RunConfig(site.run.checkpoint))
    try:
        query.processAllAvailable()
        site.receive("report_feed", make_report_row(avg_tmpr_c=30.0))
        query.processAllAvailable()
    finally:
        query.stop()
    flagged_df = promo.read_promo_output(spark, site.output)
    assert collect_sorted_rows(flagged_df, "promo_cold_drinks") == [(False,), (True,)]


def test_each_feed_row_is_accepted_or_quarantined_exactly_once(spark, site):
    batches = [
        [
            make_report_row(avg_tmpr_c=30.0),
            make_report_row(id=None),
            make_report_row(avg_tmpr_c=NAN),
        ],
        [
            make_report_row(),
            make_report_row(large_orders=-1),
            make_report_row(most_popular_order_type="small"),
        ],
    ]
    for rows in batches:
        feed = site.receive("report_feed", *rows)
        site.finish_and_crash(
            promo.start_feed_quarantine(feed, site.output, site.side, site.run)
        )
    validated_df = promo.read_checked_feed(spark, site.output, site.side)
    assert collect_sorted_rows(validated_df, "status", "promo_cold_drinks") == [
        ("accepted", False),
        ("accepted", True),
        ("bad_count", None),
        ("bad_temperature", None),
        ("missing_key", None),
        ("wrong_label", None),
    ]


def test_late_rows_do_not_overwrite_newer_promo_state(spark, site):
    def run_batch(*rows):
        feed = site.receive("report_feed", *rows)
        site.finish_and_crash(
            promo_state.start_current_promo(feed, site.output, site.run)
        )
        return collect_sorted_rows(promo_state.read_current_promo(spark, site.output))

    assert run_batch(make_report_row(id=None)) == []
    assert run_batch(make_report_row(date=day(5))) == [("1", day(5), 20.0, False, None)]
    assert run_batch(make_report_row(avg_tmpr_c=30.0)) == [
        ("1", day(5), 20.0, False, day(0))
    ]
    warmer_row = make_report_row(date=day(5), avg_tmpr_c=26.0)
    assert run_batch(warmer_row) == [("1", day(5), 26.0, True, day(5))]


def test_late_rows_update_and_retract_promo_switches(spark, site):
    def run_batch(temperatures: dict[int, float]):
        rows = [
            make_report_row(date=day(offset), avg_tmpr_c=temp_c)
            for offset, temp_c in temperatures.items()
        ]
        feed = site.receive("report_feed", *rows)
        site.finish_and_crash(
            promo_state.start_promo_switches(feed, site.output, site.run)
        )
        return collect_sorted_rows(
            promo_state.read_promo_switches(spark, site.output).drop("id")
        )

    assert run_batch({40: 30.0, 80: 20.0, 120: 30.0}) == [
        (day(40), True, None),
        (day(80), False, day(40)),
        (day(120), True, day(80)),
    ]
    assert run_batch({0: 20.0, 80: 30.0}) == [(day(40), True, day(0))]
    assert run_batch({0: 30.0, 40: 20.0}) == [(day(0), True, None)]


def test_streaming_report_matches_batch_report(spark, site):
    readings = [
        make_weather_reading(),
        make_weather_reading(),
        make_weather_reading(avg_tmpr_c=NAN),
        make_weather_reading(wthr_date=day(40)),
    ]
    weather = create_df(spark, "weather", readings)
    accumulated_rows = []
    for rows in (
        [make_receipt(date_time=None)],
        [
            make_receipt(),
            make_receipt(id=None),
            make_receipt(date_time=offset_from_noon(40)),
        ],
        [make_receipt(total_cost=500.0)] * 2 + [make_receipt(id=None, total_cost=None)],
    ):
        accumulated_rows += rows
        receipts = site.receive("receipts", *rows)
        query = live_sales.start_live_report(receipts, weather, site.output, site.run)
        site.finish_and_crash(query)
        expected_df = order_size_report(
            create_df(spark, "receipts", accumulated_rows), weather
        )
        assert_same_rows(live_sales.read_live_report(spark, site.output), expected_df)


def test_late_receipts_update_sliding_windows(spark, site):
    for timestamps in (
        [offset_from_noon(), offset_from_noon(300)],
        [offset_from_noon(minutes=29)],
    ):
        receipts = site.receive(
            "receipts", *(make_receipt(date_time=timestamp) for timestamp in timestamps)
        )
        site.finish_and_crash(
            live_sales.start_sliding_sales(receipts, site.output, site.run)
        )
    windows = collect_sorted_rows(live_sales.read_sliding_sales(spark, site.output))
    expected_counts = {-45: 1, -30: 2, -15: 2, 0: 2, 15: 1}
    assert windows[:5] == [
        ("XA", offset_from_noon(minutes=offset), n, 25.0 * n)
        for offset, n in expected_counts.items()
    ]
    assert len(windows) == 9


def test_late_receipt_merges_sessions_across_week_and_month_boundaries(spark, site):
    def run_batch(*timestamps):
        receipts = site.receive(
            "receipts", *(make_receipt(date_time=timestamp) for timestamp in timestamps)
        )
        site.finish_and_crash(
            live_sales.start_trading_sessions(receipts, site.output, site.run)
        )
        return collect_sorted_rows(
            live_sales.read_trading_sessions(spark, site.output).drop("id")
        )

    evening, midnight, night = (
        offset_from_noon(30, hours=hours) for hours in (9, 12, 15)
    )
    morning = night + timedelta(hours=3, microseconds=1)
    assert run_batch(evening, evening, night) == [
        (evening, evening, 2),
        (night, night, 1),
    ]
    assert run_batch(midnight, morning) == [(evening, night, 4), (morning, morning, 1)]


def test_deduplicates_receipts_across_restarts(spark, site):
    nan_receipt = make_receipt(receipt_id="odd", total_cost=NAN, date_time=None)
    null_id_receipt = make_receipt(receipt_id=None)
    for rows in (
        [
            make_receipt(),
            make_receipt(),
            nan_receipt,
            null_id_receipt,
            make_receipt(city=None),
        ],
        [
            make_receipt(discount=-0.0),
            nan_receipt,
            null_id_receipt,
            make_receipt(city=""),
        ],
    ):
        receipts = site.receive("receipts", *rows)
        site.finish_and_crash(
            dedup.start_receipt_dedup(receipts, site.output, site.run)
        )
    expected_rows = [
        make_receipt(),
        nan_receipt,
        null_id_receipt,
        null_id_receipt,
        make_receipt(city=None),
        make_receipt(city=""),
    ]
    deduplicated_df = dedup.read_deduplicated_receipts(spark, site.output)
    assert_same_rows(deduplicated_df, create_df(spark, "receipts", expected_rows))


def test_stream_join_matches_rows_regardless_of_arrival_order(spark, site):
    def run_batch(receipts, readings):
        streams = site.receive("receipts", *receipts), site.receive(
            "weather", *readings
        )
        site.finish_and_crash(
            weather_join.start_receipt_weather_join(
                *streams, site.output, site.side, site.run
            )
        )
        joined_df = weather_join.read_receipt_weather_pairs(spark, site.output)
        return collect_sorted_rows(
            joined_df, "receipt_id", "avg_tmpr_c", "promo_cold_drinks"
        )

    early_reading = make_weather_reading(wthr_date=day(90), avg_tmpr_c=30.0)
    assert (
        run_batch(
            [make_receipt()], [early_reading, make_weather_reading(avg_tmpr_c=0.0)]
        )
        == []
    )
    later_receipts = [
        make_receipt(receipt_id="b", date_time=offset_from_noon(90)),
        make_receipt(receipt_id="c"),
    ]
    expected_rows = (
        [("a1", 20.0, False)] * 2 + [("b", 30.0, True)] + [("c", 20.0, False)] * 2
    )
    assert (
        run_batch(later_receipts, [make_weather_reading(), make_weather_reading()])
        == expected_rows
    )
    assert run_batch([], []) == expected_rows


def test_csv_source_treats_only_first_line_as_header_across_file_splits(
    spark, site, tmp_path
):
    # The malformed files are synthetic test data.
    files = {
        "blank first line": "\na\n",
        "tab": "header\n\t\n  \nheader\n",
        "wide": "header\nb" + ",x" * 600_000 + "\nc\n",
        "long": "header\n" + "d\n" * 100_000,
    }
    (tmp_path / "inbox").mkdir()
    for name, text in files.items():
        (tmp_path / "inbox" / name).write_text(text)
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.files.maxPartitionNum": 2,
    }
    with settings(spark, partition_conf):
        feed = watch_csv(spark, f"{tmp_path}/inbox", REPORT_FEED)
        promo.start_promo_stream(feed, site.output, site.run).awaitTermination()
    counts_df = promo.read_promo_output(spark, site.output).groupBy("id").count()
    assert dict(collect_sorted_rows(counts_df)) == {
        "\t": 1,
        "a": 1,
        "b": 1,
        "c": 1,
        "d": 100_000,
        "header": 1,
    }


@pytest.mark.parametrize(
    ("table", "row", "start"),
    [
        ("receipts", make_receipt(), live_sales.start_sliding_sales),
        ("receipts", make_receipt(), dedup.start_receipt_dedup),
        ("report_feed", make_report_row(), promo.start_promo_stream),
    ],
)
def test_rejects_output_written_with_different_checkpoint(
    site, tmp_path, table, row, start
):
    start(site.receive(table, row), site.output, site.run).awaitTermination()
    output_files = list_data_files(tmp_path / "output")
    with pytest.raises(ValueError, match="was not written with the checkpoint"):
        start(
            site.receive(table, row),
            site.output,
            RunConfig(f"{tmp_path}/other", available_now=True),
        )
    assert list_data_files(tmp_path / "output") == output_files


def test_promo_switches_read_only_week_partitions_adjacent_to_late_row(
    spark, site, tmp_path
):
    def run_batch(temperatures: dict[int, float]):
        rows = [
            make_report_row(date=day(offset), avg_tmpr_c=temp_c)
            for offset, temp_c in temperatures.items()
        ]
        feed = site.receive("report_feed", *rows)
        promo_state.start_promo_switches(feed, site.output, site.run).awaitTermination()

    run_batch({0: 30.0, 40: 30.0, 120: 30.0, 160: 20.0})
    with unreadable(
        list_data_files(tmp_path, "*/*=2022-06-*")
        | list_data_files(tmp_path, "*/*=2022-12-*")
    ):
        run_batch({80: 20.0})
    assert collect_sorted_rows(
        promo_state.read_promo_switches(spark, site.output).drop("id")
    ) == [
        (day(0), True, None),
        (day(80), False, day(40)),
        (day(120), True, day(80)),
        (day(160), False, day(120)),
    ]


def test_table_preserves_bucket_count_and_rewrites_only_changed_buckets(
    spark, site, tmp_path
):
    def run_batch(ids, offset: int, buckets: int):
        feed = site.receive(
            "report_feed", *(make_report_row(id=f"{n}", date=day(offset)) for n in ids)
        )
        query = promo_state.start_current_promo(
            feed, site.output, site.run, buckets=buckets
        )
        query.awaitTermination()

    run_batch(range(12), 0, buckets=1000)
    target_bucket = spark.sql("SELECT pmod(hash('3'), 1000)").first()[0]
    with unreadable(
        list_data_files(tmp_path, "*/bucket=*")
        - list_data_files(tmp_path, f"*/bucket={target_bucket}")
    ):
        run_batch([3], 1, buckets=7)
    dates_by_id = dict(
        collect_sorted_rows(
            promo_state.read_current_promo(spark, site.output), "id", "date"
        )
    )
    assert dates_by_id == {f"{n}": day(n == 3) for n in range(12)}
    assert promo_state.read_current_promo(spark, site.output).count() == 12


def test_deduplication_reads_only_partitions_of_incoming_rows(spark, site, tmp_path):
    def run_batch(*rows):
        receipts = site.receive("receipts", *rows)
        dedup.start_receipt_dedup(receipts, site.output, site.run).awaitTermination()

    clock_reset_rows = [
        make_receipt(receipt_id=f"{n}", date_time=datetime(2000, 1, 1))
        for n in range(6)
    ]
    run_batch(make_receipt(), clock_reset_rows[0])
    required_partitions = {
        file.parent.parent for file in list_data_files(tmp_path / "output")
    }
    run_batch(make_receipt(date_time=offset_from_noon(30)), *clock_reset_rows[1:])
    unrelated_files = {
        file
        for file in list_data_files(tmp_path / "output")
        if file.parent.parent not in required_partitions
    }
    assert len(unrelated_files) > 3
    with unreadable(unrelated_files):
        run_batch(make_receipt(), clock_reset_rows[0], make_receipt(receipt_id="new"))
    assert dedup.read_deduplicated_receipts(spark, site.output).count() == 9


def test_history_compacts_micro_batches_and_retries_read_only_earlier_batches(
    spark, tmp_path
):
    history = HistoryTable(str(tmp_path), "date_time", ("receipt_id",), max_batches=2)
    for batch_id in (0, 1, 2, 2, 3, 3):
        batch_df = create_df(
            spark, "receipts", [make_receipt(receipt_id=f"{batch_id}")]
        )
        earlier_rows = collect_sorted_rows(
            history.before(batch_df, batch_id), "receipt_id"
        )
        assert earlier_rows == [(f"{n}",) for n in range(batch_id)]
        history.append(batch_df, batch_id)
    assert history.read(spark, RECEIPTS).count() == 4
    assert len(list_data_files(tmp_path, "shelf=*/*")) == 2


def test_compaction_reads_only_new_files_and_affected_months(spark, site, tmp_path):
    def flag_and_compact(*rows):
        feed = site.receive("report_feed", *rows)
        promo.start_promo_stream(feed, site.output, site.run).awaitTermination()
        compact_promo_output(spark, site.output, site.side)

    flag_and_compact(make_report_row(), make_report_row(date=day(40)))
    with unreadable(
        list_data_files(tmp_path / "output")
        | list_data_files(tmp_path, "side/*=2022-08-01")
    ):
        flag_and_compact(make_report_row(), make_report_row(id="2"))
    stored_rows = collect_sorted_rows(read_compacted(spark, site.side), "id", "date")
    assert stored_rows == [("1", day(0)), ("1", day(40)), ("2", day(0))]


def test_promo_report_counts_orders_regardless_of_file_arrival_order(
    spark, site, tmp_path
):
    def run_batch(file_name: str, **csv_by_table: str):
        streams = []
        for table, schema in (("receipts", RECEIPTS), ("weather", WEATHER)):
            (tmp_path / table).mkdir(exist_ok=True)
            (tmp_path / table / file_name).write_text(csv_by_table.get(table, ""))
            streams.append(watch_csv_by_header(spark, f"{tmp_path}/{table}", schema))
        query = promo_report.start_promo_report(
            *streams, site.output, site.side, site.run
        )
        site.finish_and_crash(query)
        report_df = promo_report.read_promo_report(spark, site.output)
        return collect_sorted_rows(
            report_df, "id", "avg_tmpr_c", "tiny_orders", "promo_cold_drinks"
        )

    # The malformed lines are synthetic test data.
    receipts_csv = "lat,lng,date_time,total_cost\n1,2,2022-07-01,5\n1,2\n"
    assert run_batch("1.csv", receipts=receipts_csv) == []
    hot_weather_csv = (
        "LNG,LAT,wthr_date,avg_tmpr_c\n"
        + "2,1,2022-07-01,30\n" * 2
        + "2,1,2022-07-01,n/a\n"
    )
    assert run_batch("2.csv", weather=hot_weather_csv) == [(None, 30.0, 2, True)]
    mild_weather_csv = "avg_tmpr_c,lat,lng,wthr_date\n25,1,2,2022-07-01\n"
    assert run_batch("3.csv", receipts=receipts_csv, weather=mild_weather_csv) == [
        (None, 25.0, 2, False),
        (None, 30.0, 4, True),
    ]
