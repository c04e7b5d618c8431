"""Tests for running jobs through the CLI."""

import os
import shutil
import subprocess
import sys
from pathlib import Path

import pytest

from tests.comparing import list_data_files, collect_sorted_rows
from tests.rows import (
    write_stream_input,
    make_weather_reading,
    make_receipt,
    make_report_row,
    write_tables,
)
from tillcast import cli
from tillcast.jobs.areas import read_area_weather
from tillcast.jobs.books import ReportWarehouse
from tillcast.jobs.compaction import read_compacted
from tillcast.jobs.upserts import read_current_receipts
from tillcast.schemas import RECEIPTS, REPORT

RECEIPTS_CSV = """\
id,franchise_name,lat,lng,date_time,total_cost
007," A, ""B"" ",10.004,20.0,2022-07-01 12:00:00,25
007," A, ""B"" ",10.004,20.0,2022-07-01T13:00:00Z,5
007," A, ""B"" ",10.004,20.0,2022-07-01,
007," A, ""B"" ",10.004,20.0,2022-01-01,25
007," A, ""B"" ",10.004,20.0,2021-07-01,500
"""
WEATHER_CSV = """\
lng,lat,avg_tmpr_c,wthr_date
20.001,10.0,26.5,2022-07-01
20.001,10.0,0.0,2022-01-01
20.001,10.0,12.0,2021-07-01
"""
REPORT_LINE = '007,," A, ""B"" ",,,,10.0,20.0,2022-07-01,26.5,1,1,1,0,0,Tiny'


@pytest.fixture
def inputs(tmp_path) -> list[str]:
    for name, text in (("receipts", RECEIPTS_CSV), ("weather", WEATHER_CSV)):
        (tmp_path / name).mkdir()
        (tmp_path / name / "export.csv").write_text(text)
    return [f"--receipts={tmp_path}/receipts", f"--weather={tmp_path}/weather"]


def read_output_lines(output_dir: Path) -> list[str]:
    return [
        line
        for file in sorted(list_data_files(output_dir))
        for line in file.read_text().splitlines()
    ]


@pytest.mark.parametrize(
    ("argv", "mode"),
    [
        ([], "batch"),
        (["--year=2021"], "batch"),
        (["Batch"], "batch"),
        (["STREAMING"], "streaming"),
    ],
)
def test_mode_is_optional_and_case_insensitive(argv, mode):
    assert cli.parse_arguments(argv).mode == mode


def test_batch_rerun_overwrites_output(spark, tmp_path, inputs):
    output_dir = tmp_path / "report"
    cli.run(spark, [*inputs, f"--output={output_dir}", "--year=2021"])
    assert read_output_lines(output_dir)[1].endswith("2021-07-01,12.0,0,0,0,0,1,Large")
    cli.run(spark, [*inputs, f"--output={output_dir}"])
    assert read_output_lines(output_dir) == [",".join(REPORT.names), REPORT_LINE]


def test_batch_job_refuses_to_overwrite_input(spark, tmp_path, inputs):
    for output_dir in (tmp_path, f"file:{tmp_path}/weather/"):
        with pytest.raises(ValueError, match="destroy the input"):
            cli.run(spark, [*inputs, f"--output={output_dir}"])
    assert (tmp_path / "weather" / "export.csv").read_text() == WEATHER_CSV


def test_batch_streaming_and_compaction_end_to_end(spark, tmp_path, inputs):
    report_dir, flagged_dir, table_dir = (
        tmp_path / name for name in ("report", "flagged", "table")
    )
    stream_args = [
        "Streaming",
        f"--input={report_dir}",
        f"--output={flagged_dir}",
        "--available-now",
    ]
    cli.run(spark, [*inputs, f"--output={report_dir}"])
    cli.run(spark, stream_args)
    assert read_output_lines(flagged_dir) == [f"{REPORT_LINE},,,,,,,true"]

    shutil.copy(*list_data_files(report_dir), report_dir / "sent again.csv")
    cli.run(spark, stream_args)
    assert len(read_output_lines(flagged_dir)) == 2
    (flagged_dir / "part-uncommitted.csv").write_text(
        "left behind by a task that failed\n"
    )
    for _ in range(2):
        cli.run(spark, ["compact", f"--input={flagged_dir}", f"--output={table_dir}"])
        compacted_df = read_compacted(spark, str(table_dir))
        assert collect_sorted_rows(compacted_df, "id", "promo_cold_drinks") == [
            ("007", True)
        ]
    assert list_data_files(table_dir, "month_start=2022-07-01")


def test_geohash_mode(spark, tmp_path, inputs):
    output_dir = f"{tmp_path}/table"
    restaurants_arg = f"--restaurants={tmp_path}/receipts"
    cli.run(
        spark,
        ["geohash", restaurants_arg, inputs[1], f"--output={output_dir}", "--chars=3"],
    )
    assert (
        collect_sorted_rows(read_area_weather(spark, output_dir), "id", "geohash")
        == [("007", "s3y")] * 15
    )


@pytest.mark.parametrize("name", cli.LIVE_STREAMS)
def test_live_mode(spark, tmp_path, name):
    schema, _ = cli.LIVE_STREAMS[name]
    if schema == RECEIPTS:
        write_stream_input(tmp_path / "inbox", "receipts", [make_receipt()])
    else:
        write_stream_input(
            tmp_path / "inbox", "report_feed", [make_report_row(avg_tmpr_c=30.0)]
        )
    write_stream_input(tmp_path / "weather", "weather", [make_weather_reading()])
    path_args = [f"--input={tmp_path}/inbox", f"--weather={tmp_path}/weather"]
    cli.run(
        spark,
        ["live", name, *path_args, f"--output={tmp_path}/table", "--available-now"],
    )
    assert spark.read.parquet(f"{tmp_path}/table").count() == (
        4 if name == "sliding-sales" else 1
    )


@pytest.mark.parametrize("name", ["promo-report", "weather-join"])
def test_live_mode_accepts_csv_year_and_threshold_options(
    spark, tmp_path, inputs, name
):
    options = [
        "--csv",
        "--year=2021",
        "--above-c=5",
        "--threshold-c=10",
        "--available-now",
    ]
    path_args = [
        f"--input={tmp_path}/receipts",
        inputs[1],
        f"--output={tmp_path}/table",
    ]
    cli.run(spark, ["live", name, *path_args, *options])
    result_df = spark.read.parquet(f"{tmp_path}/table")
    assert collect_sorted_rows(result_df, "id", "avg_tmpr_c", "promo_cold_drinks") == [
        ("007", 12.0, True)
    ]


def test_load_merge_and_refresh_are_separate_commands(spark, tmp_path, inputs):
    warehouse = ReportWarehouse(spark, f"{tmp_path}/books")
    late_receipts_path = tmp_path / "late.csv"
    late_receipts_path.write_text(
        "arrival_no,receipt_id,lat,lng,date_time\n1,x,10,20,2021-07-01"
    )
    cli.run(
        spark, ["load", "--books", warehouse.folder, "--csv", *inputs, "--year=2021"]
    )
    cli.run(
        spark,
        [
            "merge",
            "--books",
            warehouse.folder,
            "--csv",
            f"--late-receipts={late_receipts_path}",
        ],
    )
    assert collect_sorted_rows(warehouse.report(), "id") == [("007",)]
    cli.run(spark, ["refresh", "--books", warehouse.folder])
    assert collect_sorted_rows(warehouse.report(), "id") == [(None,), ("007",)]


def test_upsert_updates_table_persisted_by_query(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, {"receipts": [make_receipt()], "late_receipts": []}
    )
    persisted_dir = f"{tmp_path}/kept"
    output_arg = f"--output={tmp_path}/result"
    cli.run(
        spark,
        [
            "query",
            "receipts_upsert",
            "--tables",
            tables_dir,
            output_arg,
            "--keep",
            persisted_dir,
        ],
    )
    write_stream_input(
        tmp_path / "late", "late_receipts", [make_receipt(arrival_no=1, total_cost=5.0)]
    )
    cli.run(
        spark,
        ["upsert", "receipts", "--kept", persisted_dir, f"--delivery={tmp_path}/late"],
    )
    current_df = read_current_receipts(spark, f"{persisted_dir}/receipts")
    assert collect_sorted_rows(current_df, "total_cost", "origin") == [(5.0, "updated")]


def test_query_mode(spark, odd_dir, tmp_path):
    output_dir = f"{tmp_path}/result"
    cli.run(
        spark,
        ["query", "revenue_rollup", f"--tables={odd_dir}", f"--output={output_dir}"],
    )
    assert spark.read.parquet(output_dir).filter("level = 'total'").count() == 1


def test_job_failure_exits_with_nonzero_status(tmp_path):
    environment = {
        **os.environ,
        "PYTHONPATH": str(Path(cli.__file__).parents[1]),
        "PYSPARK_SUBMIT_ARGS": "--master local[1] --conf spark.ui.enabled=false pyspark-shell",
    }
    command = [sys.executable, "-m", "tillcast"]
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 1
    assert "PATH_NOT_FOUND" in result.stderr
