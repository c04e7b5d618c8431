"""Tests for reading and writing CSV directories. The malformed lines are synthetic."""

import gzip
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.rows import DAY, make_file_lines, create_df
from tillcast.operators.preparation import empty_text_as_null
from tillcast.schemas import RECEIPTS, WEATHER
from tillcast.session import settings
from tillcast.sources import csv_files
from tillcast.sources.csv_files import read_csv_by_header, read_written_csv, write_csv
from tillcast.sources.csv_lines import scan_lines
from tillcast.sources.tables import read_table

FILES = {
    "usual.csv": [
        "lng,lat,avg_tmpr_c,wthr_date,city,country",
        "20,10,1.5,2022-07-01,A,XA",
    ],
    "swapped [2] 50%.csv": [" LAT ,Lng,note,City", '11,21,x," B, ""b"" "', "", "   "],
    "damaged.csv": [
        "lat,lng,wthr_date",
        "12",
        "13,n/a,2022-02-30",
        "14,24,2022-07-01,surplus",
    ],
    "marked.csv": ["﻿lat,lng,lat", "15,25,99"],
    "run together.csv": ["lat,lng", "16,26" + ",x" * 600_000],
    "with a tab.csv": ["city,lat", "\t"],
    "header only.csv": ["country,city"],
}
RECORDS = [
    (None, None, None, "\t"),
    (10.0, 20.0, DAY, "A"),
    (11.0, 21.0, None, ' B, "b" '),
    (12.0, None, None, None),
    (13.0, None, None, None),
    (14.0, 24.0, DAY, None),
    (15.0, 25.0, None, None),
    (16.0, 26.0, None, None),
]


def test_parses_each_file_using_its_own_header(spark, tmp_path):
    for name, lines in {**FILES, "empty.csv": []}.items():
        (tmp_path / name).write_text("\r\n".join(lines), "utf-8")
    weather_df = read_csv_by_header(spark, str(tmp_path), WEATHER)
    assert weather_df.schema == WEATHER
    assert collect_sorted_rows(weather_df, "lat", "lng", "wthr_date", "city") == RECORDS


def test_raw_lines_parse_to_same_records_as_files(spark):
    lines = [
        line for name, texts in FILES.items() for line in make_file_lines(name, *texts)
    ]
    weather_df = scan_lines(create_df(spark, "weather_csv_lines", lines), WEATHER)
    assert collect_sorted_rows(weather_df, "lat", "lng", "wthr_date", "city") == RECORDS


def test_reads_all_files_when_partition_count_is_capped(tmp_path):
    for n in range(40):
        (tmp_path / f"{n}.csv").write_text(
            f"lat,lng\n{n},0\n" if n % 3 else f"lng,lat\n0,{n}\n"
        )
    script = f"""
from pyspark.sql import SparkSession
from tillcast.schemas import WEATHER
from tillcast.sources.csv_files import read_csv_by_header

options = {{"spark.sql.files.maxPartitionNum": 8, "spark.ui.enabled": False}}
spark = SparkSession.builder.master("local[4]").config(map=options).getOrCreate()
rows = read_csv_by_header(spark, {str(tmp_path)!r}, WEATHER).collect()
assert sorted(row.lat for row in rows) == list(range(40))
"""
    repo_root = Path(__file__).parents[1]
    subprocess.run(
        [sys.executable, "-c", script], cwd=repo_root, check=True, timeout=300
    )


def test_raises_when_file_header_is_not_detected(spark, tmp_path, monkeypatch):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("lat,lng\n1,2\n")
    monkeypatch.setitem(
        csv_files._ONE_TASK_PER_FILE_CONF, "spark.sql.files.maxPartitionNum", 1
    )
    with pytest.raises(ValueError, match="no header could be read from .*csv"):
        read_csv_by_header(spark, str(tmp_path), WEATHER)


def test_skips_leading_blank_lines_and_repeated_headers(spark, tmp_path):
    (tmp_path / "joined.csv").write_text("\n \nlat,lng\n1,2\nlat,lng\n3,4\n")
    (tmp_path / "blank.csv").write_text("\n\n")
    weather_df = read_csv_by_header(spark, str(tmp_path), WEATHER)
    assert collect_sorted_rows(weather_df, "lat", "lng") == [(1.0, 2.0), (3.0, 4.0)]


def test_splits_large_file_across_partitions(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "lat,lng\n" + "".join(f"{n},1\n" for n in range(5000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        weather_df = read_csv_by_header(spark, str(tmp_path), WEATHER)
        assert collect_sorted_rows(weather_df, "lat", "lng") == [
            (float(n), 1.0) for n in range(5000)
        ]
        assert weather_df.selectExpr("spark_partition_id()").distinct().count() > 5


def test_reads_compressed_files(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"lat,lng\n1,2\n"))
    (tmp_path / "b.csv").write_text("lng,lat\n4,3\n")
    weather_df = read_csv_by_header(spark, str(tmp_path), WEATHER)
    assert collect_sorted_rows(weather_df, "lat", "lng") == [(1.0, 2.0), (3.0, 4.0)]


def test_empty_directory_returns_no_rows_and_missing_directory_raises(spark, tmp_path):
    assert read_csv_by_header(spark, str(tmp_path), WEATHER).collect() == []
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv_by_header(spark, str(tmp_path / "missing"), WEATHER)


def test_edge_case_values_round_trip(spark, odd_dir, tmp_path):
    receipts_df = read_table(spark, odd_dir, "receipts")
    output_dir = str(tmp_path)
    write_csv(receipts_df, output_dir)
    expected_df = empty_text_as_null(receipts_df)
    assert_same_rows(read_written_csv(spark, output_dir, RECEIPTS), expected_df)
    assert_same_rows(
        read_csv_by_header(spark, output_dir, RECEIPTS, multiline=True), expected_df
    )
