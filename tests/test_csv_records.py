"""Tests that large CSV files are split across tasks and yield the same rows as an unsplit read."""

import gzip
import json
import random
import subprocess
import sys
from collections import Counter
from pathlib import Path

from tillcast.jobs.report import run_batch_report
from tillcast.schemas import REPORT
from tillcast.session import settings
from tillcast.sources import csv_files, csv_records
from tillcast.sources.csv_files import read_csv_by_header, read_written_csv, text_schema

REPORT_JOB = """
import sys
from pyspark.sql import SparkSession
from tillcast.jobs.report import run_batch_report

work = sys.argv[1]
options = {
    "spark.ui.enabled": False,
    "spark.checkpoint.dir": work,
    "spark.eventLog.enabled": True,
    "spark.eventLog.dir": work,
    "spark.eventLog.compress": False,
    "spark.eventLog.rolling.enabled": False,
}
spark = SparkSession.builder.master("local[2]").config(map=options).getOrCreate()
for kind in ("plain", "multiline"):
    paths = f"{work}/{kind}.csv", f"{work}/weather.csv", f"{work}/{kind}"
    run_batch_report(spark, *paths, multiline=kind == "multiline")
spark.stop()
"""


def test_report_job_splits_large_files_across_tasks(spark, tmp_path):
    franchise_names = {"plain": "x" * 2000, "multiline": "x" * 1000 + "\n" + "y" * 1000}
    (tmp_path / "weather.csv").write_text(
        "lng,lat,avg_tmpr_c,wthr_date\n2,1,20.5,2022-06-01\n"
    )
    for kind, name in franchise_names.items():
        with (tmp_path / f"{kind}.csv").open("w") as file:
            file.write("id,franchise_name,lat,lng,date_time,total_cost\n")
            file.writelines(
                f'{n % 7},"{name}",1,2,2022-06-01 12:00,5\n' for n in range(70_000)
            )
    repo_root = Path(__file__).parents[1]
    subprocess.run(
        [sys.executable, "-c", REPORT_JOB, tmp_path],
        cwd=repo_root,
        check=True,
        timeout=300,
    )

    for kind, name in franchise_names.items():
        report_df = read_written_csv(spark, str(tmp_path / kind), REPORT)
        rows = report_df.select("id", "franchise_name", "tiny_orders").collect()
        assert sorted(rows) == [(str(n), name, 10_000) for n in range(7)]
    (event_log,) = tmp_path.glob("local-*")
    events = map(json.loads, event_log.read_bytes().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    assert (
        0
        < max(metrics["Input Metrics"]["Bytes Read"] for metrics in task_metrics)
        < 40 * 2**20
    )


def test_detects_header_beyond_first_block(spark, tmp_path):
    (tmp_path / "padded.csv").write_text(
        (" " * 1023 + "\n") * 40_000 + "_c1,_c0\nb,a\n"
    )
    (tmp_path / "blank.csv").write_text("\n \n")
    assert read_csv_by_header(spark, str(tmp_path), text_schema(2)).collect() == [
        ("a", "b")
    ]


def test_split_read_matches_unsplit_read(spark, tmp_path, monkeypatch):
    # Synthetic fields that resemble record boundaries or have malformed quoting.
    fields = [
        "",
        "plain",
        "Żółć",
        '""',
        '""""',
        '"a,b"',
        '"\n"',
        '",\n,"',
        '"a\r\nb\rc"',
    ]
    fields += ['"\n\n""\n"', '"\n_c0,_c1,_c2\n"', '12" pizza', '"a,b"c', ' "a']
    rng = random.Random(0)

    def generate_csv(header: str, line_ending: str, count: int) -> bytes:
        records = [
            ",".join(rng.choices(fields, k=rng.randrange(5))) for _ in range(count)
        ]
        multiline_field = '"' + "1,2,3\n" * count * 3 + '"'
        return line_ending.join(
            [header, *records, multiline_field, *records, "a\uffffb,last"]
        ).encode()

    input_dir = tmp_path / "50% of tills"
    input_dir.mkdir()
    (input_dir / "unix.csv").write_bytes(generate_csv("\n_c0,_c1,_c2", "\n", 300))
    (input_dir / "windows.csv").write_bytes(
        generate_csv('\ufeff_c2,"_c0",_c1', "\r\n", 300) + b"\r\n"
    )
    (input_dir / "mac.csv").write_bytes(generate_csv("_c0,_c1,_c2", "\r", 300))
    (input_dir / "packed.csv.gz").write_bytes(
        gzip.compress(generate_csv("_c0,_c1,_c2", "\n", 900))
    )
    (input_dir / "small.csv").write_bytes(generate_csv("_c1,_c0", "\n", 5))

    def read_row_counts() -> Counter:
        df = read_csv_by_header(spark, str(input_dir), text_schema(3), multiline=True)
        return Counter(df.collect())

    unsplit_counts = read_row_counts()
    monkeypatch.setattr(csv_records, "WHOLE_FILE_BYTES", 1000)
    splittable_files = csv_records.find_splittable_files(spark, str(input_dir))
    assert sorted(path.rpartition("/")[2] for path in splittable_files) == [
        "unix.csv",
        "windows.csv",
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 397}):
        assert read_row_counts() == unsplit_counts


def test_detects_headers_when_open_cost_is_below_split_size(
    spark, tmp_path, monkeypatch
):
    for n in range(40):
        (tmp_path / f"{n}.csv").write_text(f"_c0\n{n}\n")
    monkeypatch.setitem(
        csv_files._ONE_TASK_PER_FILE_CONF, "spark.sql.files.openCostInBytes", "64k"
    )
    rows = read_csv_by_header(spark, str(tmp_path), text_schema(1)).collect()
    assert sorted(int(number) for (number,) in rows) == list(range(40))
