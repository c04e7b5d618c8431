"""Tests that output CSV files stay small, since their readers cannot split them."""

from tests.comparing import list_data_files
from tillcast.sources.csv_files import read_written_csv, write_csv


def test_large_partition_writes_multiple_files_with_headers(spark, tmp_path):
    df = spark.range(450_000, numPartitions=1)
    write_csv(df, str(tmp_path))
    lines_per_file = [
        file.read_text().splitlines() for file in list_data_files(tmp_path)
    ]
    assert sorted(len(lines) - 1 for lines in lines_per_file) == [
        50_000,
        200_000,
        200_000,
    ]
    assert {lines[0] for lines in lines_per_file} == {"id"}
    assert (
        read_written_csv(spark, str(tmp_path), df.schema).distinct().count() == 450_000
    )
