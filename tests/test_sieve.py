"""Test that merging a small set of corrections avoids shuffling unaffected rows."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, list_data_files
from tests.rows import NAN, create_df, make_weather_reading
from tillcast.operators import sieve
from tillcast.operators.corrections import SITE_DAY_KEY, with_keys, without_keys
from tillcast.session import settings
from tillcast.sources.partitioned import FEW_FILES, PartitionedTable


@pytest.mark.parametrize("words", [1, sieve.SIEVE_WORDS])
def test_keys_match_exactly_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    stored_lats = [*range(300), NAN, None, 3]
    corrected_lats = [*range(3, 300, 3), NAN, None, -0.0, 3]
    stored_df, corrections_df = (
        create_df(spark, "weather", [make_weather_reading(lat=lat) for lat in lats])
        for lats in (stored_lats, corrected_lats)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for filter_by_keys, how in ((with_keys, "semi"), (without_keys, "anti")):
            expected = stored_df.join(corrections_df, list(SITE_DAY_KEY), how)
            assert_same_rows(
                filter_by_keys(stored_df, corrections_df, SITE_DAY_KEY).select(
                    expected.columns
                ),
                expected,
            )


def test_bloom_filter_has_low_false_positive_rate(spark):
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        spark.range(100_000), spark.range(1000), ["id"]
    )
    assert 1000 <= candidates_df.count() == 100_000 - unmatched_df.count() < 1050


def test_write_shuffles_only_partitions_spanning_many_tasks(spark, tmp_path):
    num_tasks = FEW_FILES + 1
    bucket = F.expr("if(id % 10 = 0, NULL, if(id < 30 AND id % 10 > 1, 1, 2))")
    df = spark.range(10 * num_tasks, numPartitions=num_tasks).withColumn(
        "bucket", bucket
    )
    table = PartitionedTable(spark, str(tmp_path), "bucket", writes_in_place=True)
    table.create(df)
    assert_same_rows(table.read(df.schema), df)
    assert [
        len(list_data_files(tmp_path, f"bucket={name}")) for name in (1, 2, "__*")
    ] == [3, 1, 1]
