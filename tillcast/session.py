"""Helpers for temporarily overriding the caller's SparkSession configuration."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK = 1_000_000
# Rows are about ten times larger in a sort or hash table than in Parquet.
SMALL_SCAN_CONF = {"spark.sql.files.maxPartitionBytes": "32m"}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str | int]) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def task_count(spark: SparkSession) -> int:
    """Return the parallelism for a stage that is expensive relative to its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def scale_shuffle_partitions(
    spark: SparkSession, rows: int
) -> AbstractContextManager[None]:
    """Return a :func:`settings` context that scales shuffle partitions with the row count.

    Use it when grouping or sorting narrow rows. Spark sizes tasks by compressed bytes, which
    greatly underestimates the memory such rows need.
    """
    num_partitions = max(task_count(spark), rows // ROWS_PER_TASK)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    }
    return settings(spark, SMALL_SCAN_CONF | shuffle_conf)
