"""Compact the promotion stream's small CSV files into a Parquet table partitioned by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import month_start
from tillcast.schemas import MONTHLY_PROMO_FEED, PROMO_FEED
from tillcast.sources.partitioned import PartitionedTable
from tillcast.sources.watched import watch_written_csv
from tillcast.streams.running import RunConfig, start_incremental_merge


def compact_promo_output(spark: SparkSession, stream_output: str, path: str) -> None:
    """Deduplicate and compact the stream's committed rows. Safe to run while the stream is active.

    A checkpoint tracks the processed files. Each run reads only newly committed files and merges
    them into the affected monthly partitions.
    """
    start_incremental_merge(
        watch_written_csv(spark, stream_output, PROMO_FEED),
        path,
        "month_start",
        summarise=lambda df: df.withColumn("month_start", month_start("date")),
        combine=lambda df: df.distinct(),
        run=RunConfig(f"{path}/_progress", available_now=True),
    ).awaitTermination()


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """Read the compacted table, including its ``month_start`` partition column."""
    return PartitionedTable(spark, path, "month_start").read(MONTHLY_PROMO_FEED)


def monthly_promo_summary(compacted: DataFrame) -> DataFrame:
    """Count total and promotion-flagged rows per month and country."""
    return compacted.groupBy("month_start", "country").agg(
        F.count("*").alias("stored_rows"),
        F.count_if("promo_cold_drinks").alias("promo_rows"),
    )
