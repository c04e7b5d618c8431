"""Streaming receipt deduplication, regardless of how often or how late a till resends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.functions.dates import week_start
from tillcast.operators.sieve import split_by_bloom_filter
from tillcast.schemas import RECEIPTS
from tillcast.sources.scratch import held
from tillcast.sources.watched import StreamSource
from tillcast.streams.history import HistoryTable
from tillcast.streams.running import RunConfig


def start_receipt_dedup(
    receipts: StreamSource, output: str, run: RunConfig
) -> StreamingQuery:
    """Append receipts to a Parquet directory, dropping exact duplicates of earlier receipts.

    Rows without a receipt id cannot be identified and are always kept. The output doubles as the
    deduplication state: a duplicate has the same timestamp as its original, so only that day is
    scanned. Id hashes identify candidate duplicates, and only those are shuffled and compared in
    full. Duplicates within a micro-batch are combined map-side, so a till that keeps resending
    one receipt does not cause skew.
    """
    history = _history_table(output)

    def append_new_receipts(batch_id: int, batch_df: DataFrame) -> None:
        with held(batch_df) as batch_df:
            with_id_df = batch_df.filter("receipt_id IS NOT NULL")
            history_df = history.before(with_id_df, batch_id)
            with held(
                _find_duplicate_id_hashes(with_id_df, history_df)
            ) as duplicate_hashes_df:
                candidates_df, new_df = _split_duplicate_candidates(
                    batch_df, duplicate_hashes_df
                )
                seen_df, _ = _split_duplicate_candidates(
                    history_df, duplicate_hashes_df
                )
                with held(
                    _repartition_by_week(_unseen(candidates_df, seen_df))
                ) as deduplicated_df:
                    history.append(new_df.unionByName(deduplicated_df), batch_id)

    return run.for_each_batch(append_new_receipts, [receipts], [output])


def read_deduplicated_receipts(spark: SparkSession, output: str) -> DataFrame:
    """Read the deduplicated receipts written so far."""
    return _history_table(output).read(spark, RECEIPTS)


def _history_table(output: str) -> HistoryTable:
    return HistoryTable(output, dated_by="date_time", keyed_by=("receipt_id",))


def _with_id_hash(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "_id_hash", F.when(F.isnotnull("receipt_id"), F.xxhash64("receipt_id"))
    )


def _find_duplicate_id_hashes(rows: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the receipt id hashes in ``rows`` that repeat or already exist in ``history_df``."""
    incoming_df, stored_df = (
        _with_id_hash(df).select("_id_hash") for df in (rows, history_df)
    )
    repeated_df = (
        incoming_df.groupBy("_id_hash").count().filter("count > 1").drop("count")
    )
    return repeated_df.union(stored_df.join(incoming_df.distinct(), "_id_hash", "semi"))


def _split_duplicate_candidates(
    rows: DataFrame, duplicate_hashes_df: DataFrame
) -> list[DataFrame]:
    """Split ``rows`` into candidate duplicates and all other rows, using a Bloom filter."""
    return [
        df.drop("_id_hash")
        for df in split_by_bloom_filter(
            _with_id_hash(rows), duplicate_hashes_df, ["_id_hash"]
        )
    ]


def _repartition_by_week(rows: DataFrame) -> DataFrame:
    """Rebalance by week to avoid writing many small files to each week partition."""
    with_week_df = rows.withColumn("_week", week_start("date_time"))
    return with_week_df.hint("rebalance", "_week").drop("_week")


def _unseen(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """Compute ``rows.subtract(seen)`` in one aggregation instead of a join plus an aggregation."""
    combined_df = rows.withColumn("seen", F.lit(False)).unionByName(
        seen.withColumn("seen", F.lit(True))
    )
    aggregated_df = combined_df.groupBy(*rows.columns).agg(
        F.bool_or("seen").alias("seen")
    )
    return aggregated_df.filter("NOT seen").drop("seen")
