"""Streaming jobs that add the cold drinks promotion flag to report rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.functions.temperatures import PROMO_THRESHOLD_C
from tillcast.operators.promotion import with_promo
from tillcast.operators.quality import ACCEPTED, check_report_rows
from tillcast.schemas import NUMBERED_PROMO_FEED, PROMO_FEED, REJECTED_FEED
from tillcast.sources.csv_files import WRITE_OPTIONS, read_written_csv
from tillcast.sources.partitioned import read_folders
from tillcast.sources.watched import StreamSource
from tillcast.streams.running import RunConfig


def start_promo_stream(
    feed: DataFrame,
    output: str,
    run: RunConfig,
    *,
    threshold_c: float = PROMO_THRESHOLD_C,
    run_no: int | None = None,
) -> StreamingQuery:
    """Add the promotion flag to each row and append it to ``output`` as headerless CSV.

    If given, ``run_no`` is added as the last column so that rows can be traced to a job run.
    """
    flagged_df = with_promo(feed, threshold_c)
    if run_no is not None:
        flagged_df = flagged_df.withColumn("run_no", F.lit(run_no))
    return run.append_files(flagged_df, output, "csv", **WRITE_OPTIONS)


def read_promo_output(
    spark: SparkSession, output: str, *, numbered: bool = False
) -> DataFrame:
    """Read the promotion stream's committed rows. Set ``numbered`` if it ran with ``run_no``."""
    schema = NUMBERED_PROMO_FEED if numbered else PROMO_FEED
    return read_written_csv(spark, output, schema, header=False)


def start_feed_quarantine(
    feed: StreamSource,
    output: str,
    quarantine_path: str,
    run: RunConfig,
    *,
    threshold_c: float = PROMO_THRESHOLD_C,
) -> StreamingQuery:
    """Route valid rows to ``output`` and rejected rows to ``quarantine_path``.

    Valid rows get the promotion flag and rejected rows get a status. Each micro-batch has its own
    subdirectory in both sinks, which a retry overwrites, so every row lands in exactly one sink,
    exactly once.
    """

    def route_batch(batch_id: int, batch_df: DataFrame) -> None:
        checked_df = check_report_rows(batch_df).persist()
        is_valid = F.col("status") == ACCEPTED
        try:
            for df, path in (
                (
                    with_promo(checked_df.filter(is_valid).drop("status"), threshold_c),
                    output,
                ),
                (checked_df.filter(~is_valid), quarantine_path),
            ):
                df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        finally:
            checked_df.unpersist()

    return run.for_each_batch(route_batch, [feed], [output, quarantine_path])


def read_checked_feed(
    spark: SparkSession, output: str, quarantine_path: str
) -> DataFrame:
    """Union both outputs of :func:`start_feed_quarantine`. Rejected rows have a null flag."""
    valid_df = read_folders(spark, output, "batch_id=*", PROMO_FEED)
    rejected_df = read_folders(spark, quarantine_path, "batch_id=*", REJECTED_FEED)
    accepted_df = valid_df.withColumn("status", F.lit(ACCEPTED))
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True).drop(
        "batch_id"
    )
