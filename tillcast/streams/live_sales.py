"""Receipt stream aggregates, incrementally maintained in tables partitioned by week."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.functions import all_not_null
from tillcast.functions.dates import on_days, week_start
from tillcast.functions.orders import summed_size_counts
from tillcast.operators.preparation import filter_sales
from tillcast.operators.report import (
    DEFAULT_RULES,
    REPORT_KEY,
    MatchRules,
    order_size_report,
    with_most_popular,
)
from tillcast.schemas import REPORT
from tillcast.sources.partitioned import PartitionedTable
from tillcast.sources.watched import StreamSource
from tillcast.streams.running import RunConfig, start_incremental_merge

SESSION_GAP_MINUTES = 180

_WINDOWS_SCHEMA = (
    "country string, window_start timestamp_ntz, sale_count bigint, revenue double"
)
_SESSIONS_SCHEMA = "id string, session_start timestamp_ntz, session_end timestamp_ntz, order_count bigint"


def start_live_report(
    receipts: StreamSource,
    weather: DataFrame,
    path: str,
    run: RunConfig,
    rules: MatchRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Incrementally maintain the order size report against a static weather table."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        readings_df = weather.filter(on_days("wthr_date", rules.days(batch_df)))
        return order_size_report(batch_df, readings_df, rules).withColumn(
            "week", week_start("date")
        )

    def merge_reports(reports_df: DataFrame) -> DataFrame:
        return with_most_popular(
            reports_df.groupBy(*REPORT_KEY, "week").agg(*summed_size_counts())
        )

    return start_incremental_merge(
        receipts, path, "week", aggregate_batch, merge_reports, run
    )


def read_live_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the report for the receipts processed so far."""
    return _weekly_table(spark, path).read(REPORT).drop("week")


def start_sliding_sales(
    receipts: StreamSource,
    path: str,
    run: RunConfig,
    *,
    window_minutes: int = 60,
    slide_minutes: int = 15,
) -> StreamingQuery:
    """Incrementally maintain sales totals per country and sliding window.

    Sales are pre-aggregated per slide, so only those sums are copied into the overlapping windows.
    """
    if window_minutes % slide_minutes:
        raise ValueError("the window must be a whole number of slides")
    window_duration = f"{window_minutes} minutes"
    slide_duration = f"{slide_minutes} minutes"

    def merge_window_totals(windows_df: DataFrame) -> DataFrame:
        return windows_df.groupBy("country", "window_start", "week").agg(
            F.sum("sale_count").alias("sale_count"), F.sum("revenue").alias("revenue")
        )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return (
            filter_sales(batch_df)
            .groupBy("country", F.window("date_time", slide_duration))
            .agg(F.count("*").alias("sale_count"), F.sum("revenue").alias("revenue"))
            .selectExpr(
                "country", "window.start AS slide_start", "sale_count", "revenue"
            )
            .select(
                "country",
                F.window("slide_start", window_duration, slide_duration),
                "sale_count",
                "revenue",
            )
            .selectExpr(
                "country", "window.start AS window_start", "sale_count", "revenue"
            )
            .withColumn("week", week_start("window_start"))
        )

    return start_incremental_merge(
        receipts, path, "week", aggregate_batch, merge_window_totals, run
    )


def read_sliding_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read all windows with at least one sale, including windows that are still open."""
    return _weekly_table(spark, path).read(_WINDOWS_SCHEMA).drop("week")


def start_trading_sessions(
    receipts: StreamSource,
    path: str,
    run: RunConfig,
    *,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> StreamingQuery:
    """Maintain each restaurant's trading sessions. Late receipts can extend or merge sessions.

    Stored sessions are split at week boundaries, so a merge stays within the affected partitions
    even for a restaurant that never closes. :func:`read_trading_sessions` recombines them.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        # Receipts in the same gap-sized tumbling window always belong to the same session.
        return (
            batch_df.filter(all_not_null("id", "date_time"))
            .withColumn("week", week_start("date_time"))
            .groupBy("id", "week", F.window("date_time", f"{gap_minutes} minutes"))
            .agg(
                F.min("date_time").alias("session_start"),
                F.max("date_time").alias("session_end"),
                F.count("*").alias("order_count"),
            )
            .drop("window")
        )

    def merge_weekly_sessions(sessions_df: DataFrame) -> DataFrame:
        return _merge_sessions(sessions_df, ["id", "week"], gap_minutes)

    return start_incremental_merge(
        receipts, path, "week", aggregate_batch, merge_weekly_sessions, run
    )


def read_trading_sessions(
    spark: SparkSession, path: str, *, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Read the sessions so far. ``gap_minutes`` must match the value used by the stream."""
    return _merge_sessions(
        _weekly_table(spark, path).read(_SESSIONS_SCHEMA), ["id"], gap_minutes
    )


def _merge_sessions(
    sessions_df: DataFrame, keys: list[str], gap_minutes: int
) -> DataFrame:
    """Merge partial sessions that overlap or are at most ``gap_minutes`` apart."""
    window_spec = Window.partitionBy(*keys).orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("session_start") > max_prior_end + F.expr(
        f"INTERVAL {gap_minutes} MINUTES"
    )
    return (
        sessions_df.withColumn("opens", is_new_session)
        .withColumn("session_no", F.count_if("opens").over(window_spec))
        .groupBy(*keys, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("order_count").alias("order_count"),
        )
        .drop("session_no")
    )


def _weekly_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, "week")
