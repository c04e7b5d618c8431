"""Write the order size report as CSV or as an incrementally refreshed, date-partitioned table."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.dates import on_days
from tillcast.operators.corrections import apply_weather_revisions
from tillcast.operators.report import DEFAULT_RULES, MatchRules, order_size_report
from tillcast.schemas import RECEIPTS, REPORT, WEATHER
from tillcast.session import SMALL_SCAN_CONF, settings
from tillcast.sources.csv_files import read_csv_by_header, write_csv
from tillcast.sources.files import is_within
from tillcast.sources.partitioned import PartitionedTable


def run_batch_report(
    spark: SparkSession,
    receipts_dir: str,
    weather_dir: str,
    output: str,
    rules: MatchRules = DEFAULT_RULES,
    *,
    multiline: bool = False,
) -> None:
    """Read receipts and weather from CSV directories and write the report as CSV."""
    for source in (receipts_dir, weather_dir):
        if is_within(spark, source, output):
            raise ValueError(f"replacing {output} would destroy the input {source}")
    with settings(spark, SMALL_SCAN_CONF):
        receipts = read_csv_by_header(
            spark, receipts_dir, RECEIPTS, multiline=multiline
        )
        weather = read_csv_by_header(spark, weather_dir, WEATHER, multiline=multiline)
        write_csv(order_size_report(receipts, weather, rules), output)


def write_report_table(
    receipts: DataFrame,
    weather: DataFrame,
    path: str,
    rules: MatchRules = DEFAULT_RULES,
) -> None:
    """Write the full report as Parquet, partitioned by date."""
    _table(receipts.sparkSession, path).create(
        order_size_report(receipts, weather, rules)
    )


def refresh_report(
    receipts: DataFrame,
    late_receipts: DataFrame,
    weather: DataFrame,
    path: str,
    rules: MatchRules = DEFAULT_RULES,
) -> None:
    """Overwrite only the date partitions affected by late-arriving receipts.

    ``receipts`` must contain every receipt already in the stored report. Partitions are recomputed
    rather than appended to, so the refresh is idempotent and safe to retry after an interruption.
    """
    all_receipts = receipts.select(*RECEIPTS.names).union(
        late_receipts.select(*RECEIPTS.names)
    )
    recompute_daily_partitions(
        all_receipts, weather, rules.days(late_receipts), path, rules
    )


def refresh_report_weather(
    receipts: DataFrame,
    weather: DataFrame,
    revisions: DataFrame,
    path: str,
    rules: MatchRules = DEFAULT_RULES,
) -> None:
    """Overwrite only the date partitions affected by revisions to ``weather``.

    Rows for a replaced or withdrawn temperature are removed, even if that empties the partition.
    """
    days = rules.reading_days(revisions)
    recompute_daily_partitions(
        receipts, apply_weather_revisions(weather, revisions), days, path, rules
    )


def recompute_daily_partitions(
    receipts: DataFrame,
    weather: DataFrame,
    days: Collection[date],
    path: str,
    rules: MatchRules,
) -> None:
    """Recompute the partitions for ``days`` to match a full run, reading only those days."""
    report = order_size_report(
        receipts.filter(on_days("date_time", days)),
        weather.filter(on_days("wthr_date", days)),
        rules,
    )
    _table(receipts.sparkSession, path).recompute(days, report)


def read_stored_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by :func:`write_report_table`, including any later refreshes."""
    return _table(spark, path).read(REPORT).select(*REPORT.names)


def _table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, "date")
