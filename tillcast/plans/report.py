"""The order size report, its variants and its audits."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs.report import (
    read_stored_report,
    refresh_report,
    refresh_report_weather,
    write_report_table,
)
from tillcast.operators import audits, report
from tillcast.schemas import RECEIPTS, REPORT, WEATHER
from tillcast.sources.csv_files import read_written_csv, write_csv
from tillcast.sources.csv_lines import scan_lines
from tillcast.sources.scratch import create_scratch_dir
from tillcast.sources.tables import read_table, read_tables


def order_size_report_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by size per restaurant, day and temperature above 0, with the modal size."""
    return report.order_size_report(
        *read_tables(spark, data_dir, "receipts", "weather")
    )


def order_size_report_raw_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the report as CSV from raw input lines, including malformed ones, and read it back."""
    output = output or create_scratch_dir(spark, "report")
    receipts = scan_lines(read_table(spark, data_dir, "receipt_csv_lines"), RECEIPTS)
    weather = scan_lines(read_table(spark, data_dir, "weather_csv_lines"), WEATHER)
    write_csv(report.order_size_report(receipts, weather), output)
    return read_written_csv(spark, output, REPORT)


def order_size_report_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report from deduplicated receipts and one temperature per cell and day."""
    return report.deduplicated_report(
        *read_tables(spark, data_dir, "receipts", "weather")
    )


def order_size_report_by_geohash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report from mean temperatures per geohash, keeping days without weather data."""
    return report.report_by_geohash(
        *read_tables(spark, data_dir, "receipts", "weather")
    )


def enriched_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's detail rows.

    Each receipt is joined to every matching warm reading and given an item count and order size.
    """
    joined = report.join_weather(*read_tables(spark, data_dir, "receipts", "weather"))
    return report.with_receipt_metrics(report.keep_warm(joined)).select(
        *("receipt_id", "id", "country", "city", "lat", "lng", "date"),
        *("avg_tmpr_c", "weather_country", "weather_city"),
        *("total_cost", "discount", "items_count", "real_total_cost", "order_size"),
    )


def report_incremental_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the report, then apply late-arriving receipts by overwriting only the affected days."""
    output = output or create_scratch_dir(spark, "report")
    receipts, weather = read_tables(spark, data_dir, "receipts", "weather")
    write_report_table(receipts, weather, output)
    refresh_report(
        receipts, read_table(spark, data_dir, "late_receipts"), weather, output
    )
    return read_stored_report(spark, output)


def report_weather_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the report, then apply weather revisions by overwriting only the affected days."""
    output = output or create_scratch_dir(spark, "report")
    receipts, weather = read_tables(spark, data_dir, "receipts", "weather")
    write_report_table(receipts, weather, output)
    revisions = read_table(spark, data_dir, "weather_revisions")
    refresh_report_weather(receipts, weather, revisions, output)
    return read_stored_report(spark, output)


def report_drop_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each restaurant's receipts included in the report and those dropped at each step."""
    return audits.report_drop_funnel(
        *read_tables(spark, data_dir, "receipts", "weather")
    )


def weather_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cell-days where multiple readings fan out the join and overcount receipts."""
    return audits.weather_fanout_audit(
        *read_tables(spark, data_dir, "receipts", "weather")
    )


def grid_precision_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched receipts and joined rows with coordinates rounded to 0 to 4 decimals."""
    return audits.grid_precision_match_rates(
        *read_tables(spark, data_dir, "receipts", "weather")
    )
