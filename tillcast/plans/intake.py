"""Ingestion queries: CSV parsing, validation and upserts."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs import upserts
from tillcast.jobs.intake import ingest_receipt_lines, write_rows_with_coordinates
from tillcast.operators.quality import column_profile, location_report
from tillcast.schemas import RECEIPTS, WEATHER
from tillcast.sources.csv_lines import scan_lines
from tillcast.sources.scratch import create_scratch_dir
from tillcast.sources.tables import read_table, read_tables


def receipts_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV lines into the receipts schema, using each source file's header."""
    return scan_lines(read_table(spark, data_dir, "receipt_csv_lines"), RECEIPTS)


def weather_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV lines into the weather schema, using each source file's header."""
    return scan_lines(read_table(spark, data_dir, "weather_csv_lines"), WEATHER)


def receipts_csv_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split receipt lines into ``output/receipts`` and ``output/quarantine``; return the latter."""
    output = output or create_scratch_dir(spark, "intake")
    lines = read_table(spark, data_dir, "receipt_csv_lines")
    ingest_receipt_lines(lines, f"{output}/receipts", f"{output}/quarantine")
    return spark.read.parquet(f"{output}/quarantine")


def location_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each input's rows with coordinates, and report dropped or suspect rows by country."""
    table_names = ("restaurants", "receipts", "weather")
    sources = {name: read_table(spark, data_dir, name) for name in table_names}
    write_rows_with_coordinates(sources, output or create_scratch_dir(spark, "located"))
    return location_report(sources)


def input_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality and skew for every column of receipts and weather."""
    table_names = ("receipts", "weather")
    return column_profile(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def receipts_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load deduplicated receipts, upsert the late-arriving ones, and return the current rows."""
    output = output or create_scratch_dir(spark, "receipts")
    table_path = f"{output}/receipts"
    quarantine_path = f"{output}/quarantine"
    receipts, late_receipts = read_tables(spark, data_dir, "receipts", "late_receipts")
    upserts.load_receipts(receipts, table_path, quarantine_path)
    upserts.merge_late_receipts(late_receipts, table_path, quarantine_path)
    current = upserts.read_current_receipts(spark, table_path)
    return current.select(
        "receipt_id", "id", "date_time", "total_cost", "discount", "origin"
    )


def weather_revision_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load daily site temperatures, upsert the provider's revisions, and return the result."""
    output = output or create_scratch_dir(spark, "temperatures")
    upserts.load_site_temperatures(read_table(spark, data_dir, "weather"), output)
    upserts.merge_weather_revisions(
        read_table(spark, data_dir, "weather_revisions"), output
    )
    return upserts.read_site_temperatures(spark, output)
