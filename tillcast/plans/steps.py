"""Individual steps of the batch, promotion and geohash jobs, for inspecting their output."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.orders import items_count, real_total_cost
from tillcast.jobs.areas import read_city_partitions, overwrite_city_partitions
from tillcast.operators import preparation, report
from tillcast.operators.areas import area_weather
from tillcast.operators.promotion import with_promo
from tillcast.schemas import CITY_COLUMNS, REPORT, RESTAURANTS
from tillcast.sources.csv_files import read_written_csv, write_csv
from tillcast.sources.scratch import create_scratch_dir
from tillcast.sources.tables import read_table, read_tables


def receipt_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the sale date to each receipt."""
    return preparation.with_receipt_date(read_table(spark, data_dir, "receipts"))


def weather_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the date join key to each weather reading."""
    return preparation.with_weather_date(read_table(spark, data_dir, "weather"))


def receipts_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter receipts to the report year."""
    return preparation.filter_receipts_by_year(read_table(spark, data_dir, "receipts"))


def weather_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter weather readings to the report year."""
    return preparation.filter_weather_by_year(read_table(spark, data_dir, "weather"))


def valid_receipt_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop receipts with a missing latitude or longitude."""
    return preparation.drop_missing_coordinates(read_table(spark, data_dir, "receipts"))


def valid_weather_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop weather readings with a missing latitude or longitude."""
    return preparation.drop_missing_coordinates(read_table(spark, data_dir, "weather"))


def round_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap receipt coordinates to the grid used for joins."""
    return preparation.snap_to_grid(read_table(spark, data_dir, "receipts"))


def weather_renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix weather columns to avoid name collisions with receipt columns."""
    return report.prefix_weather_columns(read_table(spark, data_dir, "weather"))


def enrich_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join report-year receipts to weather on grid cell and date, with no temperature filter."""
    return report.join_weather(*read_tables(spark, data_dir, "receipts", "weather"))


def warm_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter weather-enriched receipts to days above freezing."""
    return report.keep_warm(enrich_receipts(spark, data_dir))


def receipt_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of items on each receipt."""
    receipts_df = read_table(spark, data_dir, "receipts")
    return receipts_df.select(
        "receipt_id", "total_cost", items_count().alias("items_count")
    )


def receipt_real_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount paid for each receipt after its discount."""
    net_cost = real_total_cost().alias("real_total_cost")
    receipts_df = read_table(spark, data_dir, "receipts")
    return receipts_df.select("receipt_id", "total_cost", "discount", net_cost)


def receipt_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each receipt by order size."""
    order_sizes_df = preparation.with_order_size(
        read_table(spark, data_dir, "receipts")
    )
    return order_sizes_df.select("receipt_id", "items_count", "order_size")


def order_size_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report's five order size counts, without the most popular size."""
    return report.order_size_counts(
        *read_tables(spark, data_dir, "receipts", "weather")
    )


def batch_csv_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the report from the typed tables, write it as CSV with headers and read it back."""
    output = output or create_scratch_dir(spark, "report")
    receipts_df, weather_df = read_tables(spark, data_dir, "receipts", "weather")
    write_csv(
        report.order_size_report(
            preparation.empty_text_as_null(receipts_df), weather_df
        ),
        output,
    )
    return read_written_csv(spark, output, REPORT)


def promo_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the streaming job's promotion flag to the report feed in batch mode."""
    return with_promo(read_table(spark, data_dir, "report_feed"))


def receipts_geohash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the area geohash to each receipt."""
    return preparation.with_geohash(read_table(spark, data_dir, "receipts"))


def weather_geohash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the area geohash to each weather reading."""
    return preparation.with_geohash(read_table(spark, data_dir, "weather"))


def weather_geohash_6(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a 6-character geohash (roughly neighbourhood precision) to each weather reading."""
    return preparation.with_geohash(read_table(spark, data_dir, "weather"), chars=6)


def geohash_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join geolocated restaurants to weather on geohash, giving the geohash job's output."""
    return area_weather(*read_tables(spark, data_dir, "restaurants", "weather"))


def partitioned_parquet_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write restaurants by country and city, overwrite resent partitions and read the result."""
    output = output or create_scratch_dir(spark, "directory")
    for listings_df in read_tables(
        spark, data_dir, "restaurants", "restaurant_resends"
    ):
        rebalanced_df = preparation.empty_text_as_null(listings_df).hint(
            "rebalance", *CITY_COLUMNS
        )
        overwrite_city_partitions(rebalanced_df, output)
    return read_city_partitions(spark, output, RESTAURANTS)
