"""Queries for planning and evaluating the cold drinks promotion."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import corrections, deliveries, promotion
from tillcast.sources.tables import read_table, read_tables


def promo_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the promotion's reach in each country at thresholds from 20 to 30 degrees."""
    return promotion.promo_threshold_sweep(read_table(spark, data_dir, "report_feed"))


def city_promo_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise promotion days, freezing days and the temperature range per city and month."""
    return promotion.city_promo_calendar(read_table(spark, data_dir, "weather"))


def hot_day_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each restaurant's orders on hot days with those on mild days."""
    return promotion.hot_day_uplift(
        *read_tables(spark, data_dir, "receipts", "weather")
    )


def hot_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive hot days per cell, with their order counts."""
    return promotion.hot_spells(*read_tables(spark, data_dir, "weather", "receipts"))


def heat_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each day's adjacent hot areas into regions, with the restaurants they contain."""
    return promotion.heat_regions(
        *read_tables(spark, data_dir, "weather", "restaurants")
    )


def promo_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurant-days whose promotion decision changes after the weather revisions."""
    tables = read_tables(spark, data_dir, "receipts", "weather", "weather_revisions")
    return corrections.promo_restatements(*tables)


def promo_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restaurant-days missing from the promotion stream and flag the likely hot ones."""
    return deliveries.promo_feed_gaps(read_table(spark, data_dir, "report_feed"))
