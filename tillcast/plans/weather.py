"""Query plans for restaurant temperatures: gap filling, outliers, coverage and nearby sites."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import deliveries, weather_series, weather_sites
from tillcast.sources.tables import read_table, read_tables


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily temperature series per grid cell, filling gaps of up to a week."""
    return weather_series.weather_gap_fill(read_table(spark, data_dir, "weather"))


def weather_neighbour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readings that are outliers relative to their spatial and temporal neighbours."""
    return weather_series.weather_neighbour_outliers(
        read_table(spark, data_dir, "weather")
    )


def last_known_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest grid cell temperature per restaurant and day, with a one-week lookback."""
    receipts_df, weather_df = read_tables(spark, data_dir, "receipts", "weather")
    return weather_series.last_known_temperature(receipts_df, weather_df)


def restaurant_weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual weather coverage in days and the longest gap for each restaurant's area."""
    restaurants_df, weather_df = read_tables(spark, data_dir, "restaurants", "weather")
    return weather_series.restaurant_weather_coverage(restaurants_df, weather_df)


def nearest_weather_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest weather sites within 50 km of each restaurant."""
    restaurants_df, weather_df = read_tables(spark, data_dir, "restaurants", "weather")
    return weather_sites.nearest_weather_sites(restaurants_df, weather_df)


def distance_weighted_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each trading day's temperature from all sites within 25 km, weighted by distance."""
    receipts_df, weather_df = read_tables(spark, data_dir, "receipts", "weather")
    return weather_sites.distance_weighted_temperature(receipts_df, weather_df)


def weather_site_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten new site locations that cover the most receipts missing weather data."""
    receipts_df, weather_df = read_tables(spark, data_dir, "receipts", "weather")
    return weather_sites.weather_site_plan(receipts_df, weather_df)


def weather_site_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's missing days, conflicting days and redundant or invalid readings."""
    return deliveries.weather_site_scorecard(read_table(spark, data_dir, "weather"))


def weather_settling_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of days until weather revisions stabilise, per country."""
    return deliveries.weather_settling_times(
        read_table(spark, data_dir, "weather_revisions")
    )
