"""Restaurant directory queries: data quality, change history and neighbourhood analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import directory, neighbourhoods
from tillcast.sources.tables import read_table, read_tables


def restaurant_resend_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurants added, removed or changed in the resent city lists."""
    restaurants, resends = read_tables(
        spark, data_dir, "restaurants", "restaurant_resends"
    )
    return directory.restaurant_resend_diff(restaurants, resends)


def restaurant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each restaurant's franchise and location history from its receipts."""
    return directory.restaurant_history(read_table(spark, data_dir, "receipts"))


def restaurant_coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all listings, imputing unusable coordinates from their receipts or city."""
    restaurants, receipts = read_tables(spark, data_dir, "restaurants", "receipts")
    return directory.restaurant_coordinate_repair(restaurants, receipts)


def directory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the attributes on each restaurant id's receipts match the directory."""
    restaurants, receipts = read_tables(spark, data_dir, "restaurants", "receipts")
    return directory.directory_reconciliation(restaurants, receipts)


def city_spelling_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants that split a city across partitions to the canonical spelling."""
    return directory.city_spelling_repairs(read_table(spark, data_dir, "restaurants"))


def competitor_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count competitor and same-franchise restaurants within a kilometre of each restaurant."""
    return neighbourhoods.competitor_density(read_table(spark, data_dir, "restaurants"))


def dining_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster restaurants into districts by linking those within walking distance."""
    return neighbourhoods.dining_districts(read_table(spark, data_dir, "restaurants"))


def duplicate_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return restaurants listed under multiple ids, with their canonical id."""
    return neighbourhoods.duplicate_listing_groups(
        read_table(spark, data_dir, "restaurants")
    )
