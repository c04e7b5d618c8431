"""Queries by geohash area."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs.areas import read_area_weather, read_city, write_area_weather
from tillcast.operators import areas
from tillcast.sources.scratch import create_scratch_dir
from tillcast.sources.tables import read_table, read_tables


def geohash_partition_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the area weather table, overwrite the resent cities' partitions, and summarise it."""
    output = output or create_scratch_dir(spark, "areas")
    weather = read_table(spark, data_dir, "weather")
    for listings in read_tables(spark, data_dir, "restaurants", "restaurant_resends"):
        write_area_weather(listings, weather, output)
    return areas.area_weather_summary(read_area_weather(spark, output))


def partition_pruned_read(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    country: str = "XD",
    city: str = "Velmorra Quay",
) -> DataFrame:
    """Write the area weather table for all cities and read one back using partition pruning."""
    output = output or create_scratch_dir(spark, "areas")
    write_area_weather(*read_tables(spark, data_dir, "restaurants", "weather"), output)
    return read_city(spark, output, country, city)


def weather_geohash_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and date range of readings per geohash at precisions 1 to 12."""
    return areas.weather_geohash_levels(read_table(spark, data_dir, "weather"))


def geohash_precision_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare matches, joined pairs and distances at geohash precisions 3, 4 and 5."""
    return areas.geohash_precision_tradeoff(
        *read_tables(spark, data_dir, "restaurants", "weather")
    )


def geohash_revenue_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the year's sales into map tiles at five zoom levels, with the top franchise."""
    return areas.geohash_revenue_tiles(read_table(spark, data_dir, "receipts"))
