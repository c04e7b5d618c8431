"""Spark SQL queries that apply the registered SQL functions to full tables."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.orders import items_count
from tillcast.functions.sql import register_sql_functions
from tillcast.sources.tables import read_table


def sql_round_coordinate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather reading's coordinates before and after ``roundCoordinate``."""
    register_sql_functions(spark)
    return spark.sql(
        """
        SELECT lat, lng, wthr_date,
               roundCoordinate(lat) AS rounded_lat, roundCoordinate(lng) AS rounded_lng
        FROM {weather}
        """,
        weather=read_table(spark, data_dir, "weather"),
    )


def sql_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each receipt's order size with ``calculateOrderSize``."""
    register_sql_functions(spark)
    return spark.sql(
        """
        SELECT receipt_id, total_cost, items_count, calculateOrderSize(items_count) AS order_size
        FROM {receipts}
        """,
        receipts=read_table(spark, data_dir, "receipts").withColumn(
            "items_count", items_count()
        ),
    )


def sql_geohash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each receipt's geohash with ``geohashUDF``."""
    register_sql_functions(spark)
    return spark.sql(
        "SELECT receipt_id, lat, lng, geohashUDF(lat, lng) AS geohash FROM {receipts}",
        receipts=read_table(spark, data_dir, "receipts"),
    )
