"""Spark SQL functions for coordinate rounding, order size and geohash encoding."""

from pyspark.sql import SparkSession

from tillcast.functions.coordinates import GRID_PLACES
from tillcast.functions.geohash import geohash_sql
from tillcast.functions.orders import ERRONEOUS, MIN_ITEMS_BY_SIZE, SIZES

_SIZE_BRANCHES = " ".join(
    f"WHEN items_count >= {MIN_ITEMS_BY_SIZE[size]} THEN '{size}'"
    for size in reversed(SIZES)
)

_SQL_FUNCTION_BODIES = {
    "roundCoordinate(degrees DOUBLE) RETURNS DOUBLE": (
        f"floor(degrees * 1e{GRID_PLACES}D + 0.5D) / 1e{GRID_PLACES}D"
    ),
    "calculateOrderSize(items_count INT) RETURNS STRING": (
        f"CASE {_SIZE_BRANCHES} ELSE '{ERRONEOUS}' END"
    ),
    "geohashUDF(lat DOUBLE, lng DOUBLE) RETURNS STRING": geohash_sql("lat", "lng"),
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``roundCoordinate``, ``calculateOrderSize`` and ``geohashUDF`` in the session.

    They are SQL functions, which Spark inlines and optimises like any other expression.
    """
    for signature, body in _SQL_FUNCTION_BODIES.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
