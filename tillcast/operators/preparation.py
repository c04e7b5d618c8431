"""Common preprocessing steps, each compatible with ``DataFrame.transform``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillcast.functions.coordinates import (
    GRID_PLACES,
    grid_degrees,
    grid_index,
    has_coordinates,
    has_coordinates_in_range,
    round_half_up,
)
from tillcast.functions.dates import REPORT_YEAR, in_year
from tillcast.functions.geohash import AREA_CHARS, geohash
from tillcast.functions.orders import (
    is_valid_sale,
    items_count,
    order_size,
    real_total_cost,
)
from tillcast.functions.temperatures import is_plausible_temperature

# Grid cells use integer join keys: they hash and compare faster than doubles, and Spark can reuse
# their partitioning between an aggregation and a join.
CELL_KEY = ("cell_lat", "cell_lng")
CELL_DAY_KEY = (*CELL_KEY, "date")


def with_receipt_date(receipts: DataFrame) -> DataFrame:
    """Add ``date``, the day of the sale."""
    return receipts.withColumn("date", F.to_date("date_time"))


def with_weather_date(weather: DataFrame) -> DataFrame:
    """Add ``date``, the day of the reading, named to match the receipts column."""
    return weather.withColumn("date", F.to_date("wthr_date"))


def filter_receipts_by_year(receipts: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Filter receipts to one calendar year and add ``date``."""
    return with_receipt_date(receipts.filter(in_year("date_time", year)))


def filter_weather_by_year(weather: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Filter weather readings to one calendar year and add ``date``."""
    return with_weather_date(weather.filter(in_year("wthr_date", year)))


def drop_missing_coordinates(df: DataFrame) -> DataFrame:
    """Drop rows with a missing latitude or longitude."""
    return df.filter(has_coordinates())


def snap_to_grid(df: DataFrame, decimals: int = GRID_PLACES) -> DataFrame:
    """Replace ``lat`` and ``lng`` with their rounded values."""
    return df.withColumns(
        {name: round_half_up(name, decimals) for name in ("lat", "lng")}
    )


def with_cell(df: DataFrame, decimals: int = GRID_PLACES) -> DataFrame:
    """Add the grid cell key columns ``cell_lat`` and ``cell_lng``."""
    return df.withColumns(
        {f"cell_{name}": grid_index(name, decimals) for name in ("lat", "lng")}
    )


def cell_position(decimals: int = GRID_PLACES) -> list[Column]:
    """Return ``lat`` and ``lng`` columns derived from the grid cell key."""
    return [
        grid_degrees(f"cell_{name}", decimals).alias(name) for name in ("lat", "lng")
    ]


def with_geohash(df: DataFrame, chars: int = AREA_CHARS) -> DataFrame:
    """Add ``geohash``, which is null if either coordinate is null."""
    return df.withColumn("geohash", geohash(chars=chars))


def with_geohash_key(df: DataFrame, chars: int = AREA_CHARS) -> DataFrame:
    """Drop rows with missing coordinates and add ``geohash`` as a grouping and join key.

    The key is made non-nullable so that joins do not recompute it for a null check.
    """
    return drop_missing_coordinates(df).withColumn(
        "geohash", F.coalesce(geohash(chars=chars), F.lit(""))
    )


def with_order_size(receipts: DataFrame) -> DataFrame:
    """Add ``items_count`` and ``order_size``."""
    return receipts.withColumn("items_count", items_count()).withColumn(
        "order_size", order_size()
    )


def empty_text_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, as CSV fields and partition names conflate the two."""
    string_columns = [
        field.name for field in df.schema if field.dataType == StringType()
    ]
    return df.withColumns(
        {name: F.expr(f"nullif(`{name}`, '')") for name in string_columns}
    )


def filter_sales(receipts: DataFrame) -> DataFrame:
    """Filter receipts to valid sales and add ``revenue``."""
    return receipts.filter(is_valid_sale()).withColumn("revenue", real_total_cost())


def filter_valid_readings(weather: DataFrame) -> DataFrame:
    """Keep dated readings with valid coordinates and a plausible temperature, and add ``date``."""
    is_valid = (
        has_coordinates_in_range()
        & F.col("wthr_date").isNotNull()
        & is_plausible_temperature()
    )
    return with_weather_date(weather.filter(is_valid))


def cell_temperatures(weather: DataFrame) -> DataFrame:
    """Return the maximum valid ``avg_tmpr_c`` per cell and day, which prevents join fan-out."""
    readings = with_cell(filter_valid_readings(weather))
    return readings.groupBy(*CELL_DAY_KEY).agg(F.max("avg_tmpr_c").alias("avg_tmpr_c"))


def receipts_per_cell_day(receipts: DataFrame, *keys: str) -> DataFrame:
    """Count dated receipts with valid coordinates as ``receipt_rows`` by cell, day and ``keys``."""
    valid_receipts = receipts.filter(
        has_coordinates_in_range() & F.col("date_time").isNotNull()
    )
    grouped = with_cell(with_receipt_date(valid_receipts)).groupBy(*keys, *CELL_DAY_KEY)
    return grouped.agg(F.count("*").alias("receipt_rows"))
