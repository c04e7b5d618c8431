"""Geohash job: join restaurants to their area's weather, partitioned by country and city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.functions.geohash import AREA_CHARS
from tillcast.operators.areas import area_weather_by_city, sanitize_partition_values
from tillcast.schemas import AREA_WEATHER, CITY_COLUMNS, RESTAURANTS, WEATHER
from tillcast.session import settings
from tillcast.sources.csv_files import read_csv_by_header
from tillcast.sources.partitioned import build_partition_glob, read_folders
from tillcast.sources.tables import literal_table


def run_geohash_job(
    spark: SparkSession,
    restaurants_dir: str,
    weather_dir: str,
    output: str,
    chars: int = AREA_CHARS,
    *,
    multiline: bool = False,
) -> None:
    """Read restaurant and weather CSV directories and pass them to :func:`write_area_weather`."""
    restaurants = read_csv_by_header(
        spark, restaurants_dir, RESTAURANTS, multiline=multiline
    )
    weather = read_csv_by_header(spark, weather_dir, WEATHER, multiline=multiline)
    write_area_weather(restaurants, weather, output, chars)


def write_area_weather(
    restaurants: DataFrame, weather: DataFrame, path: str, chars: int = AREA_CHARS
) -> None:
    """Join restaurants to weather, overwriting only the cities with geolocated ``restaurants``.

    The join tasks write rows in the order they produce them, so the output, which is far larger
    than the inputs, is neither shuffled nor sorted. Each city is written to one file regardless of
    how many geohash cells it spans, unless it is too large for one task.
    """
    joined = area_weather_by_city(restaurants, weather, chars)
    # Let the join on city and area reuse the existing partitioning by city.
    with settings(
        joined.sparkSession, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    ):
        _write_by_city(joined, path)


def overwrite_city_partitions(df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by country and city, overwriting only the partitions in ``df``."""
    _write_by_city(sanitize_partition_values(df), path)


def read_city_partitions(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read all partitions written by :func:`overwrite_city_partitions`.

    The explicit schema prevents partition type inference, so city "007" stays a string.
    """
    return _restore_partition_values(
        _read_partition_dirs(spark, path, "country=*", schema), schema
    )


def read_area_weather(spark: SparkSession, path: str) -> DataFrame:
    """Read the full output table of the geohash job."""
    return read_city_partitions(spark, path, AREA_WEATHER)


def read_city(
    spark: SparkSession, path: str, country: str | None, city: str | None
) -> DataFrame:
    """Read one city's partition without listing or opening the files of other cities."""
    city_key = literal_table(spark, [{"country": country, "city": city}], RESTAURANTS)
    partition_values = sanitize_partition_values(city_key).first()
    partition_glob = "/".join(
        build_partition_glob(column, [partition_values[column]])
        for column in CITY_COLUMNS
    )
    df = _read_partition_dirs(spark, path, partition_glob, AREA_WEATHER)
    for column in CITY_COLUMNS:
        df = df.filter(F.col(column).eqNullSafe(partition_values[column] or None))
    return _restore_partition_values(df, AREA_WEATHER)


def _read_partition_dirs(
    spark: SparkSession, path: str, partition_glob: str, schema: StructType
) -> DataFrame:
    storage_schema = (
        StructType([*schema]).add("exact_country", "string").add("exact_city", "string")
    )
    return read_folders(spark, path, partition_glob, storage_schema)


def _restore_partition_values(df: DataFrame, schema: StructType) -> DataFrame:
    original_values = {
        column: F.coalesce(f"exact_{column}", column) for column in CITY_COLUMNS
    }
    return df.withColumns(original_values).select(*schema.names)


def _write_by_city(df: DataFrame, path: str) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*CITY_COLUMNS).parquet(path)
