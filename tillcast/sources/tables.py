"""Typed input tables: one Parquet file or directory per table, under a common data directory."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillcast import schemas

TABLE_SCHEMAS = {
    "receipts": schemas.RECEIPTS,
    "weather": schemas.WEATHER,
    "restaurants": schemas.RESTAURANTS,
    "report_feed": schemas.REPORT_FEED,
    "restaurant_resends": schemas.RESTAURANTS,
    "late_receipts": schemas.LATE_RECEIPTS,
    "weather_revisions": schemas.WEATHER_REVISIONS,
    "receipt_csv_lines": schemas.CSV_LINES,
    "weather_csv_lines": schemas.CSV_LINES,
    "report_csv_lines": schemas.CSV_LINES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/name.parquet`` with its predefined schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle. Use before expensive per-row work.

    Spark splits files by compressed size, so highly compressible text yields few partitions. An
    input that is large enough to saturate the cluster is never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame from a literal, avoiding the Python task of ``createDataFrame``."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    parsed = F.from_json(
        F.lit(json.dumps(list(rows), default=str)), ArrayType(row_type)
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
