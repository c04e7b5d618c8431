"""Data quality checks for missing values, malformed records and skew in input data."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillcast.functions import all_not_null
from tillcast.functions.coordinates import has_coordinates, is_plausible_position
from tillcast.functions.orders import COUNT_COLUMNS, most_popular_size
from tillcast.functions.temperatures import is_plausible_temperature
from tillcast.schemas import RECEIPTS
from tillcast.sources.csv_lines import parse_lines

ACCEPTED = "accepted"


def location_report(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows with present, missing and implausible coordinates per source and country."""
    locations = [
        df.select(F.lit(name).alias("source"), "country", "lat", "lng")
        for name, df in sources.items()
    ]
    return (
        reduce(DataFrame.union, locations)
        .groupBy("source", "country")
        .agg(
            F.count_if(has_coordinates()).alias("kept_rows"),
            F.count_if(~has_coordinates()).alias("dropped_rows"),
            F.count_if(has_coordinates() & ~is_plausible_position()).alias(
                "suspect_rows"
            ),
        )
    )


def check_receipt_lines(lines: DataFrame) -> DataFrame:
    """Parse raw receipt lines and add ``reason``: the first failed check, or null if valid."""
    double_columns = [
        field.name for field in RECEIPTS if field.dataType == DoubleType()
    ]
    has_invalid_number = " OR ".join(
        f"(raw.{name} IS NOT NULL AND {name} IS NULL)" for name in double_columns
    )
    reason = (
        F.when(F.col("field_surplus") != 0, "field_count")
        .when(~has_coordinates("raw.lat", "raw.lng"), "missing_location")
        .when(F.expr(has_invalid_number), "bad_number")
        .when(F.isnull("date_time"), "bad_date")
    )
    return (
        parse_lines(lines, RECEIPTS)
        .withColumn("reason", reason)
        .drop("raw", "field_surplus")
    )


def check_report_rows(feed: DataFrame) -> DataFrame:
    """Validate report rows and add ``status``: the first failed check, or ``accepted``."""
    status = (
        F.when(~all_not_null("id", "date"), "missing_key")
        .when(F.isnull("avg_tmpr_c") | ~is_plausible_temperature(), "bad_temperature")
        .when(
            ~all_not_null(*COUNT_COLUMNS) | (F.least(*COUNT_COLUMNS) < 0), "bad_count"
        )
        .when(
            ~most_popular_size().eqNullSafe(F.col("most_popular_order_type")),
            "wrong_label",
        )
        .otherwise(ACCEPTED)
    )
    return feed.withColumn("status", status)


def column_profile(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the null count, exact cardinality and top value frequency of each source column."""
    profiles = [
        _profile(df).select(F.lit(name).alias("source"), "*")
        for name, df in sources.items()
    ]
    return reduce(DataFrame.union, profiles)


def _profile(df: DataFrame) -> DataFrame:
    """Profile all columns in one scan.

    Each row is unpivoted into one row per column, with a separate value column for each data type
    to avoid casting values to strings.
    """
    distinct_dtypes = sorted({dtype for _, dtype in df.dtypes})

    def build_stack_row(position: int, name: str, dtype: str) -> str:
        value_exprs = [
            f"`{name}`" if slot_type == dtype else f"CAST(NULL AS {slot_type})"
            for slot_type in distinct_dtypes
        ]
        return ", ".join([str(position), f"`{name}` IS NULL", *value_exprs])

    stack_args = ", ".join(
        build_stack_row(position, *column) for position, column in enumerate(df.dtypes)
    )
    stack_columns = [
        "position",
        "is_null",
        *(f"slot_{i}" for i in range(len(distinct_dtypes))),
    ]
    column_stats = (
        df.selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS ({', '.join(stack_columns)})"
        )
        .groupBy(*stack_columns)
        .count()
        .groupBy("position")
        .agg(
            F.expr("sum(count) AS total_rows"),
            F.expr("sum(count) FILTER (WHERE is_null) AS null_rows"),
            F.expr("count_if(NOT is_null) AS distinct_values"),
            F.expr("max(count) FILTER (WHERE NOT is_null) AS top_value_rows"),
        )
    )
    column_names = df.sparkSession.tvf.posexplode(F.lit(df.columns)).toDF(
        "position", "column_name"
    )
    return (
        column_names.join(column_stats, "position", "left").drop("position").fillna(0)
    )
