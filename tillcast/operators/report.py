"""The order size report: order counts by restaurant, day, temperature and size."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.coordinates import GRID_PLACES, has_coordinates_in_range
from tillcast.functions.dates import REPORT_YEAR, in_year
from tillcast.functions.geohash import AREA_CHARS
from tillcast.functions.orders import (
    COUNT_COLUMNS,
    most_popular_size,
    real_total_cost,
    size_counts,
)
from tillcast.functions.temperatures import FREEZING_C, is_above_threshold
from tillcast.operators.preparation import (
    CELL_DAY_KEY,
    cell_position,
    cell_temperatures,
    drop_missing_coordinates,
    with_geohash_key,
    filter_receipts_by_year,
    snap_to_grid,
    filter_valid_readings,
    filter_weather_by_year,
    with_cell,
    with_order_size,
)
from tillcast.schemas import IDENTITY_COLUMNS

REPORT_KEY = (*IDENTITY_COLUMNS, "lat", "lng", "date", "avg_tmpr_c")


@dataclass(frozen=True)
class MatchRules:
    """Rules for joining receipts to readings on date and rounded coordinates within ``year``."""

    year: int = REPORT_YEAR
    places: int = GRID_PLACES
    above_c: float = FREEZING_C

    def receipts(self, receipts: DataFrame) -> DataFrame:
        """Return the receipts eligible for the join, with their cell and date keys."""
        return with_cell(
            drop_missing_coordinates(filter_receipts_by_year(receipts, self.year)),
            self.places,
        )

    def days(self, receipts: DataFrame) -> list[date]:
        """Collect the distinct dates of the eligible receipts (at most 366)."""
        return [
            row.date
            for row in self.receipts(receipts).select("date").distinct().collect()
        ]

    def readings(self, weather: DataFrame) -> DataFrame:
        """Return the readings eligible for the join, with their cell and date keys."""
        return with_cell(
            drop_missing_coordinates(filter_weather_by_year(weather, self.year)),
            self.places,
        )

    def reading_days(self, weather: DataFrame) -> list[date]:
        """Collect the distinct dates of the eligible readings."""
        return [
            row.date
            for row in self.readings(weather).select("date").distinct().collect()
        ]

    def warm_readings(self, weather: DataFrame) -> DataFrame:
        """Return the eligible readings above ``above_c``, as used by the report."""
        return self.readings(weather).filter(is_above_threshold(self.above_c))


DEFAULT_RULES = MatchRules()


def prefix_weather_columns(weather: DataFrame) -> DataFrame:
    """Prefix the columns shared with receipts to avoid name collisions in a join."""
    shared_columns = ("lat", "lng", "city", "country")
    return weather.withColumnsRenamed(
        {name: f"weather_{name}" for name in shared_columns}
    )


def join_weather(
    receipts: DataFrame, weather: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Join each receipt to every reading for its cell and day, regardless of temperature.

    Nothing downstream depends on the join's partitioning, so adaptive query execution can split
    a skewed cell and day across many tasks.
    """
    readings = prefix_weather_columns(
        snap_to_grid(rules.readings(weather), rules.places)
    )
    joined = snap_to_grid(rules.receipts(receipts), rules.places).join(
        readings, list(CELL_DAY_KEY)
    )
    weather_columns = ("weather_lat", "weather_lng", "weather_country", "weather_city")
    return joined.select(*receipts.columns, "date", "avg_tmpr_c", *weather_columns)


def keep_warm(df: DataFrame, threshold_c: float = FREEZING_C) -> DataFrame:
    """Keep only rows with a temperature above ``threshold_c``."""
    return df.filter(is_above_threshold(threshold_c))


def with_receipt_metrics(receipts: DataFrame) -> DataFrame:
    """Add ``items_count``, ``order_size`` and ``real_total_cost``."""
    return with_order_size(receipts).withColumn("real_total_cost", real_total_cost())


def count_sizes(receipts: DataFrame, *keys: str) -> DataFrame:
    """Group receipts by ``keys`` and compute the five order size count columns."""
    return with_order_size(receipts).groupBy(*keys).agg(*size_counts())


def with_most_popular(counts: DataFrame) -> DataFrame:
    """Add ``most_popular_order_type``, derived from the order size count columns."""
    return counts.withColumn("most_popular_order_type", most_popular_size())


def order_size_counts(
    receipts: DataFrame, weather: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Count (receipt, warm reading) pairs by restaurant, day, temperature and order size.

    Both sides are pre-aggregated and their counts multiplied, so the pairs are never materialized.
    Shuffles carry restaurant days instead of receipts, regardless of skew from busy restaurants
    or duplicate readings.
    """
    order_counts = count_sizes(
        rules.receipts(receipts), *IDENTITY_COLUMNS, *CELL_DAY_KEY
    )
    reading_counts = count_warm_readings(weather, rules)
    return count_pairs(order_counts, reading_counts, IDENTITY_COLUMNS, rules.places)


def count_warm_readings(
    weather: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Count warm readings per cell, day and temperature as ``readings``."""
    grouped = rules.warm_readings(weather).groupBy(*CELL_DAY_KEY, "avg_tmpr_c")
    return grouped.agg(F.count("*").alias("readings"))


def count_pairs(
    order_counts: DataFrame,
    reading_counts: DataFrame,
    keys: Sequence[str],
    decimals: int,
) -> DataFrame:
    """Multiply the order counts per ``keys``, cell and day by the matching reading counts."""
    return order_counts.join(reading_counts, list(CELL_DAY_KEY)).select(
        *keys,
        *cell_position(decimals),
        "date",
        "avg_tmpr_c",
        *(F.expr(f"{name} * readings AS {name}") for name in COUNT_COLUMNS),
    )


def order_size_report(
    receipts: DataFrame, weather: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Build the 16-column report: :func:`order_size_counts` plus the most popular size."""
    return with_most_popular(order_size_counts(receipts, weather, rules))


def deduplicated_report(
    receipts: DataFrame, weather: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Build the order size report from deduplicated inputs.

    Duplicate receipts count once, and each cell has one temperature per day.
    """
    valid_receipts = receipts.filter(
        in_year("date_time", year)
        & F.col("id").isNotNull()
        & has_coordinates_in_range()
    )
    counts = count_sizes(
        with_cell(filter_receipts_by_year(valid_receipts.distinct(), year)),
        "id",
        *CELL_DAY_KEY,
    )
    temperatures = cell_temperatures(
        keep_warm(weather.filter(in_year("wthr_date", year)))
    )
    return with_most_popular(
        counts.join(temperatures, list(CELL_DAY_KEY)).select(
            "id", *cell_position(), "date", "avg_tmpr_c", *COUNT_COLUMNS
        )
    )


def report_by_geohash(
    receipts: DataFrame,
    weather: DataFrame,
    year: int = REPORT_YEAR,
    chars: int = AREA_CHARS,
) -> DataFrame:
    """Count orders by size per restaurant and day, with the geohash area's mean temperature.

    Unlike the main report, this keeps cold days and days without weather data.
    """
    valid_receipts = filter_receipts_by_year(receipts, year).filter(
        F.col("id").isNotNull() & has_coordinates_in_range()
    )
    counts = count_sizes(
        with_geohash_key(valid_receipts, chars), "id", "geohash", "date"
    )
    temperatures = (
        with_geohash_key(
            filter_valid_readings(weather.filter(in_year("wthr_date", year))), chars
        )
        .groupBy("geohash", "date")
        .agg(
            F.count("*").alias("readings"),
            F.round(F.avg("avg_tmpr_c"), 9).alias("mean_tmpr_c"),
        )
    )
    return with_most_popular(
        counts.join(temperatures, ["geohash", "date"], "left")
        .fillna({"readings": 0})
        .select("id", "geohash", "date", "readings", "mean_tmpr_c", *COUNT_COLUMNS)
    )
