"""Temperature time series: gap filling, outlier detection and coverage.

Readings are first aggregated to one row per location and day, so window size is bounded by the
number of days.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import all_not_null
from tillcast.functions.coordinates import has_coordinates_in_range
from tillcast.functions.dates import REPORT_YEAR, in_year
from tillcast.operators.preparation import (
    CELL_KEY,
    CELL_DAY_KEY,
    cell_position,
    cell_temperatures,
    with_geohash_key,
    receipts_per_cell_day,
    filter_valid_readings,
)
from tillcast.operators.ranks import MEDIAN, exact_quantiles
from tillcast.sources.scratch import materialize


def _with_next_temperature(weather: DataFrame) -> DataFrame:
    """Return daily cell temperatures with the next available value and the days until it."""
    cell_window = Window.partitionBy(*CELL_KEY).orderBy("date")
    return cell_temperatures(weather).withColumns(
        {
            "days_to_next": F.datediff(F.lead("date").over(cell_window), "date"),
            "next_tmpr_c": F.lead("avg_tmpr_c").over(cell_window),
        }
    )


def weather_gap_fill(weather: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Return a daily series per cell, filling short gaps by linear interpolation."""
    last_step = f"if(days_to_next - 1 <= {max_gap_days}, days_to_next - 1, 0)"
    interpolated = (
        "round(avg_tmpr_c + (next_tmpr_c - avg_tmpr_c) * step / days_to_next, 9)"
    )
    return (
        _with_next_temperature(weather)
        .selectExpr("*", f"explode(sequence(0, {last_step})) AS step")
        .select(
            *cell_position(),
            F.expr("date + step AS wthr_date"),
            F.expr(f"if(step = 0, avg_tmpr_c, {interpolated}) AS avg_tmpr_c"),
            F.expr("step > 0 AS filled"),
        )
    )


def last_known_temperature(
    receipts: DataFrame, weather: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Join each restaurant-day to its cell's latest temperature, at most ``max_age_days`` old.

    Each temperature is forward-filled over the days on which it is the latest, which turns the
    as-of join into an equi-join.
    """
    max_fill_days = f"least(days_to_next - 1, {max_age_days})"
    forward_filled = (
        _with_next_temperature(weather)
        .selectExpr("*", f"explode(sequence(0, {max_fill_days})) AS age")
        .selectExpr(*CELL_KEY, "date + age AS date", "date AS wthr_date", "avg_tmpr_c")
    )
    return (
        receipts_per_cell_day(receipts.filter(all_not_null("id")), "id")
        .join(forward_filled, list(CELL_DAY_KEY), "left")
        .select(
            "id", *cell_position(), "date", "receipt_rows", "wthr_date", "avg_tmpr_c"
        )
    )


def weather_neighbour_outliers(
    weather: DataFrame,
    tolerance_c: float = 10.0,
    min_peers: int = 3,
    precision: int = 3,
) -> DataFrame:
    """Return readings more than ``tolerance_c`` from their region's centred three-day median."""
    reading_cols = ("lat", "lng", "wthr_date", "avg_tmpr_c")
    is_finite = F.abs("avg_tmpr_c") < float("inf")
    valid_weather = weather.filter(
        has_coordinates_in_range() & all_not_null("wthr_date") & is_finite
    )
    readings = with_geohash_key(valid_weather.select(*reading_cols), precision)
    peer_days = _find_outlier_candidate_days(readings, tolerance_c).selectExpr(
        "geohash",
        "wthr_date AS judged_date",
        "explode(array(wthr_date - 1, wthr_date, wthr_date + 1)) AS wthr_date",
    )
    peers = materialize(
        readings.join(materialize(peer_days), ["geohash", "wthr_date"]).distinct()
    )
    region_day_key = ["geohash", "judged_date"]
    medians = exact_quantiles(
        peers, region_day_key, "avg_tmpr_c", {"median_tmpr_c": MEDIAN}
    )
    return (
        peers.filter("wthr_date = judged_date")
        .join(medians.filter(F.col("row_count") >= min_peers), region_day_key)
        .filter(F.abs(F.col("avg_tmpr_c") - F.col("median_tmpr_c")) > tolerance_c)
        .selectExpr(*reading_cols, "geohash", "row_count AS peers", "median_tmpr_c")
    )


def _find_outlier_candidate_days(readings: DataFrame, tolerance_c: float) -> DataFrame:
    """Return the region-days that may contain an outlier, the only ones that need a median.

    The median lies between the three-day minimum and maximum, so a reading within tolerance of
    both cannot be an outlier.
    """
    three_day_window = (
        Window.partitionBy("geohash").orderBy("day_no").rangeBetween(-1, 1)
    )
    max_deviation = F.greatest(
        F.col("highest") - F.min("lowest").over(three_day_window),
        F.max("highest").over(three_day_window) - F.col("lowest"),
    )
    return (
        readings.groupBy("geohash", "wthr_date")
        .agg(F.min("avg_tmpr_c").alias("lowest"), F.max("avg_tmpr_c").alias("highest"))
        .withColumn("day_no", F.unix_date("wthr_date"))
        .withColumn("widest_gap", max_deviation)
        .filter(F.col("widest_gap") > tolerance_c)
    )


def restaurant_weather_coverage(
    restaurants: DataFrame, weather: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Count a year's days with weather data in each restaurant's area and find the longest gap."""
    year_start = date(year, 1, 1)
    next_year_start = date(year + 1, 1, 1)
    readings = with_geohash_key(
        filter_valid_readings(weather.filter(in_year("wthr_date", year)))
    )
    next_date = F.lead("date").over(Window.partitionBy("geohash").orderBy("date"))
    # Encode gaps as (negated length, start), so min() picks the longest, then the earliest.
    gap_after = F.struct(
        (F.datediff("date", F.coalesce(next_date, F.lit(next_year_start))) + 1).alias(
            "minus_days"
        ),
        F.date_add("date", 1).alias("start"),
    )
    leading_gap = F.struct(
        F.datediff(F.lit(year_start), F.min("date")).alias("minus_days"),
        F.lit(year_start).alias("start"),
    )
    area_coverage = (
        readings.select("geohash", "date")
        .distinct()
        .withColumn("gap", gap_after)
        .groupBy("geohash")
        .agg(
            F.count("*").alias("days"), F.least(F.min("gap"), leading_gap).alias("gap")
        )
    )
    locations = with_geohash_key(
        restaurants.filter(all_not_null("id") & has_coordinates_in_range())
    )
    longest_gap = F.coalesce(
        -F.col("gap.minus_days"), F.lit((next_year_start - year_start).days)
    )
    return (
        locations.select("id", "geohash")
        .distinct()
        .join(area_coverage, "geohash", "left")
        .select(
            "id",
            "geohash",
            F.expr("int(coalesce(days, 0)) AS covered_days"),
            longest_gap.alias("longest_gap_days"),
            F.when(longest_gap > 0, F.coalesce("gap.start", F.lit(year_start))).alias(
                "gap_start"
            ),
        )
    )
