"""The cold drinks promotion: where and when it applies, and what trade looks like when it does."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import all_not_null
from tillcast.functions.coordinates import has_coordinates_in_range
from tillcast.functions.dates import REPORT_YEAR, in_year, month_start
from tillcast.functions.geohash import (
    AREA_CHARS,
    axis_bits,
    geohash_column_index,
    geohash_row_index,
)
from tillcast.functions.temperatures import (
    FREEZING_C,
    PROMO_THRESHOLD_C,
    is_plausible_temperature,
    promo_cold_drinks,
)
from tillcast.operators.components import assign_node_ids, with_component
from tillcast.operators.hot_keys import with_group_totals
from tillcast.operators.preparation import (
    CELL_KEY,
    CELL_DAY_KEY,
    cell_position,
    cell_temperatures,
    with_geohash_key,
    receipts_per_cell_day,
    filter_valid_readings,
)
from tillcast.sources.scratch import materialize


def with_promo(rows: DataFrame, threshold_c: float = PROMO_THRESHOLD_C) -> DataFrame:
    """Add ``promo_cold_drinks``. Works alike on tables and streams."""
    return rows.withColumn(
        "promo_cold_drinks", promo_cold_drinks(threshold_c=threshold_c)
    )


def promo_threshold_sweep(
    feed: DataFrame, thresholds_c: Sequence[int] = range(20, 31)
) -> DataFrame:
    """How many report rows and restaurant days each threshold would flag, per country.

    The thresholds are columns until the last step, so trying more of them shuffles no more rows.
    """
    flagged = {threshold: f"flagged_{n}" for n, threshold in enumerate(thresholds_c)}
    restaurant_days = feed.groupBy("country", "id", "date").agg(
        F.count("*").alias("total_rows"),
        *(
            F.count_if(promo_cold_drinks(threshold_c=t)).alias(name)
            for t, name in flagged.items()
        ),
    )
    outcomes = ", ".join(
        f"struct({threshold} AS threshold_c, sum(total_rows) AS total_rows,"
        f" sum({name}) AS promo_rows,"
        f" count_if({name} > 0 AND id IS NOT NULL AND date IS NOT NULL) AS promo_days)"
        for threshold, name in flagged.items()
    )
    return (
        restaurant_days.groupBy("country")
        .agg(F.expr(f"array({outcomes}) AS outcomes"))
        .select("country", F.inline("outcomes"))
    )


def city_promo_calendar(
    weather: DataFrame, threshold_c: float = PROMO_THRESHOLD_C
) -> DataFrame:
    """Per city and month: the temperature range, promotion days and freezing days.

    Spellings of a city that differ only in case and outer spaces are one city.
    """
    complete = weather.filter(all_not_null("country", "city", "wthr_date"))
    readings = complete.filter(is_plausible_temperature())
    city = [F.lower(F.trim(name)).alias(name) for name in ("country", "city")]
    return (
        readings.groupBy(*city, "wthr_date")
        .agg(F.max("avg_tmpr_c").alias("avg_tmpr_c"))
        .groupBy("country", "city", month_start("wthr_date").alias("month_start"))
        .agg(
            F.count("*").alias("observed_days"),
            F.count_if(F.col("avg_tmpr_c") > threshold_c).alias("promo_days"),
            F.count_if(F.col("avg_tmpr_c") <= FREEZING_C).alias("freezing_days"),
            F.min("avg_tmpr_c").alias("min_tmpr_c"),
            F.max("avg_tmpr_c").alias("max_tmpr_c"),
            F.round(F.avg("avg_tmpr_c"), 9).alias("mean_tmpr_c"),
        )
    )


def hot_day_uplift(
    receipts: DataFrame,
    weather: DataFrame,
    year: int = REPORT_YEAR,
    threshold_c: float = PROMO_THRESHOLD_C,
) -> DataFrame:
    """Each restaurant's orders per hot day divided by its orders per mild day."""
    warm = weather.filter(
        in_year("wthr_date", year) & (F.col("avg_tmpr_c") > FREEZING_C)
    )
    known = receipts.filter(in_year("date_time", year) & all_not_null("id"))
    is_hot = F.col("avg_tmpr_c") > threshold_c
    return (
        receipts_per_cell_day(known, "id")
        .join(cell_temperatures(warm), list(CELL_DAY_KEY))
        .groupBy("id", "date")
        .agg(
            F.sum(F.when(is_hot, F.col("receipt_rows"))).alias("hot"),
            F.sum(F.when(~is_hot, F.col("receipt_rows"))).alias("mild"),
        )
        .groupBy("id")
        .agg(
            F.expr("coalesce(sum(hot), 0) AS hot_orders"),
            F.expr("coalesce(sum(mild), 0) AS mild_orders"),
            F.count("hot").alias("hot_days"),
            F.count("mild").alias("mild_days"),
            (F.avg("hot") / F.avg("mild")).alias("uplift"),
        )
    )


def hot_spells(
    weather: DataFrame,
    receipts: DataFrame,
    min_days: int = 3,
    threshold_c: float = PROMO_THRESHOLD_C,
) -> DataFrame:
    """Runs of consecutive hot days in a cell, with the orders taken there meanwhile."""
    hot_days = cell_temperatures(weather.filter(F.col("avg_tmpr_c") > threshold_c))
    # The date minus its rank is the same for all days of one run.
    run = F.unix_date("date") - F.row_number().over(
        Window.partitionBy(*CELL_KEY).orderBy("date")
    )
    spells = (
        hot_days.join(receipts_per_cell_day(receipts), list(CELL_DAY_KEY), "left")
        .withColumn("run", run)
        .groupBy(*CELL_KEY, "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("spell_days"),
            F.max("avg_tmpr_c").alias("peak_tmpr_c"),
            F.expr("coalesce(sum(receipt_rows), 0) AS order_count"),
        )
        .filter(F.col("spell_days") >= min_days)
    )
    return spells.select(*cell_position(), "*").drop(*CELL_KEY, "run")


def heat_regions(
    weather: DataFrame,
    restaurants: DataFrame,
    threshold_c: float = PROMO_THRESHOLD_C,
    chars: int = AREA_CHARS,
) -> DataFrame:
    """Join each day's touching hot areas into regions and count the restaurants in them."""
    hot = with_geohash_key(
        filter_valid_readings(weather).filter(F.col("avg_tmpr_c") > threshold_c), chars
    )
    row_no = geohash_row_index(chars=chars).alias("row_no")
    column_no = geohash_column_index(chars=chars).alias("column_no")
    peak = F.max("avg_tmpr_c").alias("peak_tmpr_c")
    areas = assign_node_ids(
        hot.groupBy("date", "geohash", row_no, column_no).agg(peak), "area"
    )
    labelled = materialize(
        with_component(areas, "area", _build_adjacency_edges(areas, chars))
    )
    regions = labelled.groupBy("component", "date").agg(
        F.min("geohash").alias("region_id"),
        F.count("*").alias("cells"),
        F.max("peak_tmpr_c").alias("peak_tmpr_c"),
    )
    counts = _restaurants_per_region(labelled, restaurants, chars)
    return regions.join(counts, "component", "left").selectExpr(
        "date AS wthr_date",
        "region_id",
        "cells",
        "peak_tmpr_c",
        "coalesce(restaurant_count, 0) AS restaurant_count",
    )


def _build_adjacency_edges(areas: DataFrame, chars: int) -> DataFrame:
    """Links to the east and to the three areas in the north; columns wrap around the globe."""
    columns = 1 << axis_bits(chars)[0]
    neighbours = ", ".join(
        f"struct(row_no + {north} AS row_no, pmod(column_no + {east}, {columns}) AS column_no)"
        for north, east in ((0, 1), (1, -1), (1, 0), (1, 1))
    )
    position = ["date", "row_no", "column_no"]
    looking = areas.selectExpr("area AS a", "date", f"inline(array({neighbours}))")
    return looking.join(areas.selectExpr("area AS b", *position), position)


def _restaurants_per_region(
    labelled: DataFrame, restaurants: DataFrame, chars: int
) -> DataFrame:
    """Count distinct ids without pairing every restaurant with every hot day.

    Ids listed in one area only are counted per area beforehand. Just the others keep their id, so
    that a region holding two of their areas counts them once.
    """
    listed = with_geohash_key(
        restaurants.filter(all_not_null("id") & has_coordinates_in_range()), chars
    )
    places = materialize(listed.select("id", "geohash").distinct())
    per_area = (
        with_group_totals(places, ["id"], areas=F.count("*"))
        .groupBy("geohash", F.expr("if(areas > 1, id, NULL) AS repeating_id"))
        .count()
    )
    return (
        labelled.join(per_area, "geohash")
        .groupBy("component", "repeating_id")
        .agg(F.expr("if(repeating_id IS NULL, sum(count), 1) AS ids"))
        .groupBy("component")
        .agg(F.sum("ids").alias("restaurant_count"))
    )
