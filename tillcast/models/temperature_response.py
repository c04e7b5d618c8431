"""Estimate the sensitivity of daily orders to temperature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions import all_not_null
from tillcast.functions.dates import REPORT_YEAR, in_year
from tillcast.operators.preparation import (
    CELL_DAY_KEY,
    cell_temperatures,
    receipts_per_cell_day,
)


def franchise_temperature_response(
    receipts: DataFrame, weather: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Estimate the least-squares slope of daily orders on temperature for each franchise.

    Each restaurant has its own intercept (fixed effect), so a large restaurant in a warm city does
    not confound the estimate. The fit has a closed form in the within-restaurant sums of squares,
    so fitting all franchises takes only two aggregations.
    """
    valid_receipts = receipts.filter(
        in_year("date_time", year) & all_not_null("franchise_id", "id")
    )
    temperatures = cell_temperatures(weather.filter(in_year("wthr_date", year)))
    restaurant_stats = (
        receipts_per_cell_day(valid_receipts, "franchise_id", "id")
        .join(temperatures, list(CELL_DAY_KEY))
        .groupBy("franchise_id", "id")
        .agg(
            F.count("*").alias("days"),
            F.regr_sxx("receipt_rows", "avg_tmpr_c").alias("sxx"),
            F.regr_sxy("receipt_rows", "avg_tmpr_c").alias("sxy"),
            F.regr_syy("receipt_rows", "avg_tmpr_c").alias("syy"),
            F.expr("min(avg_tmpr_c) < max(avg_tmpr_c) AS varies"),
        )
    )
    slope = F.when(F.bool_or("varies"), F.try_divide(F.sum("sxy"), F.sum("sxx")))
    # Floating-point error can make the residual sum of squares slightly negative for a perfect fit.
    rss = F.abs(F.sum("syy") - slope * F.sum("sxy"))
    return restaurant_stats.groupBy("franchise_id").agg(
        F.sum("days").alias("observations"),
        F.count("*").alias("restaurant_count"),
        F.round(slope, 6).alias("orders_per_degree"),
        F.round(F.sqrt(rss / F.sum("days")), 6).alias("rmse"),
    )
