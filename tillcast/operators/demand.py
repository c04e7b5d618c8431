"""Demand analysis: order timing, order size mix and anomaly detection."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import all_not_null
from tillcast.functions.coordinates import has_coordinates_in_range
from tillcast.functions.dates import REPORT_YEAR, in_year, iso_weekday
from tillcast.functions.orders import (
    has_valid_cost,
    most_popular_size,
    summed_size_counts,
)
from tillcast.operators.preparation import (
    CELL_DAY_KEY,
    cell_temperatures,
    filter_receipts_by_year,
    with_cell,
)
from tillcast.operators.ranks import MEDIAN, exact_quantiles
from tillcast.operators.report import count_sizes, with_most_popular


def weekday_hour_demand(receipts: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Compute order counts and exact median and p90 cost per franchise, weekday and hour."""
    group_keys = ("franchise_id", "weekday_no", "hour_no")
    orders = receipts.filter(in_year("date_time", year) & has_valid_cost()).withColumns(
        {"weekday_no": iso_weekday("date_time"), "hour_no": F.hour("date_time")}
    )
    cost_quantiles = {"median_cost": MEDIAN, "p90_cost": Fraction(9, 10)}
    franchise_total = F.sum("row_count").over(Window.partitionBy("franchise_id"))
    return exact_quantiles(orders, group_keys, "total_cost", cost_quantiles).select(
        *group_keys,
        F.col("row_count").alias("order_count"),
        *cost_quantiles,
        (F.col("row_count") / franchise_total).alias("week_share"),
    )


def popular_type_transitions(receipts: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Count day-to-day transitions in restaurants' most popular order size, per franchise."""
    valid_receipts = filter_receipts_by_year(receipts, year).filter(
        all_not_null("id", "franchise_id")
    )
    daily_size_counts = count_sizes(valid_receipts, "franchise_id", "id", "date")
    date_window = Window.partitionBy("franchise_id", "id").orderBy("date")
    from_type_total = F.sum("transitions").over(
        Window.partitionBy("franchise_id", "from_type")
    )
    return (
        daily_size_counts.withColumn("to_type", most_popular_size())
        .withColumns(
            {
                "from_type": F.lag("to_type").over(date_window),
                "day_before": F.lag("date").over(date_window),
            }
        )
        .filter(F.datediff("date", "day_before") == 1)
        .groupBy("franchise_id", "from_type", "to_type")
        .agg(F.count("*").alias("transitions"))
        .withColumn("share", F.col("transitions") / from_type_total)
    )


def fill_missing_days(daily_orders: DataFrame) -> DataFrame:
    """Add a row with ``order_count`` 0 for each missing day within a restaurant's date range."""
    next_date = F.lead("date").over(Window.partitionBy("id").orderBy("date"))
    return (
        daily_orders.withColumn(
            "days", F.coalesce(F.datediff(next_date, "date"), F.lit(1))
        )
        .selectExpr("*", "explode(sequence(0, days - 1)) AS later")
        .selectExpr(
            "id", "date + later AS date", "if(later = 0, order_count, 0) AS order_count"
        )
    )


def daily_order_anomalies(
    receipts: DataFrame,
    year: int = REPORT_YEAR,
    mad_multiplier: int = 5,
    min_weeks: int = 5,
) -> DataFrame:
    """Detect days whose order count is an outlier for that restaurant and weekday.

    Uses the median and median absolute deviation (MAD), so outliers do not distort the baseline.
    A restaurant has at most 53 days per weekday, few enough to sort in an array.
    """

    def build_median_sql(array_expr: str) -> str:
        return f"sort_array({array_expr})[(size(days) - 1) DIV 2]"

    abs_deviations = "transform(days, day -> abs(day.order_count - usual_count))"
    daily_orders = (
        filter_receipts_by_year(receipts, year)
        .filter(all_not_null("id"))
        .groupBy("id", "date")
        .agg(F.count("*").alias("order_count"))
    )
    return (
        fill_missing_days(daily_orders)
        .groupBy("id", F.weekday("date"))
        .agg(F.collect_list(F.struct("date", "order_count")).alias("days"))
        .filter(F.size("days") >= min_weeks)
        .withColumn("usual_count", F.expr(build_median_sql("days.order_count")))
        .withColumn("spread", F.expr(build_median_sql(abs_deviations)))
        .select("id", F.inline("days"), "usual_count", "spread")
        .filter(
            f"abs(order_count - usual_count) > {mad_multiplier} * greatest(spread, 1)"
        )
        .withColumn("direction", F.expr("if(order_count > usual_count, 'high', 'low')"))
    )


def order_mix_by_temperature(
    receipts: DataFrame,
    weather: DataFrame,
    year: int = REPORT_YEAR,
    band_width_c: int = 5,
) -> DataFrame:
    """Compute each franchise's order size mix per temperature band, including sub-zero bands."""
    receipts_with_cell = with_cell(
        filter_receipts_by_year(receipts, year).filter(has_coordinates_in_range())
    )
    temperatures = cell_temperatures(weather.filter(in_year("wthr_date", year)))
    band_start = (F.floor(F.col("avg_tmpr_c") / band_width_c) * band_width_c).cast(
        "int"
    )
    return with_most_popular(
        count_sizes(receipts_with_cell, "franchise_id", "id", *CELL_DAY_KEY)
        .join(temperatures, list(CELL_DAY_KEY))
        .groupBy("franchise_id", band_start.alias("band_from_c"))
        .agg(
            F.count_distinct("id", "date").alias("restaurant_days"),
            *summed_size_counts(),
        )
    )
