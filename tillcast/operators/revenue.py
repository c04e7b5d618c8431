"""Revenue aggregations by location, franchise and time period.

Receipts are aggregated before any window function, so windows run over days or months rather than
individual receipts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import all_not_null
from tillcast.functions.dates import REPORT_YEAR, in_year, month_start
from tillcast.functions.orders import items_count, order_size
from tillcast.operators.preparation import with_receipt_date, filter_sales


def _count_and_revenue() -> list[Column]:
    return [F.count("*").alias("sale_count"), F.sum("revenue").alias("revenue")]


def revenue_rollup(receipts: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Roll up a year's sales before and after discounts by restaurant, city, country and total."""
    rollup_cols = ("country", "city", "id")
    measures = ("sale_count", "gross", "revenue")
    restaurant_sales = (
        filter_sales(receipts.filter(in_year("date_time", year)))
        .groupBy(*rollup_cols)
        .agg(*_count_and_revenue(), F.sum("total_cost").alias("gross"))
    )
    level = (
        F.when(F.grouping("country") == 1, "total")
        .when(F.grouping("city") == 1, "country")
        .when(F.grouping("id") == 1, "city")
        .otherwise("restaurant")
    )
    return (
        restaurant_sales.rollup(*rollup_cols)
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in measures))
        .select("level", *rollup_cols, *measures)
    )


def top_restaurants_by_city(
    receipts: DataFrame, year: int = REPORT_YEAR, top_n: int = 3
) -> DataFrame:
    """Return each city's top restaurants by revenue, with their share of the city's revenue.

    Spark pushes the row number limit below the shuffle, so no task has to rank a whole city.
    """
    city_key = ["country", "city"]
    restaurant_sales = (
        filter_sales(
            receipts.filter(in_year("date_time", year) & all_not_null(*city_key, "id"))
        )
        .groupBy(*city_key, "id")
        .agg(*_count_and_revenue())
    )
    rank_window = Window.partitionBy(*city_key).orderBy(
        F.round("revenue", 2).desc(), "id"
    )
    ranked = restaurant_sales.withColumn("city_rank", F.row_number().over(rank_window))
    # Reference both measures here too, so the two branches reuse a single scan of the receipts.
    city_totals = restaurant_sales.groupBy(*city_key).agg(
        F.expr("sum(revenue) FILTER (WHERE sale_count > 0) AS city_revenue")
    )
    return (
        ranked.filter(F.col("city_rank") <= top_n)
        .join(city_totals, city_key)
        .withColumn("city_share", F.try_divide("revenue", "city_revenue"))
        .select(*city_key, "city_rank", "id", "sale_count", "revenue", "city_share")
    )


def franchise_monthly_share(receipts: DataFrame) -> DataFrame:
    """Compute each franchise's monthly revenue and market share per country.

    Also includes its revenue for the previous month and for the same month a year earlier.
    """
    monthly_sales = (
        filter_sales(
            receipts.filter(all_not_null("date_time", "country", "franchise_id"))
        )
        .groupBy(
            "country", "franchise_id", month_start("date_time").alias("month_start")
        )
        .agg(F.sum("revenue").alias("revenue"))
        .filter(all_not_null("month_start"))
    )
    markets = monthly_sales.groupBy("country", "month_start").agg(
        F.sum("revenue").alias("market")
    )
    month_window = Window.partitionBy("country", "franchise_id").orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    )
    return monthly_sales.join(markets, ["country", "month_start"]).select(
        *monthly_sales.columns,
        F.try_divide("revenue", "market").alias("country_share"),
        F.max("revenue")
        .over(month_window.rangeBetween(-1, -1))
        .alias("previous_month_revenue"),
        F.max("revenue")
        .over(month_window.rangeBetween(-12, -12))
        .alias("year_ago_revenue"),
    )


def rolling_sales(receipts: DataFrame) -> DataFrame:
    """Compute daily revenue per restaurant with rolling 7-day, 28-day and year-to-date totals."""
    daily_sales = (
        filter_sales(
            with_receipt_date(receipts.filter(all_not_null("id", "date_time")))
        )
        .groupBy("id", "date")
        .agg(*_count_and_revenue())
    )
    day_window = Window.partitionBy("id").orderBy("day_no")
    ytd_window = Window.partitionBy("id", F.year("date")).orderBy("day_no")
    return daily_sales.withColumn("day_no", F.unix_date("date")).select(
        *daily_sales.columns,
        F.sum("revenue").over(day_window.rangeBetween(-6, 0)).alias("revenue_7d"),
        F.sum("revenue").over(day_window.rangeBetween(-27, 0)).alias("revenue_28d"),
        F.sum("revenue").over(ytd_window).alias("revenue_ytd"),
    )


def discount_size_shift(receipts: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Summarise each franchise's discount cost and how often discounts lower the order size."""
    return (
        filter_sales(receipts.filter(in_year("date_time", year)))
        .groupBy(
            "franchise_id",
            order_size(items_count("total_cost")).alias("order_size"),
            order_size(items_count("revenue")).alias("real_order_size"),
        )
        .agg(
            F.count("*").alias("sale_count"),
            F.expr("count_if(discount > 0) AS discounted_count"),
            F.expr("sum(total_cost * discount) AS discount_amount"),
        )
    )
