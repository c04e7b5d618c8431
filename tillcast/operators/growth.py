"""Sales impact of restaurant openings and closures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import all_not_null
from tillcast.functions.coordinates import is_plausible_position
from tillcast.functions.dates import has_valid_date, month_start
from tillcast.operators.preparation import with_receipt_date, filter_sales
from tillcast.operators.proximity import join_within_radius
from tillcast.sources.scratch import materialize

_DETAIL_COLUMNS = ("franchise_id", "country", "lat", "lng")


def like_for_like_sales(receipts: DataFrame) -> DataFrame:
    """Decompose each franchise's month-over-month revenue change into its drivers.

    A restaurant is retained (``kept_*``) if it has sales for the franchise in both months, and
    otherwise gained or lost. For retained restaurants, ``traffic_index`` is the revenue ratio with
    average order value held at the previous month's level, and ``spend_index`` is the remaining
    factor. Their product is the like-for-like change.
    """
    franchise_month_keys = ("franchise_id", "month_start")
    monthly_sales = materialize(
        filter_sales(receipts.filter(all_not_null("franchise_id", "id", "date_time")))
        .groupBy("franchise_id", "id", month_start("date_time").alias("month_start"))
        .agg(F.count("*").alias("sales"), F.sum("revenue").alias("revenue"))
    )
    previous_month_sales = monthly_sales.withColumn(
        "month_start", F.add_months("month_start", 1)
    ).withColumnsRenamed({"sales": "earlier_sales", "revenue": "earlier_revenue"})
    is_retained = "sales > 0 AND earlier_sales > 0"
    is_gained = "earlier_sales IS NULL"
    is_lost = "sales IS NULL"

    def sum_if(value_expr: str, condition: str) -> Column:
        return F.expr(f"sum(if({condition}, {value_expr}, 0D))")

    return (
        monthly_sales.join(previous_month_sales, [*franchise_month_keys, "id"], "full")
        .filter(
            F.col("month_start") <= monthly_sales.agg(F.max("month_start")).scalar()
        )
        .groupBy(*franchise_month_keys)
        .agg(
            F.expr(f"count_if({is_retained}) AS kept_count"),
            F.expr(f"count_if({is_gained}) AS gained_count"),
            F.expr(f"count_if({is_lost}) AS lost_count"),
            sum_if("revenue", is_retained).alias("kept_revenue"),
            sum_if("revenue", is_gained).alias("gained_revenue"),
            sum_if("earlier_revenue", is_retained).alias("kept_previous_revenue"),
            sum_if("earlier_revenue", is_lost).alias("lost_revenue"),
            sum_if("sales * (earlier_revenue / earlier_sales)", is_retained).alias(
                "at_old_spend"
            ),
        )
        .withColumn(
            "traffic_index", F.try_divide("at_old_spend", "kept_previous_revenue")
        )
        .withColumn("spend_index", F.try_divide("kept_revenue", "at_old_spend"))
        .drop("at_old_spend")
    )


def new_restaurant_impact(
    receipts: DataFrame, radius_m: int = 1000, window_days: int = 28
) -> DataFrame:
    """Compare nearby order volume in the ``window_days`` before and after each restaurant opens.

    The after period includes the opening day. Only established restaurants, whose trading spans
    both periods, are counted: those within ``radius_m`` are neighbours, and the rest of the country
    is the control group. ``impact`` is the neighbours' after/before ratio divided by the control
    group's. Openings with no neighbours are excluded.

    Control totals are the country's totals for the opening date minus the neighbours, which
    avoids joining each new restaurant to every control.
    """
    has_required_fields = (
        all_not_null("id", "franchise_id", "country") & is_plausible_position()
    )
    valid_receipts = with_receipt_date(
        receipts.filter(has_required_fields & has_valid_date("date_time"))
    )
    daily_orders = materialize(
        valid_receipts.groupBy("id", *_DETAIL_COLUMNS, "date").count()
    )
    restaurants = materialize(
        daily_orders.groupBy("id", *_DETAIL_COLUMNS)
        .agg((-F.sum("count")).alias("rarity"), F.min("date").alias("opened_on"))
        .groupBy("id")
        .agg(
            F.min(F.struct("rarity", *_DETAIL_COLUMNS)).alias("usual"),
            F.min("opened_on").alias("day"),
        )
        .select("id", "day", *(f"usual.{name}" for name in _DETAIL_COLUMNS))
    )
    order_sums = [F.sum(period).alias(period) for period in ("before", "after")]
    # Aggregate restaurants with the same franchise and location into one row per day.
    established = materialize(
        _sum_orders_before_and_after(daily_orders, window_days)
        .join(restaurants.select("day").distinct(), "day", "semi")
        .join(restaurants.drop("day"), "id")
        .groupBy(
            "day", *(F.col(name).alias(f"other_{name}") for name in _DETAIL_COLUMNS)
        )
        .agg(F.count("*").alias("ids"), *order_sums)
    )
    country_totals = established.groupBy(
        "day", F.col("other_country").alias("country")
    ).agg(*order_sums)
    return (
        join_within_radius(restaurants, established, radius_m, on=["day"])
        .groupBy("id", "day", "country")
        .agg(
            F.sum("ids").alias("neighbours"),
            F.expr("sum(if(other_franchise_id = franchise_id, ids, 0)) AS siblings"),
            F.sum("before").alias("orders_before"),
            F.sum("after").alias("orders_after"),
            F.expr("sum(if(other_country = country, before, 0)) AS inland_before"),
            F.expr("sum(if(other_country = country, after, 0)) AS inland_after"),
        )
        .join(materialize(country_totals), ["day", "country"], "left")
        .selectExpr(
            *(
                "id",
                "day AS opened_on",
                "neighbours",
                "siblings",
                "orders_before",
                "orders_after",
            ),
            "coalesce(before, 0) - inland_before AS control_before",
            "coalesce(after, 0) - inland_after AS control_after",
            "try_divide(try_divide(orders_after, orders_before),"
            " try_divide(control_after, control_before)) AS impact",
        )
    )


def _sum_orders_before_and_after(
    daily_orders: DataFrame, window_days: int
) -> DataFrame:
    """Compute rolling order totals ``before`` and ``after`` each ``day``, per restaurant.

    Only days where the restaurant's trading history covers both windows are kept.
    """
    date_window = Window.partitionBy("id").orderBy("day")
    fill_end_date = F.coalesce(F.date_sub(F.lead("day").over(date_window), 1), "day")
    zero_filled_orders = (
        daily_orders.groupBy("id", F.col("date").alias("day"))
        .agg(F.sum("count").alias("orders"))
        .withColumn("until", fill_end_date)
        .selectExpr(
            "id", "orders", "day", "explode(sequence(0, datediff(until, day))) AS later"
        )
        .selectExpr("id", "day + later AS day", "if(later = 0, orders, 0) AS orders")
    )
    return zero_filled_orders.select(
        "id",
        "day",
        F.sum("orders").over(date_window.rowsBetween(-window_days, -1)).alias("before"),
        F.sum("orders")
        .over(date_window.rowsBetween(0, window_days - 1))
        .alias("after"),
        F.count("*")
        .over(date_window.rowsBetween(-window_days, window_days - 1))
        .alias("days_open"),
    ).filter(F.col("days_open") == 2 * window_days)
