"""Multiplicative forecast of daily orders per restaurant: level, weekday and weather factors."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import in_date_range
from tillcast.models.trading_days import trading_days
from tillcast.operators.preparation import with_receipt_date
from tillcast.sources.scratch import materialize

FIRST_FORECAST_DAY = date(2023, 1, 1)

# Half-life of the exponential decay weights used to fit the level and the weather factor.
LEVEL_HALF_LIFE_DAYS = 28

# Order count at which a restaurant's weekday seasonality has the same weight as the global prior.
WEEKDAY_PRIOR_ORDERS = 50.0

# Temperature anomalies are clipped to this magnitude, as larger ones are mostly faulty readings.
MAX_ANOMALY_C = 10.0


def daily_orders_forecast(
    receipts: DataFrame,
    weather: DataFrame,
    first_day: date = FIRST_FORECAST_DAY,
    horizon_days: int = 14,
    *,
    max_anomaly_c: float = MAX_ANOMALY_C,
    closed_after_days: int | None = None,
) -> DataFrame:
    """Forecast daily orders for every restaurant active in the week before ``first_day``.

    The model is fitted on all earlier receipts and uses observed weather as a proxy for a weather
    forecast. For evaluation, each row includes the actual order count and a seasonal naive
    baseline: the count on the same weekday of the last training week. Temperature anomalies are
    clipped to +/- ``max_anomaly_c``. For ``closed_after_days`` see :func:`trading_days`.
    """
    end_date = first_day + timedelta(days=horizon_days)
    daily_orders = trading_days(
        receipts.filter(f"date_time < DATE '{first_day}'"),
        weather,
        through=end_date - timedelta(days=1),
        closed_after_days=closed_after_days,
    ).withColumns(
        {"age": F.datediff(F.lit(first_day), "date"), "weekday": F.weekday("date")}
    )
    fitted = materialize(
        _with_expected_orders(materialize(daily_orders), max_anomaly_c)
    )

    # Relative change in orders per degree, pooled over all restaurants.
    temperature_slope = fitted.filter("age > 0").selectExpr(
        "coalesce(try_divide(sum(recency * (orders - expected) * anomaly_c),"
        " sum(recency * expected * anomaly_c * anomaly_c)), 0D)"
    )
    weather_factor = F.greatest(
        1 + temperature_slope.scalar() * F.col("anomaly_c"), F.lit(0.0)
    )
    actuals = with_receipt_date(
        receipts.filter(in_date_range("date_time", first_day, end_date))
    )
    return (
        fitted.filter("age <= 0 AND is_active")
        .join(actuals.groupBy("id", "date").count(), ["id", "date"], "left")
        .select(
            "id",
            "date",
            (F.col("expected") * weather_factor).alias("predicted_orders"),
            F.expr("coalesce(count, 0) AS actual_orders"),
            "baseline_orders",
        )
    )


def _with_expected_orders(daily_orders: DataFrame, max_anomaly_c: float) -> DataFrame:
    """Add the ``expected`` orders at average temperature and the clipped temperature anomaly."""
    restaurant_window = Window.partitionBy("id")
    weekday_window = Window.partitionBy("id", "weekday")

    def window_sum(expression: str, window=restaurant_window) -> Column:
        return F.sum(F.expr(expression)).over(window)

    weighted_days = daily_orders.withColumns(
        {
            "recency": F.expr(
                f"if(age > 0, pow(0.5D, age / {LEVEL_HALF_LIFE_DAYS}), 0D)"
            ),
            "mean_orders": F.when(
                F.col("age") > 0, window_sum("orders") / window_sum("int(age > 0)")
            ),
        }
    )
    global_factors = weighted_days.groupBy("weekday").agg(
        F.expr(
            "(sum(orders) + 1) / (coalesce(sum(mean_orders), 0D) + 1) AS common_factor"
        )
    )
    weekday_factor = (
        window_sum("orders", weekday_window)
        + WEEKDAY_PRIOR_ORDERS * F.col("common_factor")
    ) / (window_sum("coalesce(mean_orders, 0D)", weekday_window) + WEEKDAY_PRIOR_ORDERS)
    level = window_sum("recency * orders") / window_sum("recency * weekday_factor")
    mean_c = F.try_divide(
        window_sum("recency * avg_tmpr_c"), window_sum("nvl2(avg_tmpr_c, recency, 0D)")
    )
    anomaly_c = F.coalesce(F.col("avg_tmpr_c") - mean_c, F.lit(0.0))
    return (
        weighted_days.join(F.broadcast(global_factors), "weekday")  # Only seven rows
        .withColumn("weekday_factor", weekday_factor)
        .withColumns(
            {
                "expected": level * F.col("weekday_factor"),
                "anomaly_c": F.signum(anomaly_c)
                * F.least(F.abs(anomaly_c), F.lit(max_anomaly_c)),
                "is_active": window_sum("if(age <= 7, orders, 0)") > 0,
                "baseline_orders": window_sum(
                    "if(age <= 7, orders, 0)", weekday_window
                ),
            }
        )
    )
