"""Build the daily orders table used to train the demand models."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import all_not_null
from tillcast.functions.coordinates import is_plausible_position
from tillcast.functions.dates import has_valid_date
from tillcast.operators.preparation import (
    CELL_KEY,
    CELL_DAY_KEY,
    cell_temperatures,
    with_receipt_date,
    with_cell,
)


def trading_days(
    receipts: DataFrame,
    weather: DataFrame,
    through: date | None = None,
    closed_after_days: int | None = None,
) -> DataFrame:
    """Return ``id``, ``date``, ``orders`` and ``avg_tmpr_c`` for each day a restaurant was open.

    Dates run from the restaurant's first receipt to its last, extended to ``through`` if given.
    Days without receipts get 0 orders and a forward-filled location. Gaps between receipts longer
    than ``closed_after_days``, if set, are treated as closures and excluded. Receipts with invalid
    dates, such as those caused by a point-of-sale clock reset, are dropped.
    """
    valid_receipts = receipts.filter(all_not_null("id") & has_valid_date("date_time"))
    receipts_with_cell = with_cell(with_receipt_date(valid_receipts))
    daily_orders = (
        receipts_with_cell.groupBy("id", *CELL_DAY_KEY)
        .agg(
            F.count("*").alias("orders"),
            F.count_if(is_plausible_position()).alias("votes"),
        )
        .groupBy("id", "date")
        .agg(
            F.sum("orders").alias("orders"),
            F.max(F.struct("votes", *CELL_KEY)).alias("place"),
        )
    )
    days_to_next = F.datediff(
        F.lead("date").over(Window.partitionBy("id").orderBy("date")), "date"
    )
    days_to_end = (
        F.datediff(F.lit(through + timedelta(days=1)), "date") if through else F.lit(1)
    )
    stays_open = (
        F.lit(True)
        if closed_after_days is None
        else days_to_next <= closed_after_days + 1
    )
    span_days = F.when(days_to_next.isNull(), days_to_end).when(
        stays_open, days_to_next
    )
    return (
        daily_orders.withColumn("days", F.greatest(span_days, F.lit(1)))
        .selectExpr("*", "explode(sequence(0, days - 1)) AS later")
        .selectExpr(
            "id",
            "place.*",
            "date + later AS date",
            "if(later = 0, orders, 0) AS orders",
        )
        .join(cell_temperatures(weather), list(CELL_DAY_KEY), "left")
        .select("id", "date", "orders", "avg_tmpr_c")
    )
