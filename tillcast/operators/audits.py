"""Audits of receipts dropped or double-counted by the report's weather join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.coordinates import grid_index, has_coordinates
from tillcast.functions.dates import REPORT_YEAR, in_year
from tillcast.functions.temperatures import is_above_threshold
from tillcast.operators.preparation import (
    CELL_KEY,
    CELL_DAY_KEY,
    cell_position,
    with_receipt_date,
    drop_missing_coordinates,
    filter_receipts_by_year,
    filter_weather_by_year,
    with_cell,
)
from tillcast.operators.report import DEFAULT_RULES, MatchRules
from tillcast.session import scale_shuffle_partitions
from tillcast.sources.scratch import materialize

FUNNEL_OUTCOMES = (
    "no_date",
    "other_year",
    "no_location",
    "no_weather",
    "not_warm",
    "reported",
)


def report_drop_funnel(
    receipts: DataFrame, weather: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Count, per restaurant, the receipts that reach the report and those dropped at each step."""
    receipts_with_cell = with_cell(with_receipt_date(receipts), rules.places)
    daily_receipts = receipts_with_cell.groupBy("id", *CELL_DAY_KEY).count()
    daily_weather = (
        rules.readings(weather)
        .groupBy(*CELL_DAY_KEY)
        .agg(F.count_if(is_above_threshold(rules.above_c)).alias("warm_readings"))
    )
    outcome = (
        F.when(F.isnull("date"), "no_date")
        .when(~in_year("date", rules.year), "other_year")
        .when(~has_coordinates(*CELL_KEY), "no_location")
        .when(F.isnull("warm_readings"), "no_weather")
        .when(F.col("warm_readings") == 0, "not_warm")
        .otherwise("reported")
    )
    return (
        daily_receipts.join(daily_weather, list(CELL_DAY_KEY), "left")
        .withColumn("fate", outcome)
        .groupBy("id")
        .agg(
            *(
                F.expr(f"sum(if(fate = '{name}', count, 0)) AS {name}")
                for name in FUNNEL_OUTCOMES
            )
        )
    )


def weather_fanout_audit(
    receipts: DataFrame, weather: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Return the grid cells and dates where join fan-out inflates order counts, with the excess."""
    duplicate_readings = (
        rules.warm_readings(weather)
        .groupBy(*CELL_DAY_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("avg_tmpr_c").alias("temperatures"),
        )
        .filter("readings > 1")
    )
    receipt_counts = (
        rules.receipts(receipts)
        .groupBy(*CELL_DAY_KEY)
        .agg(F.count("*").alias("receipt_rows"))
    )
    return receipt_counts.join(duplicate_readings, list(CELL_DAY_KEY)).select(
        *cell_position(rules.places),
        "date",
        "readings",
        "temperatures",
        "receipt_rows",
        F.expr("receipt_rows * (readings - 1) AS excess_orders"),
    )


def grid_precision_match_rates(
    receipts: DataFrame,
    weather: DataFrame,
    year: int = REPORT_YEAR,
    precisions: Sequence[int] = range(5),
) -> DataFrame:
    """Count matched receipts and receipt-weather pairs at each grid precision (decimal places)."""
    cells = F.array(
        *(
            F.struct(
                F.lit(precision).alias("places"),
                grid_index("lat", precision).alias("cell_lat"),
                grid_index("lng", precision).alias("cell_lng"),
            )
            for precision in precisions
        )
    )
    # Union the inputs and count them in one aggregation to avoid a join per precision.
    combined = (
        filter_receipts_by_year(receipts, year)
        .selectExpr("lat", "lng", "date", "1 AS receipts", "0 AS readings")
        .union(
            filter_weather_by_year(weather, year).selectExpr(
                "lat", "lng", "date", "0", "1"
            )
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("receipts", "readings")]
    match_counts = (
        drop_missing_coordinates(combined)
        .groupBy("lat", "lng", "date")
        .agg(*sum_exprs)
        .select(F.inline(cells), "date", "receipts", "readings")
        .groupBy("places", *CELL_DAY_KEY)
        .agg(*sum_exprs)
        .groupBy("places")
        .agg(
            F.expr("sum(receipts) AS receipt_rows"),
            F.expr("sum(receipts) FILTER (WHERE readings > 0) AS matched_rows"),
            F.expr("sum(receipts) FILTER (WHERE readings > 1) AS multi_matched_rows"),
            F.expr("sum(receipts * readings) AS pairs"),
        )
    )
    # Each row can create one group per precision, so size the shuffle for that worst case.
    with scale_shuffle_partitions(
        receipts.sparkSession, combined.count() * len(precisions)
    ):
        match_counts = materialize(match_counts)
    all_precisions = receipts.sparkSession.tvf.explode(F.lit(list(precisions))).toDF(
        "places"
    )
    return all_precisions.join(match_counts, "places", "left").fillna(0)
