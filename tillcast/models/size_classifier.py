"""Predict order size from location, time and weather.

Order sizes are cost buckets, and effects on cost are multiplicative. The model is therefore
additive in log cost: a global intercept plus effects for franchise, hour, temperature band and
restaurant. Effects are pooled, so a dinner-time effect learned in one franchise applies to all.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions import all_not_null
from tillcast.functions.orders import (
    ERRONEOUS,
    MIN_ITEMS_BY_SIZE,
    items_count,
    order_size,
)
from tillcast.operators.hot_keys import lookup_join
from tillcast.operators.preparation import (
    CELL_DAY_KEY,
    cell_temperatures,
    with_receipt_date,
    with_cell,
    with_order_size,
)
from tillcast.sources.scratch import materialize

FIRST_PREDICTION_DAY = date(2022, 12, 1)
TEMPERATURE_BAND_C = 10

# Training costs are clipped to this range so that a mistyped amount cannot distort an effect.
TRAINING_COST_RANGE = (1.0, 1000.0)

# Effects in fitting order, each with its prior strength: the order count giving 50% shrinkage.
EFFECT_PRIORS = {"franchise_id": 1.0, "hour": 20.0, "band": 200.0, "id": 20.0}


def order_size_predictions(
    receipts: DataFrame,
    weather: DataFrame,
    first_day: date = FIRST_PREDICTION_DAY,
    learnt_cost_range: tuple[float, float] = TRAINING_COST_RANGE,
) -> DataFrame:
    """Train on orders before ``first_day`` and return predicted and actual sizes for the rest.

    Null or unseen feature values contribute no effect. Training costs are clipped to
    ``learnt_cost_range``. Each distinct feature combination is scored once, and the predictions
    are joined back to the receipts.
    """
    orders = (
        with_cell(
            with_order_size(
                with_receipt_date(receipts.filter(all_not_null("date_time")))
            )
        )
        .filter(F.col("order_size") != ERRONEOUS)
        .withColumn("hour", F.hour("date_time"))
    )
    bands = cell_temperatures(weather).select(
        *CELL_DAY_KEY, F.floor(F.col("avg_tmpr_c") / TEMPERATURE_BAND_C).alias("band")
    )
    is_train = F.col("date_time") < first_day.isoformat()
    train_bands = bands.filter(F.col("date") < first_day)
    intercept, effects = _fit(orders.filter(is_train), train_bands, learnt_cost_range)

    # Use a struct as the join key so that the join is null-safe on every field.
    feature_key = F.struct("franchise_id", "id", "hour", *CELL_DAY_KEY).alias(
        "situation"
    )
    test_orders = orders.filter(~is_train).select(
        "receipt_id", "id", "date_time", "order_size", feature_key
    )
    scored = (
        test_orders.select("situation")
        .distinct()
        .select("situation", "situation.*", F.lit(intercept).alias("fitted"))
        .join(bands.filter(F.col("date") >= first_day), list(CELL_DAY_KEY), "left")
    )
    for feature, effect_df in effects.items():
        scored = _add_effect(scored, feature, effect_df)
    num_items = F.coalesce(
        items_count(F.exp("fitted")), F.lit(max(MIN_ITEMS_BY_SIZE.values()))
    )
    predictions = materialize(
        scored.select("situation", order_size(num_items).alias("predicted_size"))
    )
    return lookup_join(test_orders, predictions, ["situation"], "inner").drop(
        "situation"
    )


def _fit(
    orders: DataFrame, bands: DataFrame, cost_range: tuple[float, float]
) -> tuple[float, dict[str, DataFrame]]:
    """Return the intercept and one table per effect, fitted sequentially on the residuals."""
    min_cost, max_cost = cost_range
    group_stats = materialize(
        orders.groupBy("franchise_id", "id", "hour", *CELL_DAY_KEY)
        .agg(
            F.count("*").alias("orders"),
            F.expr(
                f"sum(ln(least(greatest(total_cost, {min_cost}D), {max_cost}D))) AS log_costs"
            ),
        )
        .join(bands, list(CELL_DAY_KEY), "left")
        .groupBy(*EFFECT_PRIORS)
        .agg(F.sum("orders").alias("orders"), F.sum("log_costs").alias("log_costs"))
    )
    intercept = group_stats.selectExpr(
        "coalesce(sum(log_costs) / sum(orders), 0D)"
    ).first()[0]
    group_stats = group_stats.withColumn("fitted", F.lit(intercept))
    effects = {}
    for feature, prior in EFFECT_PRIORS.items():
        shrunk_mean = (
            f"sum(log_costs - orders * fitted) / (sum(orders) + {prior}D) AS effect"
        )
        effects[feature] = materialize(
            group_stats.groupBy(feature).agg(F.expr(shrunk_mean))
        )
        group_stats = _add_effect(group_stats, feature, effects[feature])
    return intercept, effects


def _add_effect(df: DataFrame, feature: str, effect_df: DataFrame) -> DataFrame:
    joined = df.join(effect_df, feature, "left")
    return joined.withColumn("fitted", F.expr("fitted + coalesce(effect, 0D)")).drop(
        "effect"
    )
