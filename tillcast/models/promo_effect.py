"""Regression discontinuity estimate of the promotion's causal effect.

Demand varies smoothly with temperature, while the promotion starts at a fixed threshold, so a
discontinuity in orders at that threshold can be attributed to the promotion. Restaurant-month fixed
effects control for size, location and season, and a separate temperature slope is fitted on each
side of the threshold.
"""

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import month_start
from tillcast.functions.temperatures import PROMO_THRESHOLD_C
from tillcast.models.trading_days import trading_days
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import literal_table

# Regressors, in order: treatment indicator, slope below the threshold, change in slope above it.
_REGRESSION_TERMS = {
    "jump": "double(excess > 0)",
    "slope": "excess",
    "bend": "greatest(excess, 0D)",
}
_Z_95 = NormalDist().inv_cdf(0.975)


def promo_causal_effect(
    receipts: DataFrame,
    weather: DataFrame,
    threshold_c: float = PROMO_THRESHOLD_C,
    bandwidth_c: float = 6.0,
    closed_after_days: int | None = None,
) -> DataFrame:
    """Estimate the promotion's ``uplift`` in orders, with robustness checks.

    The row with ``design`` "main" is the primary estimate and uses days within ``bandwidth_c`` of
    the threshold. "narrow" and "wide" halve and double the bandwidth and should give similar
    results. "placebo" uses a false threshold and should show no effect. ``uplift`` is a fraction of
    baseline orders; ``extra_orders`` applies it to the ``promo_days`` within the bandwidth.

    Standard errors are clustered by restaurant. Estimates are null if the data cannot identify the
    discontinuity separately from the slopes. All years are included. For ``closed_after_days`` see
    :func:`trading_days`.
    """
    designs = [
        ("main", threshold_c, bandwidth_c),
        ("narrow", threshold_c, bandwidth_c / 2),
        ("wide", threshold_c, bandwidth_c * 2),
        ("placebo", threshold_c - 1.5 * bandwidth_c, bandwidth_c),
    ]
    daily_orders = trading_days(receipts, weather, closed_after_days=closed_after_days)
    sample = materialize(
        _build_demeaned_sample(
            _with_baseline_orders(materialize(daily_orders)), designs
        )
    )

    fitted_sql = " + ".join(
        f"coefficients[{i}] * {term}" for i, term in enumerate(_REGRESSION_TERMS)
    )
    leverage_sql = " + ".join(
        f"jump_weights[{i}] * {term}" for i, term in enumerate(_REGRESSION_TERMS)
    )
    variance = F.expr("sum(pow(influence, 2)) * try_divide(count(*), count(*) - 1)")
    design_cols = ("design", "threshold_c", "bandwidth_c")
    estimates = (
        sample.join(
            F.broadcast(_fit_weighted_least_squares(sample)), "design", "left"
        )  # One row per design
        .groupBy(*design_cols, "id", F.expr("coefficients[0] AS uplift"))
        .agg(
            F.count("*").alias("days"),
            F.expr("count_if(excess > 0) AS promo_days"),
            F.expr("sum(if(excess > 0, usual, 0D)) AS usual_on_promo_days"),
            F.expr(
                f"sum(usual * ({leverage_sql}) * (relative - ({fitted_sql}))) AS influence"
            ),
        )
        .groupBy(*design_cols, "uplift")
        .agg(
            F.count("*").alias("restaurants"),
            F.sum("days").alias("restaurant_days"),
            F.sum("promo_days").alias("promo_days"),
            F.expr("uplift * sum(usual_on_promo_days) AS extra_orders"),
            F.sqrt(variance).alias("std_error"),
        )
    )
    return estimates.selectExpr(
        *design_cols,
        "restaurants",
        "restaurant_days",
        "promo_days",
        "uplift",
        "std_error",
        f"uplift - {_Z_95}D * std_error AS uplift_low",
        f"uplift + {_Z_95}D * std_error AS uplift_high",
        "extra_orders",
        "try_divide(extra_orders, promo_days) AS extra_orders_per_day",
    )


def _with_baseline_orders(df: DataFrame) -> DataFrame:
    """Add the baseline ``usual``: the restaurant's monthly mean times the global weekday factor."""
    df = df.withColumns({"month": month_start("date"), "weekday": F.weekday("date")})
    df = df.withColumn("mean", F.avg("orders").over(Window.partitionBy("id", "month")))
    weekday_factors = df.groupBy("weekday").agg(
        F.expr("try_divide(sum(orders), sum(mean)) AS factor")
    )
    return (
        df.join(F.broadcast(weekday_factors), "weekday")  # Only seven rows
        .withColumn("usual", F.expr("mean * factor"))
        .filter("usual > 0")
    )


def _build_demeaned_sample(
    df: DataFrame, designs: Sequence[tuple[str, float, float]]
) -> DataFrame:
    """Select the days within each design's bandwidth and demean each term by restaurant-month."""
    designs_sql = ", ".join(
        f"struct('{name}' AS design, {threshold}D AS threshold_c, {bandwidth}D AS bandwidth_c)"
        for name, threshold, bandwidth in designs
    )
    window_sql = "OVER (PARTITION BY id, month, design)"
    demeaned_exprs = [
        f"{expr} - sum(usual * {expr}) {window_sql} / sum(usual) {window_sql} AS {name}"
        for name, expr in {**_REGRESSION_TERMS, "relative": "(orders / usual)"}.items()
    ]
    return (
        df.selectExpr("*", f"inline(array({designs_sql}))")
        .withColumn("excess", F.expr("avg_tmpr_c - threshold_c"))
        .filter("abs(excess) <= bandwidth_c")
        .selectExpr(
            "design",
            "threshold_c",
            "bandwidth_c",
            "id",
            "excess",
            "usual",
            *demeaned_exprs,
        )
    )


def _fit_weighted_least_squares(sample: DataFrame) -> DataFrame:
    """Solve weighted least squares per design from a 3x4 moment matrix aggregated in Spark."""
    moments_sql = ", ".join(
        f"sum(usual * {a} * {b})"
        for a in _REGRESSION_TERMS
        for b in (*_REGRESSION_TERMS, "relative")
    )
    solutions = []
    for design, moments in (
        sample.groupBy("design").agg(F.expr(f"array({moments_sql})")).collect()
    ):
        moment_matrix = np.reshape(moments, (len(_REGRESSION_TERMS), -1))
        gram = moment_matrix[:, :-1]
        rhs = moment_matrix[:, -1]
        if np.linalg.eigvalsh(gram)[0] > 1e-9 * max(np.trace(gram), 1.0):
            inverse = np.linalg.inv(gram)
            fit = {
                "coefficients": (inverse @ rhs).tolist(),
                "jump_weights": inverse[0].tolist(),
            }
            solutions.append({"design": design, **fit})
    schema = "design string, coefficients array<double>, jump_weights array<double>"
    return literal_table(sample.sparkSession, solutions, schema)
