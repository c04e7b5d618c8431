"""Forecast the probability that the next day is a promotion day."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.temperatures import PROMO_THRESHOLD_C
from tillcast.operators.preparation import CELL_KEY, cell_position, cell_temperatures
from tillcast.sources.scratch import materialize_counting

FIRST_PREDICTION_DAY = date(2022, 9, 1)

# Larger margins from the threshold add no information, so clip them to guard against bad readings.
DECISIVE_MARGIN_C = 12.0

# Lookback window in days for each feature, a rolling mean of the margin from the threshold.
FEATURE_WINDOW_DAYS = {"yesterday": 1, "last_days": 3, "last_weeks": 14}


def next_day_promo_forecast(
    weather: DataFrame,
    first_day: date = FIRST_PREDICTION_DAY,
    threshold_c: float = PROMO_THRESHOLD_C,
    max_margin_c: float = DECISIVE_MARGIN_C,
) -> DataFrame:
    """Predict the day-ahead probability of a hot day for each cell and date from ``first_day`` on.

    A single logistic regression for all cells is trained on the days before ``first_day``. It uses
    the previous day's temperature and recent rolling means to capture mean reversion. The margin
    from the threshold is clipped to +/- ``max_margin_c``.
    """
    cell_window = Window.partitionBy(*CELL_KEY).orderBy("day_no")
    raw_margin = F.col("avg_tmpr_c") - threshold_c
    margin = F.greatest(F.least(raw_margin, F.lit(max_margin_c)), F.lit(-max_margin_c))
    features = {
        name: F.avg("margin").over(cell_window.rangeBetween(-lookback_days, -1))
        for name, lookback_days in FEATURE_WINDOW_DAYS.items()
    }
    is_train = f"date < DATE '{first_day}'"
    features_df, num_crossings = materialize_counting(
        cell_temperatures(weather)
        .withColumns(
            {"day_no": F.unix_date("date"), "margin": margin, "is_hot": raw_margin > 0}
        )
        .withColumns(features)
        .filter("yesterday IS NOT NULL")
        .selectExpr(*CELL_KEY, "date", "is_hot", "yesterday > 0 AS was_hot", *features),
        f"{is_train} AND is_hot != was_hot",
    )
    # Fall back to a persistence forecast if the training data has no threshold crossings.
    probability = (
        _fitted_probability(features_df.filter(is_train))
        if num_crossings
        else F.col("was_hot")
    )
    return features_df.filter(f"NOT {is_train}").select(
        *cell_position(),
        F.col("date").alias("wthr_date"),
        "is_hot",
        "was_hot",
        probability.cast("double").alias("hot_probability"),
    )


def _fitted_probability(train_df: DataFrame) -> Column:
    examples = train_df.select(
        array_to_vector(F.array(*FEATURE_WINDOW_DAYS)).alias("features"),
        F.col("is_hot").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(examples)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(FEATURE_WINDOW_DAYS, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
