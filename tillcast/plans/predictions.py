"""Fitted models, forecasts and scores."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.models import (
    orders_forecast,
    promo_effect,
    promo_forecast,
    segments,
    size_classifier,
    suspicion,
    temperature_response,
    trial_controls,
)
from tillcast.sources.tables import read_table, read_tables


def franchise_temperature_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in a restaurant's daily orders per degree, for each franchise."""
    receipts, weather = read_tables(spark, data_dir, "receipts", "weather")
    return temperature_response.franchise_temperature_response(receipts, weather)


def daily_orders_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two weeks of daily orders per active restaurant, with actuals and a baseline."""
    receipts, weather = read_tables(spark, data_dir, "receipts", "weather")
    return orders_forecast.daily_orders_forecast(receipts, weather)


def order_size_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual size of each order placed after the training period."""
    receipts, weather = read_tables(spark, data_dir, "receipts", "weather")
    return size_classifier.order_size_predictions(receipts, weather)


def next_day_promo_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the probability that the next day is hot enough for the promotion."""
    return promo_forecast.next_day_promo_forecast(
        read_table(spark, data_dir, "weather")
    )


def restaurant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster restaurants into four segments by their order size distribution."""
    return segments.restaurant_segments(read_table(spark, data_dir, "receipts"))


def promo_causal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the promotion's order uplift, controlling for temperature, season and restaurant."""
    return promo_effect.promo_causal_effect(
        *read_tables(spark, data_dir, "receipts", "weather")
    )


def promo_trial_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each restaurant to five promotion trial controls with a similar weekly pattern."""
    return trial_controls.promo_trial_controls(read_table(spark, data_dir, "receipts"))


def suspicious_receipt_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each receipt for a cost, refund, discount or hour anomalous for its restaurant."""
    return suspicion.suspicious_receipt_scores(read_table(spark, data_dir, "receipts"))
