"""Query plans for revenue and demand analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import demand, growth, revenue, sketches
from tillcast.sources.scratch import create_scratch_dir
from tillcast.sources.tables import read_table, read_tables


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up annual sales by restaurant, city and country, with a grand total."""
    return revenue.revenue_rollup(read_table(spark, data_dir, "receipts"))


def top_restaurants_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three restaurants by revenue in each city."""
    return revenue.top_restaurants_by_city(read_table(spark, data_dir, "receipts"))


def franchise_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each franchise's monthly revenue and country share with the prior month and year."""
    return revenue.franchise_monthly_share(read_table(spark, data_dir, "receipts"))


def like_for_like_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each franchise's monthly revenue change into openings, closures, traffic and spend."""
    return growth.like_for_like_sales(read_table(spark, data_dir, "receipts"))


def new_restaurant_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the change in orders near a new restaurant with the rest of its country."""
    return growth.new_restaurant_impact(read_table(spark, data_dir, "receipts"))


def rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per restaurant with 7-day, 28-day and year-to-date totals."""
    return revenue.rolling_sales(read_table(spark, data_dir, "receipts"))


def discount_size_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each franchise's discount cost and how often discounts lower the order size."""
    return revenue.discount_size_shift(read_table(spark, data_dir, "receipts"))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order counts and exact typical cost per franchise, weekday and hour."""
    return demand.weekday_hour_demand(read_table(spark, data_dir, "receipts"))


def popular_type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-to-day transitions in the most popular order size per franchise."""
    return demand.popular_type_transitions(read_table(spark, data_dir, "receipts"))


def daily_order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days with anomalous order counts for their weekday, including zero-order days."""
    return demand.daily_order_anomalies(read_table(spark, data_dir, "receipts"))


def order_mix_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each franchise's order size distribution per 5-degree temperature band."""
    return demand.order_mix_by_temperature(
        *read_tables(spark, data_dir, "receipts", "weather")
    )


def approx_distinct_receipts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly sketches, then estimate distinct receipts per franchise from them alone."""
    output = output or f"{create_scratch_dir(spark, 'sketches')}/monthly"
    sketches_df = sketches.monthly_receipt_sketches(
        read_table(spark, data_dir, "receipts")
    )
    sketches_df.write.parquet(output)
    return sketches.distinct_receipt_estimates(
        spark.read.schema(sketches_df.schema).parquet(output)
    )


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate cost percentiles per country."""
    return sketches.cost_quantiles(read_table(spark, data_dir, "receipts"))


def approx_busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid cells that account for at least 0.2% of all receipts with coordinates."""
    return sketches.busiest_cells(read_table(spark, data_dir, "receipts"))
