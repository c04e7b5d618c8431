"""Order counts with the cold drinks flag, maintained from the receipt and weather streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.functions.dates import week_start
from tillcast.functions.orders import COUNT_COLUMNS, summed_size_counts
from tillcast.functions.temperatures import PROMO_THRESHOLD_C
from tillcast.operators.preparation import CELL_DAY_KEY
from tillcast.operators.promotion import with_promo
from tillcast.operators.report import (
    DEFAULT_RULES,
    MatchRules,
    count_pairs,
    count_sizes,
    count_warm_readings,
)
from tillcast.sources.partitioned import PartitionedTable
from tillcast.sources.scratch import held
from tillcast.sources.watched import StreamSource
from tillcast.streams.running import RunConfig

_REPORT_SCHEMA = (
    "id string, lat double, lng double, date date, avg_tmpr_c double, "
    + "".join(f"{name} bigint, " for name in COUNT_COLUMNS)
    + "promo_cold_drinks boolean"
)


def start_promo_report(
    receipts: StreamSource,
    weather: StreamSource,
    path: str,
    counts_path: str,
    run: RunConfig,
    rules: MatchRules = DEFAULT_RULES,
    *,
    threshold_c: float = PROMO_THRESHOLD_C,
) -> StreamingQuery:
    """Maintain one row per restaurant, cell, day and temperature at ``path``.

    Receipts and weather may arrive in either order. Both are counted by cell and day at
    ``counts_path``, which also retains unmatched counts. Each micro-batch is merged into the counts
    exactly once, and the report is recomputed for the affected weeks. Individual receipts are
    never stored.
    """

    def update_report(
        batch_id: int, new_receipts_df: DataFrame, new_weather_df: DataFrame
    ) -> None:
        spark = new_receipts_df.sparkSession
        counts_table = PartitionedTable(spark, counts_path, "week")
        incoming_df = count_sizes(
            rules.receipts(new_receipts_df), "id", *CELL_DAY_KEY
        ).unionByName(
            count_warm_readings(new_weather_df, rules), allowMissingColumns=True
        )
        with held(incoming_df.withColumn("week", week_start("date"))) as changes_df:
            counts_table.merge(changes_df, _sum_counts, change_id=batch_id)
            affected_df = counts_table.read_partitions(
                counts_table.partitions_of(changes_df), changes_df.schema
            )
        orders_df = affected_df.filter("readings IS NULL").select(
            "id", *CELL_DAY_KEY, *COUNT_COLUMNS
        )
        readings_df = affected_df.filter("readings > 0").select(
            *CELL_DAY_KEY, "avg_tmpr_c", "readings"
        )
        report_df = with_promo(
            count_pairs(orders_df, readings_df, ["id"], rules.places), threshold_c
        )
        _table(spark, path).replace_partitions(
            report_df.withColumn("week", week_start("date"))
        )

    return run.for_each_batch(update_report, [receipts, weather], [path, counts_path])


def read_promo_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the report as of the latest micro-batch."""
    return _table(spark, path).read(_REPORT_SCHEMA).drop("week")


def _sum_counts(tallies: DataFrame) -> DataFrame:
    """Sum counts by key. Only readings have a temperature, so they never group with orders."""
    grouped = tallies.groupBy("id", *CELL_DAY_KEY, "avg_tmpr_c", "week")
    return grouped.agg(*summed_size_counts(), F.sum("readings").alias("readings"))


def _table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, "week")
