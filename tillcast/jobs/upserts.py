"""Initial loads and upserts for the current receipts and site temperatures tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import week_start
from tillcast.operators.corrections import (
    SITE_DAY_KEY,
    deduplicate_initial_receipts,
    deduplicate_initial_weather,
    latest_arrivals,
    latest_revisions,
    with_keys,
)
from tillcast.schemas import (
    CURRENT_RECEIPTS,
    LATE_RECEIPTS,
    RECEIPTS,
    SITE_TEMPERATURES,
)
from tillcast.sources.files import exists
from tillcast.sources.partitioned import PartitionedTable


def load_receipts(receipts: DataFrame, path: str, quarantine_path: str) -> None:
    """Run the initial load of the current receipts table, quarantining rows with a null id.

    Rerun an interrupted load to complete it.
    """
    table = _receipts_table(receipts.sparkSession, path)
    if exists(table.spark, quarantine_path) and not table.is_half_loaded():
        raise FileExistsError(f"{quarantine_path} is in use")
    current = deduplicate_initial_receipts(receipts).withColumn(
        "first_week", week_start("date_time")
    )
    initial_receipts = receipts.withColumn("arrival_no", F.lit(None).cast("bigint"))
    with table.first_load():
        table.replace_partitions(current)
        _get_null_id_receipts(initial_receipts).write.mode("overwrite").parquet(
            quarantine_path
        )


def merge_late_receipts(
    late_receipts: DataFrame, path: str, quarantine_path: str
) -> None:
    """Upsert late-arriving receipts, keeping the latest arrival for each receipt id.

    A receipt stays in its original week partition, even if a correction changes its date. The
    lookup reads only the key columns, and only partitions with changes are rewritten.
    Rows with a null receipt id are appended to the quarantine unless already present.
    """
    spark = late_receipts.sparkSession
    quarantined = spark.read.schema(LATE_RECEIPTS).parquet(quarantine_path)
    rejected = _get_null_id_receipts(late_receipts).join(
        quarantined, "arrival_no", "anti"
    )
    rejected.write.mode("append").parquet(quarantine_path)

    table = _receipts_table(spark, path)
    table.finish_pending_merge()
    arrivals = latest_arrivals(late_receipts.select(*RECEIPTS.names, "arrival_no"))
    existing = table.read(CURRENT_RECEIPTS).select("receipt_id", "origin", "first_week")
    matched = with_keys(existing, late_receipts, ("receipt_id",))
    changes = arrivals.join(matched, "receipt_id", "left").withColumns(
        {
            "origin": F.expr(
                "if(origin IN ('original', 'updated'), 'updated', 'inserted')"
            ),
            "first_week": F.when(F.isnull("origin"), week_start("date_time")).otherwise(
                F.col("first_week")
            ),
        }
    )
    table.merge(changes, latest_arrivals)


def read_current_receipts(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per receipt, with ``origin`` set to "original", "updated" or "inserted"."""
    return (
        _receipts_table(spark, path)
        .read(CURRENT_RECEIPTS)
        .select(*RECEIPTS.names, "origin")
    )


def load_site_temperatures(weather: DataFrame, path: str) -> None:
    """Run the initial load of the temperatures table, with one row per site and day."""
    site_days = _with_week(deduplicate_initial_weather(weather))
    _temperatures_table(weather.sparkSession, path).create(site_days)


def merge_weather_revisions(revisions: DataFrame, path: str) -> None:
    """Merge updates, inserts and withdrawals, rewriting only the affected week partitions."""

    def deduplicate(versions: DataFrame) -> DataFrame:
        return _with_week(latest_revisions(versions))

    _temperatures_table(revisions.sparkSession, path).merge(
        deduplicate(revisions), deduplicate
    )


def read_site_temperatures(spark: SparkSession, path: str) -> DataFrame:
    """Return the current, non-withdrawn temperatures, each with its revision id, if any."""
    temperatures = _temperatures_table(spark, path).read(SITE_TEMPERATURES)
    return temperatures.filter("NOT withdrawn").select(
        *SITE_DAY_KEY, "avg_tmpr_c", "revision_id"
    )


def _get_null_id_receipts(receipts: DataFrame) -> DataFrame:
    return receipts.filter("receipt_id IS NULL").select(*LATE_RECEIPTS.names)


def _with_week(site_days: DataFrame) -> DataFrame:
    return site_days.withColumn("week", week_start("wthr_date"))


def _receipts_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, "first_week")


def _temperatures_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, "week")
