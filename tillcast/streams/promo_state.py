"""Per-restaurant promotion state, ordered by trading day rather than arrival time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.functions import all_not_null
from tillcast.functions.dates import week_start
from tillcast.functions.temperatures import PROMO_THRESHOLD_C
from tillcast.operators.promotion import with_promo
from tillcast.sources.files import write_marker_if_absent, read_marker
from tillcast.sources.partitioned import PartitionedTable
from tillcast.sources.scratch import held
from tillcast.sources.watched import StreamSource
from tillcast.streams.running import RunConfig, start_incremental_merge

_CURRENT_PROMO_SCHEMA = (
    "id string, date date, avg_tmpr_c double, promo_cold_drinks boolean, last_promo_date date,"
    " bucket int"
)
_DAYS_SCHEMA = (
    "id string, date date, promo_cold_drinks boolean, previous_date date, is_switch boolean,"
    " changed_in bigint, week date"
)
_DAY_STATE_COLUMNS = ("promo_cold_drinks", "previous_date", "is_switch")
_WEEK_INDEX_SCHEMA = "id string, weeks array<date>, bucket int"

# Default sizing for tables bucketed by id, applied to the restaurants in the first micro-batch.
RESTAURANTS_PER_BUCKET = 1000
MIN_BUCKETS = 16


def start_current_promo(
    feed: StreamSource,
    path: str,
    run: RunConfig,
    *,
    threshold_c: float = PROMO_THRESHOLD_C,
    buckets: int | None = None,
) -> StreamingQuery:
    """Maintain one row per restaurant: its latest day, that day's flag and its last promotion day.

    The table is hash-partitioned by id into ``buckets``, and each micro-batch rewrites only the
    affected buckets. The bucket count is fixed at table creation and stored with the table.
    """

    def get_latest_states(states_df: DataFrame) -> DataFrame:
        return (
            states_df.groupBy("id", "bucket")
            .agg(
                F.max(F.struct("date", "avg_tmpr_c", "promo_cold_drinks")).alias("day"),
                F.max("last_promo_date").alias("last_promo_date"),
            )
            .select("id", "day.*", "last_promo_date", "bucket")
        )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        states_df = with_promo(
            batch_df.filter(all_not_null("id", "date")), threshold_c
        ).withColumns(
            {
                "last_promo_date": F.when(F.col("promo_cold_drinks"), F.col("date")),
                "bucket": _resolve_bucket_column(batch_df, path, buckets),
            }
        )
        return get_latest_states(states_df)

    return start_incremental_merge(
        feed, path, "bucket", aggregate_batch, get_latest_states, run
    )


def read_current_promo(spark: SparkSession, path: str) -> DataFrame:
    """Read each restaurant's promotion state as of the latest micro-batch."""
    return (
        PartitionedTable(spark, path, "bucket")
        .read(_CURRENT_PROMO_SCHEMA)
        .drop("bucket")
    )


def start_promo_switches(
    feed: StreamSource,
    path: str,
    run: RunConfig,
    *,
    threshold_c: float = PROMO_THRESHOLD_C,
    buckets: int | None = None,
) -> StreamingQuery:
    """Maintain one row per restaurant and day, recording whether the promotion switched on or off.

    A late row can create, move or cancel a switch on its own day and on the next known day.
    An index, hash-partitioned by id into ``buckets``, lists each restaurant's weeks with data. A
    micro-batch therefore reads only its own weeks and the adjacent indexed weeks, and rewrites
    only those that change.
    """

    def upsert_batch(batch_id: int, batch_df: DataFrame) -> None:
        table = _days_table(batch_df.sparkSession, path)
        table.finish_pending_merge()
        flagged_df = with_promo(
            batch_df.filter(all_not_null("id", "date")), threshold_c
        )
        grouped = flagged_df.groupBy("id", "date", week_start("date").alias("week"))
        with (
            held(
                grouped.agg(F.max("promo_cold_drinks").alias("promo_cold_drinks"))
            ) as incoming_df,
            held(
                _index_and_get_adjacent_weeks(incoming_df, f"{path}/_weeks", buckets)
            ) as weeks_df,
        ):
            stored_df = table.read_partitions(
                table.partitions_of(weeks_df), _DAYS_SCHEMA
            )
            changes_df = _find_changed_days(
                incoming_df, stored_df.join(weeks_df, ["id", "week"], "semi")
            )
            metadata_columns = {
                "changed_in": F.lit(batch_id).cast("bigint"),
                "week": week_start("date"),
            }
            table.merge(
                changes_df.withColumns(metadata_columns),
                _get_latest_versions,
                change_id=batch_id,
            )

    return run.for_each_batch(upsert_batch, [feed], [path])


def read_promo_switches(spark: SparkSession, path: str) -> DataFrame:
    """Read the days the promotion switched on or off, with the restaurant's previous known day."""
    days_df = _days_table(spark, path).read(_DAYS_SCHEMA)
    return days_df.filter("is_switch").select(
        "id", "date", "promo_cold_drinks", "previous_date"
    )


def _resolve_bucket_column(
    batch_df: DataFrame, path: str, buckets: int | None
) -> Column:
    """Return the id bucket column for the table at ``path``. The first batch fixes the count."""
    spark = batch_df.sparkSession
    if read_marker(spark, path, "buckets") is None:
        restaurant_count = batch_df.agg(F.approx_count_distinct("id")).first()[0]
        default_buckets = max(restaurant_count // RESTAURANTS_PER_BUCKET, MIN_BUCKETS)
        write_marker_if_absent(spark, path, "buckets", buckets or default_buckets)
    return F.pmod(F.hash("id"), F.lit(int(read_marker(spark, path, "buckets"))))


def _index_and_get_adjacent_weeks(
    incoming_df: DataFrame, index_path: str, buckets: int | None
) -> DataFrame:
    """Add the incoming weeks to the index and return them with their adjacent indexed weeks."""

    def merge_week_lists(entries_df: DataFrame) -> DataFrame:
        weeks = F.sort_array(F.array_distinct(F.flatten(F.collect_list("weeks"))))
        return entries_df.groupBy("id", "bucket").agg(weeks.alias("weeks"))

    index = PartitionedTable(incoming_df.sparkSession, index_path, "bucket")
    index.finish_pending_merge()
    bucket = _resolve_bucket_column(incoming_df, index_path, buckets).alias("bucket")
    incoming_weeks_df = incoming_df.groupBy("id", bucket).agg(
        F.collect_set("week").alias("arriving")
    )
    affected_buckets = index.partitions_of(incoming_weeks_df)

    def join_indexed_weeks() -> DataFrame:
        return incoming_weeks_df.join(
            index.read_partitions(affected_buckets, _WEEK_INDEX_SCHEMA),
            ["id", "bucket"],
            "left",
        )

    unindexed_df = join_indexed_weeks().filter(
        "weeks IS NULL OR size(array_except(arriving, weeks)) > 0"
    )
    index.merge(
        unindexed_df.selectExpr("id", "arriving AS weeks", "bucket"), merge_week_lists
    )
    adjacent_weeks_sql = "transform(array(-2, -1, 0), n -> get(weeks, int(array_position(weeks, week)) + n))"
    return (
        join_indexed_weeks()
        .withColumn("week", F.explode("arriving"))
        .selectExpr("id", f"explode(array_compact({adjacent_weeks_sql})) AS week")
        .distinct()
    )


def _find_changed_days(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Recompute each incoming day and the next known day, and return the new or changed rows.

    ``stored_df`` must include the previous and next known day for each incoming day.
    """
    state = F.struct(*_DAY_STATE_COLUMNS)
    history_df = stored_df.select(
        "id", "date", "promo_cold_drinks", state.alias("stored")
    )
    window_spec = Window.partitionBy("id").orderBy("date")
    previous_flag = F.lag("promo_cold_drinks", default=False).over(window_spec)
    return (
        incoming_df.selectExpr("id", "date", "promo_cold_drinks", "true AS arrived")
        .unionByName(history_df, allowMissingColumns=True)
        .groupBy("id", "date")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("promo_cold_drinks", "stored", "arrived")
            )
        )
        .withColumns(
            {
                "previous_date": F.lag("date").over(window_spec),
                "is_switch": F.col("promo_cold_drinks") != previous_flag,
                "affected": F.col("arrived") | F.lag("arrived").over(window_spec),
            }
        )
        .filter(F.col("affected") & ~F.col("stored").eqNullSafe(state))
        .select("id", "date", *_DAY_STATE_COLUMNS)
    )


def _get_latest_versions(days: DataFrame) -> DataFrame:
    latest = F.max(F.struct("changed_in", *_DAY_STATE_COLUMNS)).alias("newest")
    return (
        days.groupBy("id", "date", "week")
        .agg(latest)
        .select("id", "date", "newest.*", "week")
    )


def _days_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, "week")
