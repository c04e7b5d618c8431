"""Deduplication and merge rules for late-arriving receipts and weather revisions.

Each rule selects one version per key using a deterministic ordering, so it is idempotent and
independent of delivery order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import all_not_null
from tillcast.functions.coordinates import has_coordinates_in_range
from tillcast.functions.temperatures import (
    PROMO_THRESHOLD_C,
    is_plausible_temperature,
    promo_cold_drinks,
)
from tillcast.operators.preparation import (
    CELL_DAY_KEY,
    cell_position,
    with_weather_date,
    receipts_per_cell_day,
    with_cell,
)
from tillcast.operators.sieve import split_by_bloom_filter
from tillcast.schemas import RECEIPTS, WEATHER

SITE_DAY_KEY = ("lat", "lng", "wthr_date")


def top_row_per_key(
    rows: DataFrame, keys: tuple[str, ...], *order_cols: str
) -> DataFrame:
    """Return the first row per key, ordered by ``order_cols`` descending with nulls last.

    Spark keeps one row per key in each task before the shuffle, so hot keys do not cause skew.
    """
    window = Window.partitionBy(*keys).orderBy(
        *(F.desc_nulls_last(name) for name in order_cols)
    )
    return (
        rows.withColumn("_rank", F.row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def with_keys(rows: DataFrame, others: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Semi join ``rows`` to ``others``. A Bloom filter drops most non-matches before shuffling."""
    candidates, _ = split_by_bloom_filter(rows, others, keys)
    return candidates.join(others.select(*keys).distinct(), list(keys))


def without_keys(
    rows: DataFrame,
    others: DataFrame,
    keys: tuple[str, ...],
    regroup_by: str | None = None,
) -> DataFrame:
    """Anti join ``rows`` to ``others``, using a Bloom filter to avoid shuffling most non-matches.

    Rows with null keys are never shuffled. The few unmatched rows that are shuffled are
    rebalanced by the ``regroup_by`` column, if given.
    """
    candidates, non_candidates = split_by_bloom_filter(rows, others, keys)
    other_keys = others.select(*keys).distinct().withColumn("_known", F.lit(True))
    unmatched = (
        candidates.join(other_keys, list(keys), "left")
        .filter("_known IS NULL")
        .drop("_known")
    )
    return non_candidates.unionByName(
        unmatched.hint("rebalance", regroup_by) if regroup_by else unmatched
    )


def deduplicate_initial_receipts(receipts: DataFrame) -> DataFrame:
    """Keep the latest row per receipt ID, breaking ties by highest cost. ``arrival_no`` is null."""
    order_cols = ("date_time", "total_cost", "discount", "id")
    tiebreak_cols = [
        name for name in RECEIPTS.names if name not in (*order_cols, "receipt_id")
    ]
    valid_receipts = receipts.filter(all_not_null("receipt_id")).select(*RECEIPTS.names)
    return top_row_per_key(
        valid_receipts, ("receipt_id",), *order_cols, *tiebreak_cols
    ).selectExpr("*", "bigint(NULL) AS arrival_no", "'original' AS origin")


def latest_arrivals(versions: DataFrame) -> DataFrame:
    """Return the latest version of each receipt by arrival order."""
    valid_versions = versions.filter(all_not_null("receipt_id"))
    return top_row_per_key(valid_versions, ("receipt_id",), "arrival_no")


def deduplicate_initial_weather(weather: DataFrame) -> DataFrame:
    """Return the highest plausible temperature per site and day, with default revision columns."""
    plausible_temperature = F.when(is_plausible_temperature(), F.col("avg_tmpr_c"))
    return (
        weather.filter(has_coordinates_in_range() & all_not_null("wthr_date"))
        .groupBy(*SITE_DAY_KEY)
        .agg(F.max(plausible_temperature).alias("avg_tmpr_c"))
        .selectExpr(
            "*",
            "bigint(NULL) AS revision_id",
            "CAST(NULL AS TIMESTAMP_NTZ) AS issued_at",
            "false AS withdrawn",
        )
    )


def latest_revisions(versions: DataFrame) -> DataFrame:
    """Return the most recently issued revision for each site and day.

    Withdrawals are kept as tombstones, so a late-arriving older revision cannot undo them.
    """
    valid_versions = versions.filter(
        has_coordinates_in_range() & all_not_null("wthr_date")
    ).select(*SITE_DAY_KEY, "avg_tmpr_c", "revision_id", "issued_at", "withdrawn")
    return top_row_per_key(valid_versions, SITE_DAY_KEY, "issued_at", "revision_id")


def apply_weather_revisions(weather: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert the latest revision per site and day into ``weather``, dropping withdrawn readings."""
    latest = top_row_per_key(revisions, SITE_DAY_KEY, "issued_at", "revision_id")
    upserts = latest.filter("NOT withdrawn").select(*WEATHER.names)
    return without_keys(weather, revisions, SITE_DAY_KEY).unionByName(upserts)


def promo_restatements(
    receipts: DataFrame,
    weather: DataFrame,
    revisions: DataFrame,
    threshold_c: float = PROMO_THRESHOLD_C,
) -> DataFrame:
    """Return the restaurant days whose promotion flag changes once the revisions are applied."""
    original_weather = deduplicate_initial_weather(weather).selectExpr(
        *SITE_DAY_KEY, "avg_tmpr_c AS old_tmpr_c"
    )
    revised_temperature = F.when(F.isnull("revision_id"), F.col("old_tmpr_c")).when(
        ~F.col("withdrawn") & is_plausible_temperature(), F.col("avg_tmpr_c")
    )
    site_days = original_weather.join(
        latest_revisions(revisions), list(SITE_DAY_KEY), "full"
    )
    promo_changes = (
        with_cell(with_weather_date(site_days))
        .groupBy(*CELL_DAY_KEY)
        .agg(
            F.max("old_tmpr_c").alias("old_tmpr_c"),
            F.max(revised_temperature).alias("new_tmpr_c"),
        )
        .withColumn("promo_cold_drinks", promo_cold_drinks("new_tmpr_c", threshold_c))
        .filter(
            F.col("promo_cold_drinks") != promo_cold_drinks("old_tmpr_c", threshold_c)
        )
    )
    return (
        receipts_per_cell_day(receipts.filter(all_not_null("id")), "id")
        .join(promo_changes, list(CELL_DAY_KEY))
        .select(
            "id",
            *cell_position(),
            "date",
            "old_tmpr_c",
            "new_tmpr_c",
            "promo_cold_drinks",
            "receipt_rows",
        )
    )
