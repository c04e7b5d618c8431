"""Skew-aware group aggregates and lookup joins.

Hot keys that would overload a task are detected first. Their rows use a broadcast join to avoid
the shuffle; all other rows are shuffled as usual. The choice of hot keys affects only the query
plan, never the result. Inputs are scanned more than once, so pass materialized DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.session import task_count

# A key is hot once it holds about a quarter of the average number of rows per task.
SHARES_PER_TASK = 4
# Expected sample count for a key at the hot threshold. Gives size estimates within about 10%.
SAMPLES_PER_SHARE = 100


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to every row, equivalent to a window partitioned by ``keys``."""
    window = Window.partitionBy(*keys)
    window_exprs = {name: expr.over(window) for name, expr in aggregates.items()}
    is_hot_key = _build_hot_key_predicate(df, keys)
    if is_hot_key is None:
        return df.withColumns(window_exprs)
    hot_rows = df.filter(is_hot_key).withColumn("_key", F.struct(*keys))
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    hot_key_totals = hot_rows.groupBy("_key").agg(F.struct(*agg_exprs).alias("_totals"))
    hot_joined = hot_rows.join(
        F.broadcast(hot_key_totals), "_key"
    )  # broadcasts one row per hot key
    hot_joined = hot_joined.withColumns(
        {name: F.col("_totals")[name] for name in aggregates}
    )
    return (
        df.filter(~is_hot_key)
        .withColumns(window_exprs)
        .unionByName(hot_joined.drop("_key", "_totals"))
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Inner or left join ``df`` to a lookup table, using a broadcast join for hot keys.

    ``lookup`` must have one row per key, and the join key types must match on both sides.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup join is 'inner' or 'left', got {how!r}")
    keys = list(keys)
    if df.select(keys).dtypes != lookup.select(keys).dtypes:
        raise ValueError(f"the two sides differ in the types of {keys}")
    is_hot_key = _build_hot_key_predicate(df, keys)
    if is_hot_key is None:
        return df.join(lookup, keys, how)
    hot_joined = df.filter(is_hot_key).join(
        F.broadcast(lookup.filter(is_hot_key)), keys, how
    )  # broadcasts one row per hot key
    return df.filter(~is_hot_key).join(lookup, keys, how).unionByName(hot_joined)


def _build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys found by sampling, or None if there are none.

    At most ``SHARES_PER_TASK`` keys are selected per task.
    """
    max_hot_keys = task_count(df.sparkSession) * SHARES_PER_TASK
    sample_fraction = min(1.0, SAMPLES_PER_SHARE * max_hot_keys / max(df.count(), 1))
    key_hash = F.xxhash64(*keys)
    sample_counts = (
        df.select(key_hash.alias("key"))
        .sample(sample_fraction, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys = (
        sample_counts.filter(F.col("count") >= SAMPLES_PER_SHARE)
        .orderBy(F.desc("count"))
        .take(max_hot_keys)
    )
    return key_hash.isin([row["key"] for row in hot_keys]) if hot_keys else None
