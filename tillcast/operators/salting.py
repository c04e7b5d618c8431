"""Salted join for skewed many-to-many join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.functions import all_not_null
from tillcast.session import task_count
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import literal_table

# Use several slices (salt buckets) per task so that the load evens out under hash partitioning.
SLICES_PER_TASK = 4
MIN_PAIRS_PER_SLICE = 100_000


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    sorted_by: Sequence[str] = (),
    min_pairs_per_slice: int = MIN_PAIRS_PER_SLICE,
) -> DataFrame:
    """Run an inner or left join, salting skewed keys to balance output rows across tasks.

    Adaptive query execution detects skew by input size, so it misses a key whose few thousand rows
    on each side produce millions of output rows. This join counts the output rows per key first.
    For each skewed key, the larger side is split into slices (salt buckets) and the smaller side is
    replicated to every slice. The result is the same as that of a regular join.

    ``sorted_by`` lists non-null columns of ``left`` that the output will be sorted by within each
    task, as in a partitioned write. The join then sorts its inputs to produce that order, so Spark
    skips sorting the much larger output. Rows with equal values in those columns are colocated in
    as few tasks as load balancing allows, so the write opens few files.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', got {how!r}")
    keys = list(on)
    num_tasks = task_count(left.sparkSession)
    skewed_keys = _find_skewed_keys(
        left, right, keys, num_tasks * SLICES_PER_TASK, min_pairs_per_slice
    )
    if skewed_keys is None:
        return left.join(right, keys, how)

    salted_key = [*keys, "_salt"]
    salted_left = _with_salt(left, "left", keys, skewed_keys)
    salted_right = _with_salt(
        right.filter(all_not_null(*keys)), "right", keys, skewed_keys
    ).drop("_cut")
    salted_right = salted_right.withColumn("_hit", F.lit(True))
    if sorted_by:
        salted_left, salted_right = _assign_output_partitions(
            salted_left, salted_right, sorted_by, salted_key, min_pairs_per_slice
        )
        partition_cols = [*sorted_by, "_part"]
        salted_right = salted_right.repartition(num_tasks, *partition_cols).hint(
            "merge"
        )
        joined = salted_left.repartition(num_tasks, *partition_cols).join(
            salted_right, [*partition_cols, *salted_key], how
        )
    else:
        salted_right = salted_right.repartition(num_tasks, *salted_key)
        joined = salted_left.repartition(num_tasks, *salted_key).join(
            salted_right, salted_key, how
        )
    if how == "left":
        # A replicated left row always has a match, so drop copies whose right-side slice is empty.
        joined = joined.filter("_hit OR NOT _cut <=> 'right'")
    return joined.select(*dict.fromkeys([*keys, *left.columns, *right.columns]))


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, keys: list[str], num_slices: int, min_pairs: int
) -> DataFrame | None:
    """Return the skewed keys with their slice count (``_slices``) and side to split (``_cut``).

    Returns None if the join is too small to need salting. A key is skewed if it accounts for more
    than ``1 / num_slices`` of all row pairs, so there are fewer than ``num_slices`` skewed keys
    regardless of input size.
    """
    observation = Observation()
    top_keys = (
        left.select(*keys, F.lit(True).alias("_left"))
        .union(right.select(*keys, F.lit(False)))
        .groupBy(*keys)
        .agg(
            F.expr("count_if(_left) AS _lefts"),
            F.expr("count_if(NOT _left) AS _rights"),
        )
        .withColumn(
            "_rights", F.when(all_not_null(*keys), F.col("_rights")).otherwise(0)
        )
        .selectExpr("*", "double(_lefts) * _rights + _lefts + _rights AS _work")
        .observe(observation, F.sum("_work").alias("work"))
        .orderBy(F.desc("_work"))
        .take(num_slices)
    )
    if not top_keys or observation.get["work"] <= min_pairs:
        return None
    target_slice_size = max(observation.get["work"] / num_slices, min_pairs)
    skewed_keys = [
        {
            **{key: row[key] for key in keys},
            "_slices": math.ceil(row["_work"] / target_slice_size),
            "_cut": "left" if row["_lefts"] >= row["_rights"] else "right",
        }
        for row in top_keys
        if row["_work"] > target_slice_size
    ]
    schema = StructType([left.schema[key] for key in keys])
    schema = schema.add("_slices", "long").add("_cut", "string")
    return literal_table(left.sparkSession, skewed_keys, schema)


def _with_salt(
    df: DataFrame, side: str, keys: list[str], skewed_keys: DataFrame
) -> DataFrame:
    """Add a ``_salt`` column.

    A row with a skewed key gets one salt if its side is split, and is otherwise replicated for
    every salt.
    """
    # Hashing the partition id spreads duplicate rows and, unlike a random salt, is deterministic
    # across task retries.
    row_salt = F.pmod(F.xxhash64(*df.columns, F.spark_partition_id()), "_slices")
    salts = (
        f"CASE WHEN _slices IS NULL THEN array(0L) WHEN _cut = '{side}' THEN array(_own)"
        " ELSE sequence(0L, _slices - 1) END"
    )
    return (
        df.join(
            F.broadcast(skewed_keys), keys, "left"
        )  # fewer than SLICES_PER_TASK rows per task
        .withColumn("_own", row_salt)
        .selectExpr("*", f"explode_outer({salts}) AS _salt")
        .drop("_own", "_slices")
    )


def _assign_output_partitions(
    left: DataFrame,
    right: DataFrame,
    group_cols: Sequence[str],
    salted_key: list[str],
    min_pairs: int,
) -> tuple[DataFrame, DataFrame]:
    """Tag both sides with their output group (``group_cols``) and a partition in it (``_part``).

    Each partition is about the size of one slice. Right-side rows are replicated to every group in
    which they have a match.
    """
    # Materialize the left side: it is read twice, and each row must get the same salt both times.
    left = materialize(left)
    group_slice_key = [*group_cols, *salted_key]
    observation = Observation()
    right_counts = right.groupBy(salted_key).agg(F.count("*").alias("_rights"))
    output_sizes = materialize(
        left.groupBy(group_slice_key)
        .agg(F.count("*").alias("_lefts"))
        .join(right_counts, salted_key, "left")
        .select(
            *group_slice_key, F.expr("double(_lefts) * coalesce(_rights, 1) AS _work")
        )
        .withColumn(
            "_reached",
            F.sum("_work").over(Window.partitionBy(*group_cols).orderBy(salted_key)),
        )
        .observe(observation, F.coalesce(F.sum("_work"), F.lit(0.0)).alias("work"))
    )
    num_slices = task_count(left.sparkSession) * SLICES_PER_TASK
    target_size = max(observation.get["work"] / num_slices, min_pairs, 1)
    assignments = output_sizes.select(
        *group_slice_key,
        F.floor(F.expr("_reached - _work") / target_size).alias("_part"),
    )
    return left.join(assignments, group_slice_key, "left"), assignments.join(
        right.hint("merge"), salted_key
    )
