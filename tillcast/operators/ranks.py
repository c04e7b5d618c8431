"""Exact medians and percentiles for groups of any size."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEDIAN = Fraction(1, 2)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, Fraction],
    *,
    resolution: int = 32,
) -> DataFrame:
    """Compute ``row_count`` and exact nearest-rank quantiles per group.

    Quantile q of a group of n rows is its ceil(q*n)-th smallest value.

    Spark's exact percentile holds a whole group in one task's memory. This instead builds a
    histogram per group, finds the bucket containing each target rank, and sorts only that bucket's
    distinct values. A bucket's width is about ``1 / resolution`` of the magnitude of its values.
    Values must be finite; null keys are grouped like any other key.
    """
    # Make the bucket non-nullable: a null check on one of its two uses would prevent scan reuse.
    bucket_expr = f"coalesce(floor(signum(value) * log1p(abs(value)) * {resolution}), 0) AS bucket"
    value_counts = (
        df.groupBy(*keys, F.col(value_column).alias("value"))
        .agg(F.count("*").alias("copies"))
        .selectExpr(f"struct({', '.join(keys)}) AS key", bucket_expr, "value", "copies")
    )
    ranks = {
        name: f"((row_count * {q.numerator} + {q.denominator - 1}) DIV {q.denominator})"
        for name, q in quantiles.items()
    }
    contains_target_rank = " OR ".join(
        f"{rank} - below BETWEEN 1 AND inside" for rank in ranks.values()
    )
    group_window = Window.partitionBy("key")
    target_buckets = (
        value_counts.groupBy("key", "bucket")
        .agg(F.sum("copies").alias("inside"))
        .withColumns(
            {
                "row_count": F.sum("inside").over(group_window),
                "below": F.sum("inside").over(group_window.orderBy("bucket"))
                - F.col("inside"),
            }
        )
        .filter(contains_target_rank)
    )
    bucket_window = Window.partitionBy("key", "bucket").orderBy("value")
    return (
        value_counts.join(target_buckets, ["key", "bucket"])
        .withColumn("reached", F.col("below") + F.sum("copies").over(bucket_window))
        .groupBy("key", "row_count")
        .agg(
            *(
                F.expr(f"min(value) FILTER (WHERE reached >= {rank})").alias(name)
                for name, rank in ranks.items()
            )
        )
        .select("key.*", "row_count", *quantiles)
    )
