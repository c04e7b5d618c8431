"""Approximate aggregations using fixed-size sketches, which merge map-side regardless of skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions import all_not_null
from tillcast.functions.dates import REPORT_YEAR, in_year, month_start
from tillcast.functions.orders import has_valid_cost
from tillcast.operators.preparation import (
    CELL_KEY,
    cell_position,
    drop_missing_coordinates,
    with_cell,
)
from tillcast.session import task_count

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard deviations away.
SKETCH_LOG_REGISTERS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def monthly_receipt_sketches(receipts: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog ``sketch`` of receipt ids per franchise and month."""
    return (
        receipts.filter(all_not_null("franchise_id", "receipt_id", "date_time"))
        .groupBy("franchise_id", month_start("date_time").alias("month_start"))
        .agg(
            F.count("*").alias("receipt_rows"),
            # Hash the id first, because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("receipt_id"), SKETCH_LOG_REGISTERS).alias(
                "sketch"
            ),
        )
    )


def distinct_receipt_estimates(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct receipts per franchise and month; a null month covers all input months."""
    group_cols = ("franchise_id", "month_start")
    return monthly_sketches.groupingSets(
        [group_cols, ("franchise_id",)], *group_cols
    ).agg(
        F.sum("receipt_rows").alias("receipt_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_receipts"),
    )


def cost_quantiles(
    receipts: DataFrame,
    year: int = REPORT_YEAR,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate cost percentiles per country, to check that order size thresholds suit a market."""
    costs = F.percentile_approx(
        "total_cost", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    cost_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "costs")
    return (
        receipts.filter(in_year("date_time", year) & has_valid_cost())
        .groupBy("country")
        .agg(F.count("*").alias("order_count"), costs.alias("costs"))
        .select("*", F.explode(cost_by_percentile).alias("pct", "cost"))
        .select("country", "pct", "order_count", "cost")
    )


def busiest_cells(receipts: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the grid cells that contain at least ``min_share`` of the receipts with coordinates.

    A frequent-items pass keeps ``2 / min_share`` counters per task and has no false negatives. A
    second pass counts only those candidates to remove the false positives. The number of
    candidates is bounded by the number of counters, regardless of input size.
    """
    cells = with_cell(drop_missing_coordinates(receipts)).select(
        F.struct(*CELL_KEY).alias("cell")
    )
    # All per-task counters are merged on one node, so bound the task count by the cluster size.
    coalesced = cells.coalesce(task_count(cells.sparkSession))
    candidates = coalesced.freqItems(["cell"], min_share / 2).selectExpr(
        "explode(cell_freqItems) AS candidate"
    )
    counts = (
        cells.join(F.broadcast(candidates), F.col("cell") == F.col("candidate"), "left")
        .groupBy("candidate")
        .agg(F.count("*").alias("estimated_rows"))
    )
    # Non-candidate cells are grouped under null, so these few counts sum to the input row count.
    return (
        counts.agg(
            F.collect_list(F.struct("*")).alias("cells"),
            F.sum("estimated_rows").alias("n"),
        )
        .select(F.inline("cells"), "n")
        .filter(
            F.isnotnull("candidate")
            & (F.col("estimated_rows") / F.col("n") >= min_share)
        )
        .select("candidate.*", "estimated_rows")
        .select(*cell_position(), "estimated_rows")
    )
