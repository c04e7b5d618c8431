"""Anomaly scores for receipts that may indicate point-of-sale misuse."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.orders import MAX_COST
from tillcast.operators.hot_keys import lookup_join
from tillcast.session import scale_shuffle_partitions
from tillcast.sources.scratch import materialize

SIGNALS = ("cost", "refund", "discount", "hour")

# Discounts are binned by the highest of these thresholds that they exceed.
DISCOUNT_STEPS = (0.0, 0.1, 0.2, 0.3, 0.5, 0.9)

# Bin width of each restaurant's log-cost histogram, equivalent to about 2% of the cost.
LOG_COST_BIN = 0.02

# Wrap the restaurant id in a struct to get a null-safe join key.
_RESTAURANT_KEY_SQL = "struct(id) AS restaurant"


def suspicious_receipt_scores(receipts: DataFrame) -> DataFrame:
    """Score every receipt by how anomalous it is for its restaurant.

    Each signal is scored as an empirical surprisal in bits: 10 means that about one in a thousand
    of the restaurant's receipts is this extreme. The signals are a cost far from the median, a
    refund or voided sale, a large discount and an unusual hour. ``score`` is their sum and
    ``main_reason`` names the largest. Activity that is routine for a restaurant, such as night-time
    sales, scores low there. Data quality issues are not treated as misuse: missing values score
    zero, and percentage discounts are converted to fractions.
    """
    discount_rate = "CASE WHEN discount <= 1 THEN discount WHEN discount <= 100 THEN discount / 100 END"
    cost_bin = f"bigint(rint(ln(least(total_cost, {MAX_COST}D)) / {LOG_COST_BIN}D))"
    bin_exprs = {
        "cost": f"if(total_cost > 0 AND NOT isnan(total_cost), {cost_bin}, NULL)",
        "refund": "total_cost <= 0",
        "discount": " + ".join(
            f"int({discount_rate} > {threshold}D)" for threshold in DISCOUNT_STEPS
        ),
        "hour": "hour(date_time)",
    }
    signal_structs = (
        f"struct('{name}' AS signal, int({bin_exprs[name]}) AS level)"
        for name in SIGNALS
    )
    observations = receipts.selectExpr(
        "id", f"inline(array({', '.join(signal_structs)}))"
    )
    with scale_shuffle_partitions(receipts.sparkSession, receipts.count()):
        score_maps = materialize(
            _build_score_maps(observations.groupBy("id", "signal", "level").count())
        )

    output_cols = ("receipt_id", "id", "date_time", "total_cost", "discount")
    keyed_receipts = receipts.selectExpr(*output_cols, _RESTAURANT_KEY_SQL)
    score_exprs = (
        f"coalesce({name}_bits[int({bin_exprs[name]})], 0D) AS {name}_score"
        for name in SIGNALS
    )
    score_structs = ", ".join(
        f"struct({name}_score AS bits, '{name}' AS name)" for name in SIGNALS
    )
    # Use a shuffle hash join with the score maps as the build side to avoid sorting the receipts.
    return (
        lookup_join(
            keyed_receipts, score_maps.hint("shuffle_hash"), ["restaurant"], "inner"
        )
        .selectExpr(*output_cols, *score_exprs)
        .withColumn("score", sum(F.col(f"{name}_score") for name in SIGNALS))
        .withColumn(
            "main_reason",
            F.expr(f"if(score > 0, greatest({score_structs}).name, NULL)"),
        )
    )


def _build_score_maps(counts: DataFrame) -> DataFrame:
    """Return one row per restaurant, with a map from bin (``level``) to surprisal for each signal.

    Signals are scored independently, so no cross product of their bins is needed. Binning bounds
    the size of each map regardless of how many receipts a restaurant has.
    """
    signal_window = Window.partitionBy("id", "signal")

    def count_non_null(window=signal_window) -> Column:
        return F.sum("known").over(window)

    in_upper_half = (
        2 * count_non_null(signal_window.orderBy("level")) >= count_non_null()
    )
    median = F.min(F.expr("if(in_upper_half, level, NULL)")).over(signal_window)
    baseline_bin = F.when(F.col("signal") == "cost", median).otherwise(0)
    inverse_frequency = (
        F.when(
            F.col("signal") == "hour",
            F.max("known").over(signal_window) / F.col("count"),
        )
        .when(
            F.col("signal") != "refund",
            count_non_null() / count_non_null(signal_window.orderBy(F.desc("excess"))),
        )
        .when(F.col("level") == 1, F.sum("count").over(signal_window) / F.col("count"))
    )
    entries_sql = "collect_list(struct(level, bits)) FILTER (WHERE signal = '{}' AND level IS NOT NULL)"
    map_cols = (
        F.expr(f"map_from_entries({entries_sql.format(name)}) AS {name}_bits")
        for name in SIGNALS
    )
    return (
        counts.repartition("id")
        .withColumn("known", F.expr("if(level IS NULL, 0, count)"))
        .withColumn("in_upper_half", in_upper_half)
        .withColumn("excess", F.abs(F.col("level") - baseline_bin))
        .withColumn("bits", F.when(F.isnotnull("level"), F.log2(inverse_frequency)))
        .groupBy("id")
        .agg(*map_cols)
        .selectExpr(_RESTAURANT_KEY_SQL, *(f"{name}_bits" for name in SIGNALS))
    )
