"""Select matched control restaurants for a promotion trial by hour-of-week order profile."""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import all_not_null
from tillcast.functions.dates import REPORT_YEAR, in_year
from tillcast.sources.scratch import materialize, materialize_counting
from tillcast.sources.tables import literal_table

HOURS_PER_WEEK = 168
DECIMALS = 9
# Approximate number of profiles on each side of a matrix multiplication, giving a 32 MB result.
PROFILES_PER_SLICE = 2048
_CONTROLS_SCHEMA = "id string, control_rank int, control_id string, similarity double"


def promo_trial_controls(
    receipts: DataFrame,
    year: int = REPORT_YEAR,
    num_controls: int = 5,
    styles_searched: int = 6,
    max_styles: int = 4096,
) -> DataFrame:
    """Find each restaurant's nearest neighbours by cosine similarity of hour-of-week order counts.

    K-means groups the n restaurants into about sqrt(n) clusters (``style``), up to ``max_styles``.
    Each restaurant probes the ``styles_searched`` clusters nearest to its own, or more if those
    contain too few candidates. The search is approximate, but every ``similarity`` is exact.
    """
    profiles, num_restaurants = materialize_counting(
        _build_normalized_profiles(receipts, year)
    )
    if num_restaurants < 2:
        return literal_table(receipts.sparkSession, [], _CONTROLS_SCHEMA)
    num_clusters = min(max(math.isqrt(num_restaurants), 2), max_styles)
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    model = KMeans(
        k=num_clusters, seed=0, maxIter=5, solver="row", predictionCol="style"
    ).fit(features_df)
    clustered = materialize(model.transform(features_df).drop("features"))

    # Restaurants with identical profiles are interchangeable, so keep only a few as candidates.
    dedup_window = Window.partitionBy("profile").orderBy("id")
    candidates = materialize(
        clustered.withColumn("copy", F.row_number().over(dedup_window))
        .filter(F.col("copy") <= num_controls + 1)
        .selectExpr(
            "style AS searched", "id AS control_id", "profile AS control_profile"
        )
    )
    probes = _select_clusters_to_probe(
        np.array(model.clusterCenters()), candidates, styles_searched, num_controls + 1
    )
    queries = clustered.join(
        F.broadcast(probes), "style"
    )  # Only a few rows per cluster
    rank_window = Window.partitionBy("id").orderBy(F.desc("similarity"), "control_id")
    return (
        materialize(_find_candidate_pairs(queries, candidates, num_controls + 1))
        .filter("id != control_id")
        .selectExpr("id", "control_id", f"round(cosine, {DECIMALS}) AS similarity")
        .withColumn("control_rank", F.row_number().over(rank_window))
        .filter(F.col("control_rank") <= num_controls)
        .select("id", "control_rank", "control_id", "similarity")
    )


def _build_normalized_profiles(receipts: DataFrame, year: int) -> DataFrame:
    """Build an L2-normalized vector of receipt counts by hour of the week for each restaurant."""
    hour_of_week = F.expr("24 * weekday(date_time) + hour(date_time) AS hour")
    profile_sql = f"transform(sequence(0, {HOURS_PER_WEEK - 1}), h -> coalesce(counts[h], 0) / length)"
    return (
        receipts.filter(in_year("date_time", year) & all_not_null("id"))
        .groupBy("id", hour_of_week)
        .count()
        .groupBy("id")
        .agg(
            F.expr("map_from_entries(collect_list(struct(hour, count))) AS counts"),
            F.expr("sqrt(sum(double(count) * count)) AS length"),
        )
        .selectExpr("id", f"{profile_sql} AS profile")
    )


def _select_clusters_to_probe(
    centroids: np.ndarray, candidates: DataFrame, min_probes: int, restaurants: int
) -> DataFrame:
    """Map each cluster (``style``) to the nearest clusters to probe (``searched``).

    Where available, select at least ``min_probes`` clusters that together contain at least
    ``restaurants`` candidates.
    """
    cluster_ids, sizes = np.array(
        sorted(candidates.groupBy("searched").count().collect())
    ).T
    probes = []
    for cluster_id in cluster_ids.tolist():
        order = np.linalg.norm(
            centroids[cluster_ids] - centroids[cluster_id], axis=1
        ).argsort()
        required_probes = np.searchsorted(sizes[order].cumsum(), restaurants) + 1
        probe_ids = cluster_ids[order[: max(min_probes, required_probes)]].tolist()
        probes += [
            {"style": cluster_id, "searched": probe_id} for probe_id in probe_ids
        ]
    return literal_table(candidates.sparkSession, probes, "style int, searched int")


def _find_candidate_pairs(
    queries: DataFrame, candidates: DataFrame, top_k: int
) -> DataFrame:
    """Return the pairs that could rank in a restaurant's ``top_k``, with their cosine similarity.

    Within each probed cluster, queries and candidates are hash-partitioned into slices, and every
    query slice is compared with every candidate slice. All pairs are scored, but each comparison
    emits only the ``top_k`` matches per query and any that could tie with them after rounding.
    """
    tie_tolerance = 2 * 10.0**-DECIMALS

    def select_top_pairs(query_slice: pa.Table, candidate_slice: pa.Table) -> pa.Table:
        row_idx = col_idx = np.empty(0, int)
        cosines = np.empty(0)
        if len(query_slice) and len(candidate_slice):
            query_matrix, candidate_matrix = (
                table["profile"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(table), -1)
                for table in (query_slice, candidate_slice)
            )
            similarities = query_matrix @ candidate_matrix.T
            kth = -min(top_k, len(candidate_matrix))
            cutoff = np.partition(similarities, kth, axis=1)[:, [kth]]
            row_idx, col_idx = np.nonzero(similarities >= cutoff - tie_tolerance)
            # Recompute in a fixed summation order so results do not depend on hardware or slicing.
            cosines = sum(
                a[row_idx] * b[col_idx]
                for a, b in zip(query_matrix.T.copy(), candidate_matrix.T.copy())
            )
        pairs = {
            "id": query_slice["id"].take(row_idx),
            "control_id": candidate_slice["id"].take(col_idx),
        }
        return pa.table({**pairs, "cosine": cosines})

    def count_slices(df: DataFrame, side: str) -> DataFrame:
        num_slices = F.ceil(F.count("*") / PROFILES_PER_SLICE)
        return df.groupBy("searched").agg(num_slices.alias(f"{side}_slices"))

    slice_counts = materialize(
        count_slices(queries, "seeker").join(
            count_slices(candidates, "control"), "searched"
        )
    )

    def group_by_slice_pair(df: DataFrame, side: str, other_side: str):
        replicated = df.join(
            F.broadcast(slice_counts), "searched"
        ).selectExpr(  # One row per cluster
            "searched",
            "id",
            "profile",
            f"pmod(xxhash64(id), {side}_slices) AS {side}_slice",
            f"explode(sequence(0L, {other_side}_slices - 1)) AS {other_side}_slice",
        )
        return replicated.groupBy("searched", "seeker_slice", "control_slice")

    candidate_profiles = candidates.selectExpr(
        "searched", "control_id AS id", "control_profile AS profile"
    )
    id_type = queries.schema["id"].dataType.simpleString()
    return (
        group_by_slice_pair(queries, "seeker", "control")
        .cogroup(group_by_slice_pair(candidate_profiles, "control", "seeker"))
        .applyInArrow(
            select_top_pairs, f"id {id_type}, control_id {id_type}, cosine double"
        )
    )
