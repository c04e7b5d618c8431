"""K-means segmentation of restaurants by order size distribution."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions import all_not_null
from tillcast.functions.dates import REPORT_YEAR, in_year
from tillcast.functions.orders import COUNT_COLUMN, SIZES
from tillcast.operators.report import count_sizes
from tillcast.sources.scratch import materialize_counting

SHARE_COLUMN = {size: f"{size.lower()}_share" for size in SIZES}
MAX_ITERATIONS = 100

# Distance tolerances for centroid convergence and for treating two points as equal, respectively.
_SETTLED, _SAME_MIX = 1e-3, 1e-12


def restaurant_segments(
    receipts: DataFrame,
    year: int = REPORT_YEAR,
    num_segments: int = 4,
    min_orders: int = 20,
    num_runs: int = 4,
) -> DataFrame:
    """Cluster restaurants by their share of each order size; segment 0 has the smallest orders.

    K-means can converge to a poor local optimum, so the best of ``num_runs`` fits is used. No
    segment is empty as long as there are at least ``num_segments`` distinct distributions.
    """
    total_orders = sum(F.col(COUNT_COLUMN[size]) for size in SIZES)
    share_cols = [
        (F.col(COUNT_COLUMN[size]) / total_orders).alias(SHARE_COLUMN[size])
        for size in SIZES
    ]
    counts = count_sizes(
        receipts.filter(in_year("date_time", year) & all_not_null("id")), "id"
    )
    eligible = counts.filter(total_orders >= min_orders)
    size_shares, num_restaurants = materialize_counting(
        eligible.select("id", *share_cols)
    )
    if not num_restaurants:
        return size_shares.withColumn("segment", F.lit(0))

    features_df = size_shares.select(
        array_to_vector(F.array(*SHARE_COLUMN.values())).alias("features")
    )
    # The default solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(k=num_segments, maxIter=MAX_ITERATIONS, solver="row")
    models = [k_means.setSeed(seed).fit(features_df) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = _refine_centroids(
        size_shares,
        [centroid.tolist() for centroid in best_model.clusterCenters()],
        num_segments,
    )
    centroids.sort(
        key=lambda centroid: sum(size * share for size, share in enumerate(centroid))
    )
    return size_shares.withColumn("segment", _nearest(centroids))


def _refine_centroids(
    size_shares: DataFrame, centroids: list[list[float]], num_segments: int
) -> list[list[float]]:
    """Resume k-means from ``centroids``, seeding missing clusters with the farthest point."""
    share_cols = list(SHARE_COLUMN.values())
    for _ in range(MAX_ITERATIONS):
        distance_and_point = F.struct(
            F.array_min(_squared_distances(centroids)), F.array(*share_cols)
        )
        cluster_stats = size_shares.groupBy(_nearest(centroids).alias("segment")).agg(
            F.array(*map(F.avg, share_cols)).alias("mean"),
            F.max(distance_and_point).alias("farthest"),
        )
        clusters = sorted(cluster_stats.collect())
        max_shift = max(
            math.dist(cluster.mean, centroids[cluster.segment]) for cluster in clusters
        )
        squared_distance, farthest_point = max(cluster.farthest for cluster in clusters)
        needs_centroid = (
            len(clusters) < num_segments and squared_distance > _SAME_MIX**2
        )
        if not needs_centroid and max_shift < _SETTLED:
            return [centroids[cluster.segment] for cluster in clusters]
        centroids = [cluster.mean for cluster in clusters] + [
            farthest_point
        ] * needs_centroid
    return centroids


def _nearest(centroids: list[list[float]]) -> Column:
    squared_distances = _squared_distances(centroids)
    return (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    ).cast("int")


def _squared_distances(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (F.col(name) - share) ** 2
            for name, share in zip(SHARE_COLUMN.values(), centroid)
        )

    return F.array(*map(squared_distance, centroids))
