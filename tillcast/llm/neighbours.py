"""Approximate nearest neighbour search over balanced posting lists (SPANN; Chen et al., 2021).

Each vector is assigned to the posting list of its nearest centroid, and boundary vectors are
replicated to nearby lists. A query traverses the centroid graph and probes the lists whose centroid
distance is within a given ratio of the nearest centroid's. The ratio is calibrated against
brute-force search, which keeps easy datasets cheap while still meeting the target recall on hard
ones.

Inputs are DataFrames with ``vec_id`` (long) and ``embedding`` (numeric array); other columns are
ignored. A row is skipped if its id is null, or if its vector is null, is all zeros, contains a null
or non-finite value, or does not have the most common dimension.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    split_into_chunks,
)
from tillcast.llm.workers import map_batches, distribute_package
from tillcast.sources.scratch import held, materialize

_POSTING_SCHEMA = "list_id int, vec_id long, embedding array<double>"
_BEAM_WIDTH = 16
# Minimum lists probed per query. Very close to a centroid, the ratio alone would select only one.
MIN_LISTS = 8
# Approximate number of queries, and of vectors, a task compares at once, regardless of list size.
ROWS_PER_BLOCK = 4096


@dataclass(frozen=True)
class IndexConfig:
    """Parameters for building an index.

    - ``max_lists``: maximum number of centroids, which are broadcast. Below this cap, their number
      is the square root of the vector count, reduced if needed to allow ``min_list_rows`` per list.
    - ``sample_per_list``: number of training vectors sampled per centroid.
    - ``boundary_share``, ``max_replicas``: approximate fraction of vectors to replicate, and the
      maximum lists per vector. Applies to vectors nearly equidistant from their two nearest
      centroids.
    - ``calibration_queries``, ``target_recall``: the search ratio is the smallest that achieves
      ``target_recall`` on ``calibration_queries`` sampled vectors.
    """

    max_lists: int = 2048
    min_list_rows: int = 32
    sample_per_list: int = 48
    boundary_share: float = 0.3
    max_replicas: int = 4
    calibration_queries: int = 200
    target_recall: float = 0.98


@dataclass(frozen=True)
class VectorIndex:
    """Materialized posting lists and the metadata used to select lists for a top-``k`` search."""

    postings: DataFrame
    graph: Broadcast
    own_rows: np.ndarray  # Vector count per list, excluding boundary replicas
    k: int
    ratio: float

    def search(self, queries: DataFrame) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and exact ``score`` per neighbour found."""
        graph = self.graph
        primary_counts = self.own_rows
        k = self.k
        ratio = self.ratio

        def generate_probes(batch: pa.RecordBatch) -> Iterator[tuple]:
            vectors = _to_matrix(batch["embedding"])
            for rows in split_into_chunks(
                np.arange(len(vectors)), graph.value.centroids.size
            ):
                beam_width = _BEAM_WIDTH
                while len(rows):
                    list_ids, distances = graph.value.nearest(vectors[rows], beam_width)
                    selected = distances <= ratio * _base_distance(
                        distances, primary_counts[list_ids], k
                    )
                    selected[:, :MIN_LISTS] = True
                    # If even the farthest centroid found is selected, a wider beam may find more.
                    needs_retry = selected[:, -1] & (beam_width < len(primary_counts))
                    selected[needs_retry] = False
                    yield list_ids[selected], *batch.take(
                        rows[selected.nonzero()[0]]
                    ).columns
                    rows = rows[needs_retry]
                    beam_width = 4 * beam_width

        valid_queries = _filter_valid_vectors(queries).filter(
            F.size("embedding") == graph.value.centroids.shape[1]
        )
        with held(
            map_batches(valid_queries, generate_probes, _POSTING_SCHEMA)
        ) as probes:
            return materialize(_search_posting_lists(self.postings, probes, k))


def find_approximate_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    config: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query, excluding its own id.

    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` (double-precision Euclidean
    distance). Ties are broken by ascending id. A query returns fewer than ``k`` rows only if there
    are fewer candidates. Duplicate query or vector ids are deduplicated by minimum distance. The
    result is empty if there are no valid vectors or no queries.
    """
    index = build_index(vectors, k, config)
    return (
        index.search(queries) if index else find_exact_neighbours(vectors, queries, k)
    )


def build_index(
    vectors: DataFrame, k: int, config: IndexConfig = IndexConfig()
) -> VectorIndex | None:
    """Fit centroids on a bounded sample and index all valid vectors, or return None if none exist."""
    vectors, n_vectors = _filter_to_common_dimension(vectors)
    if not n_vectors:
        return None
    n_lists = max(
        min(math.isqrt(n_vectors), n_vectors // config.min_list_rows, config.max_lists),
        1,
    )
    sample = _sample_vectors(
        vectors, n_vectors, n_lists * config.sample_per_list, seed=1
    ).toArrow()
    graph = CentroidGraph(
        fit_balanced_centroids(_to_matrix(sample["embedding"]), n_lists)
    )
    # Centroids are biased towards their training vectors, so calibrate on a separate sample.
    queries = materialize(
        _sample_vectors(vectors, n_vectors, config.calibration_queries, seed=2)
    )
    boundary_ratio = _boundary_ratio(graph, queries, config.boundary_share)
    broadcast_graph = vectors.sparkSession.sparkContext.broadcast(graph)

    def assign_to_lists(batch: pa.RecordBatch) -> Iterator[tuple]:
        beam_width = max(_BEAM_WIDTH, config.max_replicas)
        list_ids, distances = broadcast_graph.value.nearest(
            _to_matrix(batch["embedding"]), beam_width
        )
        within_ratio = (
            distances[:, : config.max_replicas] <= boundary_ratio * distances[:, :1]
        )
        rows, replicas = within_ratio.nonzero()
        yield list_ids[rows, replicas], *batch.take(rows).columns, replicas == 0

    postings = materialize(
        map_batches(vectors, assign_to_lists, f"{_POSTING_SCHEMA}, is_own boolean")
    )
    primary_counts = np.zeros(len(graph.centroids), np.int64)
    primary_lists = (
        postings.filter("is_own")
        .groupBy("vec_id")
        .agg(F.min("list_id").alias("list_id"))
    )
    for list_id, n_rows in primary_lists.groupBy("list_id").count().collect():
        primary_counts[list_id] = n_rows
    index = VectorIndex(
        postings.drop("is_own"), broadcast_graph, primary_counts, k, ratio=1.0
    )
    return replace(
        index, ratio=_ratio_for_recall(index, vectors, queries, config.target_recall)
    )


def find_exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Run a blockwise brute-force search, the exact form of :func:`find_approximate_neighbours`."""
    vectors, _ = _filter_to_common_dimension(vectors)
    single_list_cols = [F.lit(0).alias("list_id"), "vec_id", "embedding"]
    return _search_posting_lists(
        vectors.select(single_list_cols),
        _filter_valid_vectors(queries).select(single_list_cols),
        k,
    )


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours retrieved, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    hits = exact.select(*join_keys).join(
        approximate.select(*join_keys, F.lit(1.0).alias("hit")), join_keys, "left"
    )
    return hits.select(F.expr("coalesce(avg(coalesce(hit, 0)), 1)")).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.select(
            F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
        )
        .filter("vec_id IS NOT NULL AND exists(embedding, x -> x != 0)")
        .filter("forall(embedding, x -> abs(x) < double('inf'))")
    )


def _filter_to_common_dimension(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Return the valid vectors with the most common dimension, and their count."""
    valid_vectors = _filter_valid_vectors(vectors)
    dim = F.size("embedding")
    dim_counts = valid_vectors.groupBy(dim.alias("length")).count()
    mode = dim_counts.orderBy(F.desc("count"), "length").first()
    return (
        (valid_vectors.filter(dim == mode["length"]), mode["count"])
        if mode
        else (valid_vectors, 0)
    )


def _sample_vectors(
    vectors: DataFrame, n_vectors: int, size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` of ``n_vectors`` rows deterministically, regardless of partitioning."""
    sample_key = (
        F.pmod(F.xxhash64(F.lit(seed), "vec_id", "embedding"), F.lit(2**40)) / 2**40
    )
    return (
        vectors.filter(sample_key < (2 * size + 100) / n_vectors)
        .orderBy(sample_key)
        .limit(size)
    )


def _boundary_ratio(graph: CentroidGraph, sample: DataFrame, quantile: float) -> float:
    """Return a sample quantile of the ratio of second-nearest to nearest centroid distance."""
    _, distances = graph.nearest(_to_matrix(sample.toArrow()["embedding"]), _BEAM_WIDTH)
    distances = distances[distances[:, 0] > 0, :2]
    return (
        float(np.quantile(distances[:, -1] / distances[:, 0], quantile))
        if len(distances)
        else 1.0
    )


def _base_distance(
    distances: np.ndarray, primary_counts: np.ndarray, k: int
) -> np.ndarray:
    """Return the smallest centroid distance whose lists cover ``k`` vectors besides the query.

    The search ratio scales this distance, which is usually that of the nearest centroid. If the
    lists contain too few vectors, it is infinite and every list is in range.
    """
    covers_k = np.cumsum(primary_counts, axis=1) > k
    return np.where(covers_k, distances, np.inf).min(axis=1, keepdims=True)


def _ratio_for_recall(
    index: VectorIndex, vectors: DataFrame, queries: DataFrame, target_recall: float
) -> float:
    """Return the smallest search ratio that achieves ``target_recall`` on ``queries``."""
    ground_truth = materialize(find_exact_neighbours(vectors, queries, index.k))
    neighbour_lists = (
        index.postings.join(
            F.broadcast(ground_truth), "vec_id"
        )  # k rows per calibration query
        .groupBy("query_id", "vec_id")
        .agg(F.collect_set("list_id").alias("lists"))
        .groupBy(F.col("query_id").alias("vec_id"))
        .agg(F.collect_list("lists").alias("per_neighbour"))
    )
    required_ratios = []
    for query in neighbour_lists.join(queries, "vec_id").collect():
        distances = np.linalg.norm(
            index.graph.value.centroids - query["embedding"], axis=1
        )
        order = np.argsort(distances)[None]
        base_distance = _base_distance(
            distances[order], index.own_rows[order], index.k
        ).item()
        if 0 < base_distance < np.inf:
            required_ratios += [
                distances[list_ids].min() / base_distance
                for list_ids in query["per_neighbour"]
            ]
    return max(
        float(np.quantile(required_ratios or [1], target_recall, method="higher")), 1.0
    )


def _search_posting_lists(postings: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` vectors from the posting lists that each query probes.

    Lists with many vectors or probes are split into blocks, with one task per pair of blocks.
    """

    def search_block_pair(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        return _search_block(queries, vectors, k)

    def count_blocks_per_list(df: DataFrame) -> Column:
        sizes = df.groupBy("list_id").count().collect()  # One row per list
        map_entries = ", ".join(
            f"{list_id}, {math.ceil(n / ROWS_PER_BLOCK)}" for list_id, n in sizes
        )
        return F.expr(
            f"try_element_at(CAST(map({map_entries}) AS map<int, bigint>), list_id)"
        )

    def group_by_block_pair(df: DataFrame, salt_col: str, replica_col: str):
        return (
            df.withColumn(
                salt_col, F.pmod(F.xxhash64("vec_id"), block_counts[salt_col])
            )
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), block_counts[replica_col] - 1)),
            )
            .groupBy("list_id", *block_counts)
        )

    distribute_package()
    block_counts = {
        "query_block": count_blocks_per_list(probes),
        "vector_block": count_blocks_per_list(postings),
    }
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        group_by_block_pair(probes, "query_block", "vector_block")
        .cogroup(group_by_block_pair(postings, "vector_block", "query_block"))
        .applyInArrow(search_block_pair, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _search_block(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Select candidates by matrix product, allowing for rounding, then rerank by exact distance."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(vectors):
        ids = vectors["vec_id"].to_numpy()
        points = _to_matrix(vectors["embedding"])
        sq_norms = (points * points).sum(axis=1)
        # Keep enough candidates for k distinct ids besides the query's, even with duplicate ids.
        cutoff = min(k + len(ids) - len(np.unique(ids)), len(ids) - 1)
        for query_id, query in zip(
            queries["vec_id"].to_numpy(), queries["embedding"].to_numpy()
        ):
            if len(query) != points.shape[1]:
                continue
            approx_scores = sq_norms - 2 * (points @ query)
            tol = 1e-9 * (sq_norms + query @ query)
            pruned = (
                approx_scores - tol > np.partition(approx_scores + tol, cutoff)[cutoff]
            )
            candidates = np.flatnonzero(~pruned & (ids != query_id))
            scores = np.sqrt(np.square(points[candidates] - query).sum(axis=1))
            order = np.lexsort((ids[candidates], scores))
            top_k = order[
                np.sort(np.unique(ids[candidates[order]], return_index=True)[1])[:k]
            ]
            results.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), names=["query_id", "vec_id", "score"]
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.stack(embeddings.to_numpy(zero_copy_only=False))
