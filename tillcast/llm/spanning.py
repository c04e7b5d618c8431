"""Graph contraction over bounded edge partitions, merging dense duplicate clusters in one step."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.words import mix64
from tillcast.llm.workers import distribute_package


def find_component_roots(
    a: np.ndarray, b: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node of edges ``a[i]``-``b[i]`` and the lowest-ranked node in its component."""
    nodes = np.concatenate([a, b])
    _, first_idx, inverse = np.unique(
        _random_rank(nodes, seed), return_index=True, return_inverse=True
    )
    edges = inverse.reshape(2, -1)
    parent = np.arange(len(first_idx))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent[parent], parent):
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes[first_idx], nodes[first_idx[parent]]


def merge_within_shares(
    links: DataFrame, seed: int, links_per_share: int = 500_000
) -> DataFrame:
    """Merge connected nodes within each hash partition of the edges, as a ``with_component`` step.

    Edges are hashed individually, so each partition holds at most about ``links_per_share`` of
    them, even with large components or high-degree nodes.
    """

    def find_local_roots(edges: pa.Table) -> pa.Table:
        nodes, roots = find_component_roots(
            edges["a"].to_numpy(), edges["b"].to_numpy(), seed
        )
        return pa.table(
            {"node": nodes, "root": roots, "rank": _random_rank(roots, seed)}
        )

    distribute_package()
    n_partitions = math.ceil(links.count() / links_per_share)
    return (
        links.withColumn("share", F.pmod(F.xxhash64("a", "b"), F.lit(n_partitions)))
        .groupBy("share")
        .applyInArrow(find_local_roots, "node long, root long, rank long")
        .groupBy("node")
        .agg(F.min_by("root", "rank").alias("merged_into"))
    )


def _random_rank(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Return a unique pseudorandom rank for each node; the ordering depends on the seed."""
    return mix64(nodes.view(np.uint64) + np.uint64(seed)).view(np.int64)
