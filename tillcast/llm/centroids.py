"""In-memory components of the vector index: balanced centroids and their neighbour graph."""

import math

import numpy as np

# Edges per centroid: its nearest neighbours, plus a few long-range links that keep paths short.
NEAR_LINKS, FAR_LINKS = 20, 4
_SPLIT_STEPS, _POLISH_STEPS = 4, 3
_MAX_VALUES_PER_CHUNK = 2**22


def fit_balanced_centroids(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit at most ``n_clusters`` distinct centroids with similarly sized clusters.

    The sample is recursively bisected with 2-means, choosing each split point to give the target
    cluster sizes. A few unconstrained k-means iterations then refine the centroids.
    """
    rng = np.random.default_rng(0)
    centroids = np.array(
        [
            cluster.mean(axis=0)
            for cluster in _split_balanced_clusters(sample, n_clusters, rng)
        ]
    )
    for _ in range(_POLISH_STEPS):
        labels = np.concatenate(
            [
                squared_distances(chunk, centroids).argmin(axis=1)
                for chunk in split_into_chunks(sample, len(centroids))
            ]
        )
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, sample)
        cluster_ids, cluster_sizes = np.unique(labels, return_counts=True)
        centroids = sums[cluster_ids] / cluster_sizes[:, None]
    return centroids


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared L2 distances. Fast, but rounding error grows with the norms."""
    return (
        (left * left).sum(axis=1)[:, None]
        - 2 * left @ right.T
        + (right * right).sum(axis=1)
    )


def split_into_chunks(rows: np.ndarray, values_per_row: int) -> list[np.ndarray]:
    """Split rows into chunks to bound the size of intermediate arrays ``values_per_row`` wide."""
    chunk_size = max(_MAX_VALUES_PER_CHUNK // values_per_row, 1)
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


class CentroidGraph:
    """A small-world graph for approximate nearest-centroid search without a brute-force scan."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        n_centroids = len(centroids)
        degree = min(NEAR_LINKS + FAR_LINKS, n_centroids)
        rng = np.random.default_rng(0)
        links = []
        for nodes in split_into_chunks(np.arange(n_centroids), n_centroids):
            link_costs = squared_distances(centroids[nodes], centroids)
            far_links = rng.integers(n_centroids, size=(len(nodes), FAR_LINKS))
            far_links[:, 0] = (
                nodes + 1
            ) % n_centroids  # A ring keeps every centroid reachable.
            np.put_along_axis(link_costs, far_links, -np.inf, axis=1)
            np.put_along_axis(link_costs, nodes[:, None], np.inf, axis=1)
            links.append(np.argpartition(link_costs, degree - 1, axis=1)[:, :degree])
        self._links = np.concatenate(links)

    def nearest(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's approximate top-``width`` centroids and distances, nearest first."""
        values_per_row = len(self.centroids) + self._links.shape[1] * vectors.shape[1]
        results = [
            self._walk(chunk, width)
            for chunk in split_into_chunks(vectors, values_per_row)
        ]
        centroid_ids, distances = map(np.concatenate, zip(*results))
        return centroid_ids, distances

    def _walk(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Run a batched beam search, expanding each vector's nearest open centroid at each step."""
        n_centroids = len(self.centroids)
        width = min(width, n_centroids)
        entry_points = np.arange(width) * n_centroids // width
        distances = np.column_stack(
            [
                np.linalg.norm(vectors - self.centroids[entry], axis=1)
                for entry in entry_points
            ]
        )
        beam = entry_points[distances.argsort(axis=1, kind="stable")]
        distances.sort(axis=1)
        is_open = np.ones(beam.shape, bool)
        visited = np.zeros((len(vectors), n_centroids), bool)
        visited[:, entry_points] = True

        while len(rows := np.flatnonzero(is_open.any(axis=1))):
            best = is_open[rows].argmax(axis=1)
            is_open[rows, best] = False
            neighbours = self._links[beam[rows, best]]
            is_new = ~visited[rows[:, None], neighbours]
            visited[rows[:, None], neighbours] = True
            deltas = (
                vectors[rows[is_new.nonzero()[0]]] - self.centroids[neighbours[is_new]]
            )
            new_dist = np.full(neighbours.shape, np.inf)
            new_dist[is_new] = np.linalg.norm(deltas, axis=1)

            order = np.hstack([distances[rows], new_dist]).argsort(
                axis=1, kind="stable"
            )[:, :width]
            for state, update in (
                (beam, neighbours),
                (distances, new_dist),
                (is_open, is_new),
            ):
                state[rows] = np.take_along_axis(
                    np.hstack([state[rows], update]), order, axis=1
                )
        return beam, distances


def _split_balanced_clusters(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    k = min(k, len(points))
    if k == 1:
        return [points]
    split_at = math.ceil(len(points) * (k // 2) / k)
    direction = np.subtract(*rng.choice(points, 2, replace=False))
    for _ in range(_SPLIT_STEPS):
        low, high = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_at]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    return _split_balanced_clusters(low, k // 2, rng) + _split_balanced_clusters(
        high, k - k // 2, rng
    )
