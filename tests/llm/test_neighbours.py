import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_row_counts, read_sample_rows, create_df
from tillcast.llm import neighbours, queries
from tillcast.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from tillcast.llm.neighbours import (
    build_index,
    find_exact_neighbours,
    find_approximate_neighbours,
    recall,
)

NAN, INF = float("nan"), float("inf")


def create_vectors_df(spark, rows):
    return create_df(spark, list(rows), "vec_id long, embedding array<double>")


def reference_knn(rows, query_ids):
    ids = np.array([i for i, _ in rows])
    points = np.array([vector for _, vector in rows])
    for query_id in query_ids:
        distances = np.sqrt(np.square(points - points[ids == query_id][0]).sum(axis=1))
        order = [row for row in np.lexsort((ids, distances)) if ids[row] != query_id]
        for rank, row in enumerate(order[:10], 1):
            yield query_id, rank, ids[row], distances[row]


def compute_recall(result, expected):
    """Return the fraction of true neighbours that were retrieved with their exact distance."""
    retrieved = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in collect_row_counts(result)
    }
    return np.mean(
        [
            (query_id, vec_id, score) in retrieved
            for query_id, _, vec_id, score in expected
        ]
    )


def generate_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    centres = 5 * rng.normal(size=(30, 16))
    return centres[rng.zipf(1.5, count) % 30] + rng.normal(size=(count, 16))


def test_posting_lists_are_balanced_for_skewed_clusters():
    points = generate_clustered_vectors(6000)
    sizes = np.bincount(
        squared_distances(points, fit_balanced_centroids(points, 60)).argmin(axis=1)
    )
    assert sizes.max() < 2.5 * sizes.mean()


def test_graph_search_finds_nearest_centroid_and_reaches_all_nodes():
    centroids, points = np.split(generate_clustered_vectors(1500), [1000])
    graph = CentroidGraph(centroids)
    distances = squared_distances(points, centroids)
    assert np.mean(graph.nearest(points, 16)[0][:, 0] == distances.argmin(axis=1)) > 0.9
    assert np.array_equal(
        graph.nearest(points[:3], 5000)[0], distances[:3].argsort(axis=1)
    )


def test_index_covers_all_clustered_vectors_with_high_recall(spark):
    rows = list(enumerate(generate_clustered_vectors(4000).tolist()))
    vectors_df = create_vectors_df(spark, rows)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    index = build_index(vectors_df, k=10)
    replica_counts = collect_row_counts(index.postings, "vec_id")
    assert len(replica_counts) == len(rows) and set(replica_counts.values()) == {
        1,
        2,
        3,
        4,
    }
    approx_df = index.search(queries_df)
    exact_df = find_exact_neighbours(vectors_df, queries_df)
    expected = list(reference_knn(rows, range(0, 4000, 20)))
    assert sorted(collect_row_counts(exact_df)) == expected
    assert recall(approx_df, exact_df) == pytest.approx(
        compute_recall(approx_df, expected)
    )
    assert compute_recall(approx_df, expected) >= 0.9


def test_duplicate_vectors_split_into_blocks_and_ties_break_by_lowest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "ROWS_PER_BLOCK", 40)
    points = generate_clustered_vectors(900)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = create_vectors_df(spark, rows)
    result = find_approximate_neighbours(
        vectors_df, vectors_df.filter("vec_id % 9 = 0")
    )
    assert sorted(collect_row_counts(result)) == list(
        reference_knn(rows, range(0, 900, 9))
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [4.0, 4.0]),
        (2, [1.0, 0.0]),
        (3, [3e38, 0.0]),
        (1, [4.0, 4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [NAN, 1.0],
        [1.0, -INF],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = create_vectors_df(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            *enumerate(invalid_vectors, 10),
            (None, [1.0, 0.0]),
        ],
    )
    vectors_df = vectors_df.withColumns(
        {name: F.lit("mine") for name in ("score", "rank", "list_id")}
    )
    result = find_approximate_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert collect_row_counts(result) == {
        (0, 1, 2, 0.0): 1,
        (0, 2, 1, 5.0): 1,
        (0, 3, 3, 3e38): 1,
    }


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    result = find_approximate_neighbours(
        create_vectors_df(spark, rows), create_vectors_df(spark, rows)
    )
    assert (
        result.columns == ["query_id", "rank", "vec_id", "score"]
        and result.collect() == []
    )


def test_recall_on_sample_embeddings(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    expected = list(reference_knn(rows, [i for i, _ in rows if i % 100 == 0]))
    result = queries.approximate_neighbours(spark, sample_dir)
    assert result.count() == len(expected) and compute_recall(result, expected) >= 0.9
