import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    collect_row_counts,
    create_documents_df,
    generate_text,
    read_sample_rows,
    create_df,
)
from tillcast.llm import queries
from tillcast.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    compute_training_statistics,
    text_statistics,
)


def create_labels_df(spark, rows):
    return create_df(spark, list(rows), "doc_id long, quality int")


def create_statistics_df(spark, rows):
    return create_documents_df(spark, rows).withColumn("statistics", text_statistics())


def make_labelled_text(doc_id):
    """Return a (text, label) pair. Every third text is deliberately corrupted and labelled 0."""
    text = generate_text(doc_id, random.Random(doc_id).randint(40, 400))
    corrupted = [
        text.replace(" ", "### "),
        text.upper().replace(" ", "!! "),
        text[:30] * 40,
    ]
    return (text, 1) if doc_id % 3 else (corrupted[doc_id % 9 // 3], 0)


ROWS = [(doc_id, make_labelled_text(doc_id)[0]) for doc_id in range(240)]
LABELS = [(doc_id, make_labelled_text(doc_id)[1]) for doc_id in range(180)]


@pytest.fixture(scope="module")
def model(spark):
    ignored_labels = [(None, 1), (200, None), (201, 7), (9999, 0), *LABELS[:50]]
    return fit_quality_model(
        create_statistics_df(spark, ROWS),
        create_labels_df(spark, LABELS + ignored_labels),
        0.1,
        0.2,
    )


def test_scores_match_reference_formula(spark, model):
    scored_df = create_statistics_df(spark, ROWS).withColumn(
        "score", model.score(F.col("statistics"))
    )
    sorted_rows = sorted(collect_row_counts(scored_df, "doc_id", "statistics", "score"))
    _, features, scores = map(np.array, zip(*sorted_rows))
    train_features = features[:180]
    train_labels = np.array([label for _, label in LABELS])
    class_features = [train_features[train_labels == label] for label in (0, 1)]
    covariances = [np.cov(rows.T, bias=True) for rows in class_features]
    pooled_cov = np.average(covariances, axis=0, weights=list(map(len, class_features)))
    shrinkage_target = np.diag(np.maximum(train_features.var(axis=0), 1e-4))
    log_scores = []
    for rows, covariance in zip(class_features, covariances):
        shrunk_cov = (
            0.8 * (0.9 * covariance + 0.1 * pooled_cov) + 0.2 * shrinkage_target
        )
        centred = features - rows.mean(axis=0)
        mahalanobis = (centred @ np.linalg.inv(shrunk_cov) * centred).sum(axis=1)
        log_scores.append(
            np.log(len(rows) + 1) - (mahalanobis + np.linalg.slogdet(shrunk_cov)[1]) / 2
        )
    assert scores == pytest.approx(
        np.exp(log_scores[1] - np.logaddexp(*log_scores)), rel=1e-6, abs=0
    )


@pytest.mark.parametrize("max_broadcast_ids", [0, 1000])
def test_filtering_to_labelled_documents_fits_same_model(
    spark, model, max_broadcast_ids
):
    labels_df = create_labels_df(spark, LABELS)
    statistics_df = compute_training_statistics(
        create_documents_df(spark, ROWS), labels_df, max_broadcast_ids
    )
    assert statistics_df.count() == len(LABELS if max_broadcast_ids else ROWS)
    fitted_model = fit_quality_model(statistics_df, labels_df, 0.1, 0.2)
    assert np.allclose(fitted_model.good.whitening, model.good.whitening)


def test_drops_only_low_quality_unlabelled_documents(spark, model):
    filtered_df = drop_low_quality(create_documents_df(spark, ROWS[180:]), model)
    assert sorted(collect_row_counts(filtered_df)) == [
        row for row in ROWS[180:] if row[0] % 3
    ]


def test_edge_case_rows_get_valid_scores(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (7, "a"),
        (7, "a"),
        (8, generate_text(1, 200_000)),
    ]
    scores = (
        create_documents_df(spark, rows)
        .select("doc_id", model.score(text_statistics()))
        .collect()
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[0] == pytest.approx(dict(scores)[1], rel=1e-9)


@pytest.mark.parametrize(
    "known, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0), (2, 1)], 0.5)]
)
def test_score_equals_prior_for_uninformative_labels(spark, known, score):
    identical_df = create_statistics_df(spark, [(1, "same"), (2, "same")])
    scores_df = identical_df.select(
        fit_quality_model(identical_df, create_labels_df(spark, known)).score(
            F.col("statistics")
        )
    )
    assert [value for (value,) in scores_df.collect()] == pytest.approx([score, score])


def test_handles_empty_input_and_preserves_other_columns(spark, model):
    empty_model = fit_quality_model(
        create_statistics_df(spark, []), create_labels_df(spark, LABELS)
    )
    assert drop_low_quality(create_documents_df(spark, []), empty_model).collect() == []
    docs_df = create_documents_df(spark, ROWS[:3])
    assert_preserves_other_columns(
        lambda df: drop_low_quality(df, model), docs_df, "score", "statistics"
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    true_labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    result = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in result
    )
    assert all(row.predicted == (row.score >= 0.3) for row in result)
    for label in (0, 1):
        held_out_rows = [
            row
            for row in result
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9
