import itertools
import random
from collections import Counter

import pytest

from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    collect_row_counts,
    create_documents_df,
    generate_text,
)
from tillcast.llm import queries
from tillcast.llm.substring_dedup import drop_repeated_passages
from tillcast.plans.catalog import load_query_sql

RESULT_COLUMNS = ("doc_id", "text", "n_words", "n_removed", "repeats")


def reference_substring_dedup(rows, min_words=13):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - min_words + 1):
            first_doc_by_ngram.setdefault(
                tuple(words[start : start + min_words]), doc_id
            )
    for doc_id, words in tokenized:
        removed = [False] * len(words)
        for start in range(len(words) - min_words + 1):
            if (
                doc_id is not None
                and first_doc_by_ngram[tuple(words[start : start + min_words])] < doc_id
            ):
                removed[start : start + min_words] = [True] * min_words
        adjacent_flags = itertools.pairwise([False, *removed, False])
        boundaries = [
            position for position, (a, b) in enumerate(adjacent_flags) if a != b
        ]
        deduped_text = b" ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        ).decode()
        yield doc_id, deduped_text, len(words), sum(removed), tuple(
            zip(boundaries[::2], boundaries[1::2])
        )


def test_removes_13_word_duplicates_and_keeps_12_word_duplicates(spark):
    passage = generate_text(1, 13)
    short_passage = passage.partition(" ")[2]
    rows = [
        (1, f"{passage} {passage}"),
        (2, f"a\tb {passage}\n c"),
        (3, f"x {short_passage}"),
    ]
    assert sorted(
        collect_row_counts(
            drop_repeated_passages(create_documents_df(spark, rows)), *RESULT_COLUMNS
        )
    ) == [
        (1, f"{passage} {passage}", 26, 0, ()),
        (2, "a b c", 16, 13, ((2, 15),)),
        (3, f"x {short_passage}", 13, 0, ()),
    ]


@pytest.mark.parametrize("min_words, anchor_words", [(13, 6), (9, 1), (8, 8)])
def test_handles_false_positive_anchors_from_small_vocabulary(
    spark, min_words, anchor_words
):
    rows = [
        (seed, generate_text(seed, 60, vocabulary=2 if min_words > 9 else 3))
        for seed in range(120)
    ]
    result_df = drop_repeated_passages(
        create_documents_df(spark, rows), min_words, anchor_words
    )
    assert collect_row_counts(result_df, *RESULT_COLUMNS) == Counter(
        reference_substring_dedup(rows, min_words)
    )


def test_edge_case_rows_and_many_near_duplicates_match_reference(spark):
    rng = random.Random(2)

    def add_typos(text):
        return " ".join(
            word if rng.random() > 0.04 else "typo" for word in text.split()
        )

    rows = [(i, add_typos(generate_text(0, 80))) for i in range(300)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 400),
        rows[7],
        (7, generate_text(1, 40)),
        (None, generate_text(0, 80)),
    ]
    rows += [(500, "ha " * 3000), (501, "ha " * 20), (502, generate_text(3, 150_000))]
    rows += [
        (503, add_typos(generate_text(3, 150_000))),
        (504, f"{'x' * 9000} {generate_text(1, 40)}"),
    ]
    result_df = drop_repeated_passages(create_documents_df(spark, rows))
    assert collect_row_counts(result_df, *RESULT_COLUMNS) == Counter(
        reference_substring_dedup(rows)
    )


def test_handles_empty_input(spark):
    assert drop_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_preserves_other_columns(spark):
    docs_df = create_documents_df(
        spark, [(1, generate_text(1, 20)), (2, generate_text(1, 20))]
    )
    assert_preserves_other_columns(
        drop_repeated_passages, docs_df, "anchor", "places", "start", "words"
    )


def test_sample_documents_match_reference_sql(spark, sample_dir):
    query = queries.substring_dedup
    assert_matches_sql(query(spark, sample_dir), load_query_sql(query), sample_dir)
