import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    collect_row_counts,
    create_documents_df,
    generate_text,
)
from tillcast.llm import queries
from tillcast.llm.line_dedup import drop_repeated_lines, without_repeated_lines
from tillcast.plans.catalog import load_query_sql

BANNER = "Subscribe to our newsletter for more news"
RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def reference_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    max_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if max_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_line_in_five_documents_is_kept_only_in_highest_doc_id(spark):
    rows = [
        (1, f"a\n{BANNER}\nb"),
        (2, f" {BANNER.upper()}\r\n"),
        (3, BANNER),
        (4, BANNER),
    ]
    assert collect_row_counts(
        drop_repeated_lines(create_documents_df(spark, rows)), "n_dropped"
    ) == {(0,): 4}
    result = drop_repeated_lines(
        create_documents_df(spark, [*rows, (9, f"{BANNER}\n{BANNER}")])
    )
    assert sorted(collect_row_counts(result, *RESULT_COLUMNS)) == [
        (1, "a\nb", 3, 1),
        (2, "", 2, 1),
        (3, "", 1, 1),
        (4, "", 1, 1),
        (9, f"{BANNER}\n{BANNER}", 2, 0),
    ]


def test_handles_edge_case_rows_and_high_frequency_line(spark):
    rng = random.Random(1)
    lines = ["😀" * 39, "😀" * 40, "É" + BANNER, "é" + BANNER, f" {BANNER}", "", "\x0b"]
    lines += [generate_text(seed, 9) for seed in range(250)]
    rows = [(i, "\n".join([BANNER, *rng.choices(lines, k=3)])) for i in range(400)]
    rows += [(i, "\n".join(lines[:7])) for i in range(400, 405)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 500),
        *[(600, generate_text(999, 9))] * 6,
        (None, BANNER),
        (None, None),
    ]
    rows += [
        rows[0],
        (1, f"x\ny\n{BANNER}"),
        (-5, "\n".join([BANNER, "kept"] * 50_000)),
    ]
    result = drop_repeated_lines(create_documents_df(spark, rows))
    assert collect_row_counts(result, *RESULT_COLUMNS) == Counter(
        reference_line_dedup(rows)
    )


def test_handles_empty_input(spark):
    assert drop_repeated_lines(create_documents_df(spark, [])).collect() == []


def test_preserves_other_columns(spark):
    docs = create_documents_df(spark, [(i, BANNER) for i in range(5)])
    assert_preserves_other_columns(
        without_repeated_lines, docs, "line", "keeper", "n_lines"
    )
    result = drop_repeated_lines(docs.withColumn("N_LINES", F.lit("old")))
    assert collect_row_counts(result, "n_lines") == {(1,): 5}


def test_matches_sql_on_sample_documents(spark, sample_dir):
    query = queries.line_dedup
    assert_matches_sql(query(spark, sample_dir), load_query_sql(query), sample_dir)
