import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_arrow_table,
    collect_row_counts,
    generate_text,
)
from tillcast.llm import queries
from tillcast.llm.tables import SCHEMAS, read_corpus_table
from tillcast.sources.scratch import materialize

pytestmark = pytest.mark.usefixtures("vocabulary")

FOOTER = generate_text(1000, 10)
ITEM = generate_text(1001, 25)


def write_corpus(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def iter_stage_outputs(spark, docs, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        yield docs


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean = {i: generate_text(i, 150 + 3 * i) for i in range(60)}
    # These texts are deliberately corrupted for the test.
    low_quality = {i: generate_text(i, 150).replace(" ", "$$$ ") for i in range(60, 80)}
    with_footer = {i: f"{clean[i]}\n{FOOTER}" for i in range(6)}
    duplicates = {
        100: clean[10],
        101: f"{clean[11]}\n{FOOTER}",
        102: clean[12].replace(" ", "\t", 1),
    }
    contaminated = {110: f"{generate_text(110, 90)} {ITEM} {generate_text(111, 90)}"}
    footer_retained = {200: f"{generate_text(200, 200)}\n{FOOTER}"}
    data_dir = write_corpus(
        tmp_path,
        documents=list(
            (
                clean
                | low_quality
                | with_footer
                | duplicates
                | contaminated
                | footer_retained
            ).items()
        ),
        labels=[(i, int(i in clean)) for i in range(75)],
        benchmark=[(1, ITEM)],
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    *cleaned_dfs, tokens = iter_stage_outputs(spark, docs, data_dir)

    assert [
        dict(collect_row_counts(df, "doc_id", "text").elements()) for df in cleaned_dfs
    ] == [
        clean | with_footer | duplicates | contaminated | footer_retained,
        clean | duplicates | {101: clean[11]} | contaminated | footer_retained,
        clean | contaminated | footer_retained,
        clean | footer_retained,
    ]
    assert all(df.dtypes == docs.dtypes for df in cleaned_dfs)
    assert cleaned_dfs[-1].filter("NOT n_chars <=> length(text)").isEmpty()
    assert collect_row_counts(tokens, "doc_id", "round_trips") == {
        (i, True): 1 for i in clean | footer_retained
    }
    assert collect_row_counts(
        corpus_pipeline.run(spark, data_dir)
    ) == collect_row_counts(tokens)


def test_all_stages_handle_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(7, "twice")] * 2,
        (8, generate_text(1, 100_000)),
    ]
    data_dir = write_corpus(
        tmp_path, documents=rows, benchmark=[(None, None), (1, ITEM)]
    )
    colliding_cols = (
        "score",
        "statistics",
        "quality",
        "n_lines",
        "fingerprint",
        "leaks",
        "token_ids",
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.withColumns({name: F.lit("mine") for name in colliding_cols})
    *_, cleaned_df, tokens = iter_stage_outputs(spark, docs, data_dir)
    assert collect_row_counts(cleaned_df, *colliding_cols) == {
        ("mine",) * len(colliding_cols): 7
    }
    assert collect_row_counts(tokens, "doc_id", "round_trips") == {
        (doc_id, True): 1 for doc_id in (0, 3, 4, 5, None, 7, 8)
    }


@pytest.mark.parametrize(
    "query", [corpus_pipeline.run, queries.warc_round_trip, queries.quality_scores]
)
def test_handles_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
