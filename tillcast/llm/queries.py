"""Queries that run each corpus operator on a full table, replacing large outputs with digests.

Every query takes ``(spark, data_dir)``. The digests allow runs to be compared without the full text.
"""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import quality
from tillcast.llm.bpe import Vocabulary, with_decoded_bytes, with_token_ids
from tillcast.llm.decontamination import with_leaks
from tillcast.llm.license_scan import with_licenses
from tillcast.llm.line_dedup import drop_repeated_lines
from tillcast.llm.near_dedup import find_near_duplicate_groups
from tillcast.llm.neighbours import find_approximate_neighbours
from tillcast.llm.secret_scan import BASE_RULES, with_secrets
from tillcast.llm.substring_dedup import drop_repeated_passages
from tillcast.llm.tables import read_corpus_table
from tillcast.llm.warc_reader import (
    assemble_captures,
    get_metadata_field,
    read_records,
    resolve_revisits,
)
from tillcast.llm.warc_writer import PAGE_ID_FIELD, write_archives
from tillcast.sources.scratch import materialize, create_scratch_dir


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with similarity and matched item spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    spans_expr = (
        "transform(leaks, leak -> concat_ws(':', leak.item_id, leak.start, leak.end))"
    )
    return with_leaks(docs, read_corpus_table(spark, data_dir, "benchmark")).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "coalesce(array_max(leaks.similarity), 0) AS similarity",
        f"array_join({spans_expr}, ',') AS spans",
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 approximate nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_approximate_neighbours(
        vectors, vectors.filter("vec_id % 100 = 0"), k=10
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and boilerplate line counts, and a digest of the remaining text."""
    deduplicated = drop_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest for base rules."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return with_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_secrets(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop passages seen in earlier documents; return word counts and the remaining text's digest."""
    deduplicated = drop_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, read them back and return the stored metadata for each page."""
    archive_dir = f"{create_scratch_dir(spark, 'warc')}/archives"
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    captures = resolve_revisits(
        assemble_captures(read_records(spark, archive_dir).drop("payload"))
    )
    resolved_response = F.coalesce("original.response", "response")

    def get_page_id(metadata_col: str) -> Column:
        return get_metadata_field(F.col(metadata_col), PAGE_ID_FIELD).cast("long")

    return captures.select(
        get_page_id("metadata").alias("page_id"),
        resolved_response["payload_bytes"].alias("payload_bytes"),
        resolved_response["payload_sha1"].alias("payload_digest"),
        "response.record_type",
        get_page_id("original.metadata").alias("refers_to"),
        F.col("response.target_uri").alias("url"),
        F.col("request.first_line").alias("request_line"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""

    @F.arrow_udf("string")
    def ids_sha256(token_id_lists: pa.Array) -> pa.Array:
        packed = (
            ids.astype("<u4") for ids in token_id_lists.to_numpy(zero_copy_only=False)
        )
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()
        )

    vocabulary = load_standard_vocabulary()
    encoded = with_token_ids(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    return with_decoded_bytes(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        ids_sha256("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and the positions of its base phrase matches."""
    return (
        with_licenses(read_corpus_table(spark, data_dir, "documents"))
        .withColumn("base", F.expr("filter(detections, d -> d.kind = 'base')"))
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "bigint(array_min(base.start)) AS first_word",
            "bigint(array_max(base.start)) AS last_word",
            "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
            "array_join(licenses, ',') AS labels",
            "license_score AS score",
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 20% held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_stats = materialize(
        docs.select("doc_id", quality.text_statistics().alias("statistics"))
    )
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~quality.is_held_out()
    )
    score = quality.fit_quality_model(doc_stats, train_labels).score(
        F.col("statistics")
    )
    held_out = quality.is_held_out().alias("held_out")
    scored = doc_stats.select("doc_id", held_out, score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    )


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load ``byte_bpe_50k.tiktoken`` from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary.from_file(Path(tokenizer_dir, "byte_bpe_50k.tiktoken"))
