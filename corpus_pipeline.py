"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All but the last preserve their input columns, regardless
of name. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import quality
from tillcast.llm.bpe import with_round_trip
from tillcast.llm.decontamination import drop_contaminated
from tillcast.llm.documents import text_or_empty
from tillcast.llm.line_dedup import without_repeated_lines
from tillcast.llm.near_dedup import drop_near_duplicates
from tillcast.llm.queries import load_standard_vocabulary
from tillcast.llm.tables import read_corpus_table
from tillcast.sources.scratch import RollingCheckpoint, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the training labels and drop the documents it rejects.

    Null text is scored as empty, and identical texts get the same result. With no labels, all
    documents are kept.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~quality.is_held_out())
    training_stats = quality.compute_training_statistics(docs, labels)
    return quality.drop_low_quality(
        docs, quality.fit_quality_model(training_stats, labels)
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines repeated across many documents and recompute ``n_chars``.

    No rows are dropped. Null text becomes empty, and duplicate rows count as one document.
    """
    return without_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of SimHash near-duplicates.

    Null and empty texts count as duplicates of each other. Duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote a benchmark item.

    Null and empty texts are kept. If the benchmark is empty, all documents are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to its exact text.

    Null and empty texts have no tokens. Duplicate rows are preserved.
    """
    return with_round_trip(docs, load_standard_vocabulary()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == text_or_empty().cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed to Parquet, so losing an executor only recomputes part of
    one stage. Each checkpoint is released once the next stage's output is stored.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with RollingCheckpoint() as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint.store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
