"""Corpus table schemas and reader. Each table is a Parquet file or directory under one root."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality long",
    "embeddings": "vec_id long, embedding array<double>",
    "pages": "page_id long, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/name.parquet``, widening narrower numeric types to match the schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
