"""Small synthetic corpora for the tests."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï çödé 😀 x y \x00 İß",
    "two words",
]


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    return spark.createDataFrame(create_arrow_table(rows, schema)).repartition(3)


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    return create_df(spark, list(rows), "doc_id long, text string")


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    randrange = random.Random(seed).randrange
    return " ".join(f"w{randrange(vocabulary)}" for _ in range(n_words))


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row, converting arrays and structs to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, df.select(*columns or ["*"]).collect()))


def assert_preserves_other_columns(transform, docs: DataFrame, *names: str) -> None:
    """Assert that input columns named like the transform's internal columns are preserved."""
    names = (*names, "doc", "edit", "fields", "row", "position", "count", "odd.name")
    result = transform(docs.select("*", *(F.lit("mine").alias(name) for name in names)))
    assert set(collect_row_counts(result, *(f"`{name}`" for name in names))) == {
        ("mine",) * len(names)
    }
