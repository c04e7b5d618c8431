"""Column expressions and joins shared by the text operators. All run natively in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, f"[{WHITE_SPACE}]"), "")


def digest(text: Column) -> Column:
    """Return SHA-256 truncated to 16 bytes. A 64-bit hash would collide among billions of texts."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``func`` references it for each array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def document_key() -> Column:
    """Build a composite key of id and text hash to disambiguate null or duplicate ids."""
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct_col)
    columns = {
        field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names
    }
    return df.withColumns(columns).drop(temp_col)


def rewrite(
    docs: DataFrame, edits: DataFrame, apply_edit: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``edits`` to the documents and add the struct fields of ``apply_edit(edit)``.

    ``edits`` has one row per ``doc``, a :func:`document_key`; unmatched documents get a null
    ``edit``. As ``edits`` is much smaller, it is the build side of a shuffle hash join, which
    avoids sorting the documents.
    """
    key = unique_column_name(docs, "doc")
    edit_col = unique_column_name(docs, "edit")
    edits = edits.select(F.col("doc").alias(key), F.col("edit").alias(edit_col))
    joined = docs.withColumn(key, document_key()).join(
        edits.hint("shuffle_hash"), key, "left"
    )
    return with_struct_fields(joined, apply_edit(F.col(edit_col))).drop(key, edit_col)
