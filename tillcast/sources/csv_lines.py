"""Parse CSV files ingested as a table of ``file_name``, ``line_no`` and ``line_text``.

Line 1 of each file is its header. Lines are parsed independently and a file is never shuffled
into a single task, so file size is not a constraint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.functions.fields import (
    split_csv_fields_once,
    parse_header_names,
    typed_columns_sql,
)
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import ensure_min_parallelism


def with_header_layout(
    headers_df: DataFrame, header_col: str, schema: StructType
) -> DataFrame:
    """Add the header's ``width`` and each ``schema`` column's index, ``NAME_at`` (-1 if absent)."""
    index_exprs = (
        f"int(array_position(names, '{name}')) - 1 AS {name}_at"
        for name in schema.names
    )
    parsed_df = headers_df.withColumn("names", parse_header_names(header_col))
    return parsed_df.selectExpr(
        *headers_df.columns, "size(names) AS width", *index_exprs
    )


def parse_lines(
    lines_df: DataFrame, schema: StructType, is_header: str = "line_no = 1"
) -> DataFrame:
    """Parse each non-blank data line using its own file's header.

    Adds the ``schema`` columns, a ``raw`` struct with their original strings, and
    ``field_surplus``, the line's field count minus the header's.
    """
    header_lines_df = lines_df.filter(is_header).select("file_name", "line_text")
    # Materialize so the planner sees how small the headers are and can avoid shuffling the lines.
    headers_df = materialize(
        with_header_layout(header_lines_df, "line_text", schema).drop("line_text")
    )
    data_lines_df = ensure_min_parallelism(lines_df).filter(
        f"NOT ({is_header}) AND trim(line_text) != ''"
    )
    raw_sql = ", ".join(
        f"nullif(get(fields, {name}_at), '') AS {name}" for name in schema.names
    )
    return (
        data_lines_df.join(headers_df, "file_name", "left")
        .withColumn("fields", split_csv_fields_once("line_text"))
        .withColumn("field_surplus", F.size("fields") - F.col("width"))
        .selectExpr(*lines_df.columns, "field_surplus", f"struct({raw_sql}) AS raw")
        .selectExpr(
            "*",
            *typed_columns_sql({name: f"raw.{name}" for name in schema.names}, schema),
        )
    )


def scan_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Return typed records with their source file name and line number."""
    return parse_lines(lines_df, schema).select("file_name", "line_no", *schema.names)
