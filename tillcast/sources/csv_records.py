"""Parallel reader for large CSV files whose quoted fields may contain newlines.

Spark reads such a file in one task, because a line alone does not show whether it starts inside
quotes. This reader splits the file into blocks as plain text and evaluates each block for both
initial quote states. One summary row per block then resolves the actual state, and only multiline
records are reassembled.
"""

import re
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillcast.sources.files import read_first_bytes
from tillcast.sources.scratch import materialize

# Files up to Spark's default split size do not benefit from splitting.
WHOLE_FILE_BYTES = 128 * 2**20

_HEADER_BYTES = 2**20
_COMPRESSED_EXTENSIONS = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".lzo",
    ".snappy",
    ".zst",
    ".zstd",
)

# Only a leading quote opens a quoted field, so the one in 12" pizza is treated as a literal.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!"))[^,]*+'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def find_splittable_files(spark: SparkSession, path: str) -> dict[str, bytes]:
    """Map each large, uncompressed file whose first line ends in LF or CRLF to that line ending."""
    files_df = spark.read.format("binaryFile").load(path).select("_metadata.*")
    endings = {}
    for (file_path,) in (
        files_df.filter(f"file_size > {WHOLE_FILE_BYTES}").select("file_path").collect()
    ):
        if not file_path.lower().endswith(_COMPRESSED_EXTENSIONS):
            eol_match = re.search(
                rb"\r\n?|\n", read_first_bytes(spark, unquote(file_path), _HEADER_BYTES)
            )
            if eol_match and eol_match[0] != b"\r":
                endings[file_path] = eol_match[0]
    return endings


def read_records(
    spark: SparkSession, path: str, endings: Mapping[str, bytes]
) -> DataFrame:
    """Return ``file_name`` and ``value`` for each record, excluding headers.

    Reads only the files in ``endings``, as returned by :func:`find_splittable_files`.
    """
    # Materialize so that all downstream steps see the same blocks and line numbers.
    lines_df = materialize(_read_numbered_lines(spark, path, endings))
    record_map_df = materialize(_map_lines_to_records(lines_df))
    single_line_df = lines_df.join(record_map_df, "line_no", "anti").filter("filled")
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line_no", "value")))
    multiline_df = (
        lines_df.join(record_map_df.filter("record_no > 0"), "line_no")
        .groupBy("file_name", "record_no")
        .agg(F.array_join(sorted_lines["value"], "\n").alias("value"))
    )
    return single_line_df.select("file_name", "value").union(
        multiline_df.select("file_name", "value")
    )


def _read_numbered_lines(
    spark: SparkSession, path: str, endings: Mapping[str, bytes]
) -> DataFrame:
    """Read lines with their line numbers and quote state flags.

    ``opens`` and ``stays`` indicate whether a line ends inside quotes when it starts outside or
    inside them, respectively. ``line_no`` is unique and increases within a ``block``.
    """
    file_path = F.col("_metadata.file_path")
    value = F.col("value")
    is_crlf = file_path.isin(
        [file for file, ending in endings.items() if ending == b"\r\n"]
    )
    lines_df = spark.read.text(path, lineSep="\n").filter(file_path.isin(list(endings)))
    return lines_df.select(
        file_path.alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_no"),
        F.when(is_crlf, F.regexp_replace(value, r"\r\z", ""))
        .otherwise(value)
        .alias("value"),
    ).withColumns(
        {
            "filled": value != "",
            "opens": value.contains('"') & ~value.rlike(_COMPLETE_RECORD_PATTERN),
            "stays": ~value.contains('"')
            | ~F.concat(F.lit('"'), value).rlike(_COMPLETE_RECORD_PATTERN),
        }
    )


def _map_lines_to_records(lines_df: DataFrame) -> DataFrame:
    """Map ``line_no`` to ``record_no`` for headers (record 0) and multiline records."""
    preceding_lines = _preceding_rows_window(
        Window.partitionBy("file_name", "block").orderBy("line_no")
    )
    preceding_blocks = _preceding_rows_window(
        Window.partitionBy("file_name").orderBy("block")
    )

    def ends_in_quotes(start_state_col: str) -> Column:
        return F.expr(f"if({start_state_col}, stays, opens)")

    def ends_record(start_state_col: str) -> Column:
        return F.col("filled") & ~ends_in_quotes(start_state_col)

    quote_states_df = lines_df.withColumns(
        {
            "from_outside": _starts_in_quotes(preceding_lines, at_first=False),
            "from_inside": _starts_in_quotes(preceding_lines, at_first=True),
        }
    )
    blocks_df = quote_states_df.groupBy("file_name", "block").agg(
        F.max_by(ends_in_quotes("from_outside"), "line_no").alias("opens"),
        F.max_by(ends_in_quotes("from_inside"), "line_no").alias("stays"),
        F.count_if(ends_record("from_outside")).alias("ends_from_outside"),
        F.count_if(ends_record("from_inside")).alias("ends_from_inside"),
    )
    record_offset = F.sum(
        F.expr("if(inside, ends_from_inside, ends_from_outside)")
    ).over(preceding_blocks)
    block_starts_df = blocks_df.withColumn(
        "inside", _starts_in_quotes(preceding_blocks, at_first=False)
    ).select(
        "file_name",
        "block",
        "inside",
        F.coalesce(record_offset, F.lit(0)).alias("first_record"),
    )
    record_no = F.col("first_record") + F.count_if(ends_record("quoted")).over(
        preceding_lines
    )
    return (
        quote_states_df.join(block_starts_df, ["file_name", "block"])
        .withColumn("quoted", F.expr("if(inside, from_inside, from_outside)"))
        .withColumn("record_no", record_no)
        .filter("quoted OR opens OR record_no = 0")
        .select("line_no", "record_no")
    )


def _preceding_rows_window(ordered_window: WindowSpec) -> WindowSpec:
    return ordered_window.rowsBetween(Window.unboundedPreceding, -1)


def _starts_in_quotes(preceding_rows: WindowSpec, *, at_first: bool) -> Column:
    """Return whether a line or block starts inside quotes, given the initial state ``at_first``.

    The nearest preceding row whose end state is independent of its start state resets the quote
    state. Each later row that ends in the opposite state from its start toggles it.
    """
    opens, stays = F.col("opens"), F.col("stays")
    is_toggled = F.count_if(opens & ~stays).over(preceding_rows) % 2 == 1
    base_state = F.last(
        F.when(opens == stays, opens != is_toggled), ignorenulls=True
    ).over(preceding_rows)
    return F.coalesce(base_state, F.lit(at_first)) != is_toggled
