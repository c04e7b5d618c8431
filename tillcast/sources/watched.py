"""Streaming file sources. Files must be added atomically, by a move or an atomic upload."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.functions.fields import split_csv_fields_once
from tillcast.sources.csv_files import MULTILINE_OPTIONS, text_schema, cast_fields
from tillcast.sources.csv_lines import parse_lines

Transform = Callable[[DataFrame], DataFrame]

# Approximate micro-batch size limit, so that progress through a backlog is checkpointed regularly.
BATCH_BYTES = 256 * 2**30


@dataclass(frozen=True)
class ParsedPerBatch:
    """A raw stream with a parser that must be applied to each micro-batch as a whole."""

    stream: DataFrame
    parse: Transform

    def transform(self, func: Transform) -> "ParsedPerBatch":
        """Apply ``func`` to the parsed rows, like ``DataFrame.transform``."""
        return ParsedPerBatch(self.stream, lambda batch_df: func(self.parse(batch_df)))


StreamSource = DataFrame | ParsedPerBatch


def watch_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files."""
    return _create_stream_reader(spark, batch_bytes).schema(schema).parquet(path)


def watch_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    multiline: bool = False,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream CSV files, mapping fields to ``schema`` by position.

    The first line of each file is always skipped, as are lines that are empty or all spaces.
    Every other line produces a row: extra fields are ignored, and missing, empty or malformed
    fields become null. Set ``multiline`` if quoted fields may contain line breaks; Spark's CSV
    parser then determines the record boundaries.
    """
    if multiline:
        raw_schema = text_schema(len(schema))
        reader = _create_stream_reader(spark, batch_bytes).options(
            **MULTILINE_OPTIONS, header=True
        )
        records_df = (
            reader.schema(raw_schema)
            .csv(path)
            .select(F.array(*raw_schema.names).alias("fields"))
        )
    else:
        lines_df = _watch_lines(spark, path, batch_bytes)
        data_lines_df = lines_df.filter("NOT is_header AND trim(line_text) != ''")
        records_df = data_lines_df.select(
            split_csv_fields_once("line_text").alias("fields")
        )
    return cast_fields(
        records_df, {name: idx for idx, name in enumerate(schema.names)}, schema
    )


def watch_csv_by_header(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    batch_bytes: int = BATCH_BYTES,
) -> ParsedPerBatch:
    """Stream CSV files, mapping fields to ``schema`` by the names in each file's header."""

    def parse_batch(lines_df: DataFrame) -> DataFrame:
        return parse_lines(lines_df, schema, "is_header").select(*schema.names)

    return ParsedPerBatch(_watch_lines(spark, path, batch_bytes), parse_batch)


def watch_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream the CSV files committed by another tillcast streaming job."""
    reader = _create_stream_reader(spark, BATCH_BYTES).options(
        **MULTILINE_OPTIONS, lineSep="\n"
    )
    return reader.schema(schema).csv(path)


def _create_stream_reader(spark: SparkSession, batch_bytes: int):
    # Raise maxFileAge for late files: by default Spark skips any over a week older than the newest.
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def _watch_lines(spark: SparkSession, path: str, batch_bytes: int) -> DataFrame:
    """Stream lines as ``file_name``, ``line_text`` and ``is_header`` (a file's first line).

    Spark has no expression for line numbers. However, each block is read sequentially regardless
    of task assignment, so the first line read from a file's first block is its header.
    """

    def mark_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_files = set()
        for batch in batches:
            files = batch["file_name"].dictionary_encode()
            row_indices = np.flatnonzero(
                batch["in_first_block"].to_numpy(zero_copy_only=False)
            )
            is_header = np.zeros(len(batch), bool)
            for file_idx, first_idx in zip(
                *np.unique(files.indices.to_numpy()[row_indices], return_index=True)
            ):
                file_name = files.dictionary[file_idx].as_py()
                is_header[row_indices[first_idx]] = file_name not in seen_files
                seen_files.add(file_name)
            yield batch.set_column(2, "is_header", pa.array(is_header))

    lines_df = _create_stream_reader(spark, batch_bytes).text(path)
    return lines_df.selectExpr(
        "_metadata.file_path AS file_name",
        "value AS line_text",
        "_metadata.file_block_start = 0 AS in_first_block",
    ).mapInArrow(mark_headers, "file_name string, line_text string, is_header boolean")
