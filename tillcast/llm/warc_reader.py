"""Read WARC archives and assemble their records into one nested row per capture."""

import gzip
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.workers import SEGMENT_BYTES, map_batches
from tillcast.operators.hot_keys import lookup_join
from tillcast.sources.scratch import materialize

RECORD_SCHEMA = (
    "record_type string, record_id string, concurrent_to array<string>, refers_to string,"
    " target_uri string, date string, stated_digest string,"
    " first_line string, fields array<struct<name: string, value: string>>, payload binary"
)
_GZIP_MAGIC = b"\x1f\x8b"
_BYTES_PER_HEADER = 512


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per record from WARC files, uncompressed or gzipped per file or per record.

    For an HTTP message, ``first_line`` holds the start line, ``fields`` the headers and ``payload``
    the raw body. A WARC fields block populates ``fields``; any other block goes in ``payload``.
    Field names are lowercased. ``payload_bytes`` and ``payload_sha1`` are computed from the bytes
    read. A task loads a whole file as stored (at most 2 GB) and unpacks it record by record. A
    corrupt archive fails the job with the file name instead of silently dropping records.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_batches(files, _parse_files, RECORD_SCHEMA).withColumns(
        {
            "date": F.col("date").try_cast("timestamp"),
            "payload_bytes": F.octet_length("payload").cast("long"),
            "payload_sha1": F.sha1("payload"),
        }
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit: ``response``, ``request`` and a ``metadata`` array.

    Each record is a struct with the columns of ``records``; drop ``payload`` first unless it is
    needed. Records are joined across files on ``WARC-Concurrent-To``. A record belongs to a
    response if either references the other, both reference a third record, or it references the
    response's request. ``request`` is null if there is none; if there are several, the one with the
    lowest record id is used. Records with no matching response are dropped. Duplicate responses
    each produce a row, while request and metadata records are deduplicated. Empty input produces
    empty output.
    """
    records = materialize(records)
    record = F.struct(*records.columns)
    join_key = F.explode(F.array_union(F.array("record_id"), "concurrent_to")).alias(
        "name"
    )
    responses = records.filter(F.col("record_type").isin("response", "revisit"))

    capture_keys = responses.select(
        F.col("record_id").alias("capture_id"), join_key
    ).union(
        records.filter("record_type = 'request'").select(
            F.explode("concurrent_to"), "record_id"
        )
    )
    related_records = records.filter(F.col("record_type").isin("request", "metadata"))
    related_by_capture = (
        capture_keys.distinct()
        .join(related_records.select(record.alias("record"), join_key), "name")
        .groupBy("capture_id")
        .agg(F.sort_array(F.collect_set("record")).alias("companions"))
    )

    def filter_by_type(record_type: str) -> Column:
        related = F.coalesce("companions", F.array())
        return F.filter(related, lambda r: r["record_type"] == record_type)

    return (
        responses.select(
            F.col("record_id").alias("capture_id"), record.alias("response")
        )
        .join(related_by_capture.hint("shuffle_hash"), "capture_id", "left")
        .select(
            "response",
            F.get(filter_by_type("request"), 0).alias("request"),
            filter_by_type("metadata").alias("metadata"),
        )
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an ``original`` column with the capture a revisit refers to, or null if there is none."""
    captures = materialize(
        captures.withColumn("_original_id", F.col("response.refers_to"))
    )
    is_revisit = F.col("response.record_type") == "revisit"
    revisits = captures.filter(is_revisit)
    responses = captures.filter(~is_revisit)
    originals = (
        responses.withColumn("_original_id", F.col("response.record_id"))
        .join(revisits.select("_original_id").distinct(), "_original_id", "semi")
        .select(
            "_original_id",
            F.struct("response", "request", "metadata").alias("original"),
        )
        .dropDuplicates(["_original_id"])
    )
    resolved = lookup_join(revisits.drop("original"), originals, ["_original_id"])
    return resolved.unionByName(responses.drop("original"), True).drop("_original_id")


def get_metadata_field(metadata: Column, name: str) -> Column:
    """Return the first value of a field in a capture's metadata records, or null if absent."""
    fields = F.flatten(metadata["fields"])
    return F.get(F.filter(fields, lambda field: field["name"] == name.lower()), 0)[
        "value"
    ]


def _parse_files(files: pa.RecordBatch) -> Iterator[list]:
    records, buffered_bytes = [], 0
    for path, content in zip(files["path"], files["content"]):
        stream = pa.BufferReader(content.as_buffer())
        if stream.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC:
            stream = gzip.GzipFile(fileobj=stream)
        try:
            for record in _parse_records(io.BufferedReader(stream, 2**16)):
                records.append(record)
                buffered_bytes += _BYTES_PER_HEADER + len(record[-1])
                if buffered_bytes >= SEGMENT_BYTES:
                    yield list(zip(*records))
                    records, buffered_bytes = [], 0
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            raise ValueError(f"{path} is not a whole WARC archive: {exc}") from exc
    if records:
        yield list(zip(*records))


def _parse_records(stream: BinaryIO) -> Iterator[tuple]:
    """Yield records, reading blocks by Content-Length so payloads aren't mistaken for records."""
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {line[:40]!r}")
        header_fields = _read_fields(stream)
        headers = dict(header_fields)
        length = int(headers.get("content-length", "missing"))
        block = io.BytesIO(stream.read(max(length, 0)))
        if len(block.getvalue()) != length:
            raise ValueError("a record is cut short")
        content_type = headers.get("content-type", "").lower()
        is_http = content_type.startswith("application/http")
        has_fields = is_http or content_type.startswith("application/warc-fields")
        yield (
            headers.get("warc-type"),
            headers.get("warc-record-id"),
            [value for name, value in header_fields if name == "warc-concurrent-to"],
            headers.get("warc-refers-to"),
            headers.get("warc-target-uri"),
            headers.get("warc-date"),
            headers.get("warc-payload-digest"),
            block.readline().strip().decode(errors="replace") if is_http else None,
            _read_fields(block) if has_fields else [],
            block.read(),
        )


def _read_fields(stream: BinaryIO) -> list[tuple[str, str]]:
    """Parse ``Name: value`` lines up to a blank line. Indented lines continue the prior value."""
    fields = []
    for line in stream:
        if line in (b"\r\n", b"\n"):
            break
        text = line.strip().decode(errors="replace")
        if fields and line[0] in b" \t":
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {text}".strip())
        else:
            name, _, value = text.partition(":")
            fields.append((name.lower(), value.lstrip(" \t")))
    return fields
