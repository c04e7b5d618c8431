"""Write pages as WARC 1.1 archives (ISO 28500). Records are built with column expressions."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.hot_keys import with_group_totals
from tillcast.sources.scratch import held, materialize

PAGE_ID_FIELD = "page-id"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_END = "\r\n\r\n"


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    pages_per_file: int = 2000,
) -> None:
    """Write a response, a request and a metadata record per (``page_id``, ``url``, ``html``).

    Request and metadata records reference the response in ``WARC-Concurrent-To``, and the metadata
    holds the page id. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    page with the highest id stores the payload, and the others get a revisit record referring to
    it. Files are gzipped. Spark names them ``part-*.txt.gz`` and commits them, so writes work on
    any file system and tolerate task retries. ``path`` must not exist.

    Null ``html`` becomes an empty payload, and pages are never truncated. A null URL is omitted,
    and line breaks in a URL are percent-encoded. Rows tied for the highest id are all written as
    responses, and null ids sort lowest. Record ids are derived from the row, so a duplicate row
    writes the same capture twice. Other columns are ignored. Empty input produces an archive with
    no records.
    """
    payload = F.coalesce("html", F.lit(""))
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A").alias(
            "url"
        ),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    ).withColumn("identity", F.to_json(F.struct("page_id", "url", "digest")))
    revisits = _find_revisits(
        captures.filter(F.octet_length("payload") >= min_revisit_bytes)
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = F.concat_ws(
        _RECORD_END,
        _build_response_record(date),
        _build_request_record(date),
        _build_metadata_record(date),
    )
    (
        captures.join(revisits.hint("shuffle_hash"), "identity", "left")
        .select(records)
        .write.option("maxRecordsPerFile", pages_per_file)
        .option("zlib.compress.level", "BEST_SPEED")
        .text(path, compression="gzip", lineSep=_RECORD_END)
    )


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Map each capture with a duplicate payload to the ``original`` capture that stores it."""
    with held(captures.drop("payload")) as capture_digests:
        canonical_capture = F.max(F.struct("page_id", "identity", "url"))
        revisits = with_group_totals(
            capture_digests, ["digest"], original=canonical_capture
        ).filter("NOT page_id <=> original.page_id")
        return materialize(revisits.select("identity", "original").distinct())


def _build_response_record(date: str) -> Column:
    is_revisit = F.col("original").isNotNull()
    http_header = _format_header_block(
        F.lit("HTTP/1.1 200 OK"),
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.octet_length("payload"),
        },
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("response"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("response", "original.identity"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    return _format_record(
        date,
        fields,
        F.concat(http_header, F.when(is_revisit, "").otherwise(F.col("payload"))),
    )


def _build_request_record(date: str) -> Column:
    target = F.coalesce(
        F.nullif(F.try_parse_url("url", F.lit("FILE")), F.lit("")), F.lit("/")
    )
    host = F.try_parse_url("url", F.lit("HOST"))
    block = _format_header_block(
        F.concat(F.lit("GET "), target, F.lit(" HTTP/1.1")), {"Host": host}
    )
    return _format_record(
        date,
        _concurrent_record_headers("request", "application/http; msgtype=request"),
        block,
    )


def _build_metadata_record(date: str) -> Column:
    block = _format_header_lines({PAGE_ID_FIELD: F.col("page_id")})
    return _format_record(
        date, _concurrent_record_headers("metadata", "application/warc-fields"), block
    )


def _concurrent_record_headers(
    record_type: str, content_type: str
) -> dict[str, Column]:
    return {
        "WARC-Type": F.lit(record_type),
        "WARC-Record-ID": _record_id(record_type),
        "WARC-Concurrent-To": _record_id("response"),
        "Content-Type": F.lit(content_type),
    }


def _format_record(date: str, fields: dict[str, Column], block: Column) -> Column:
    common_fields = {
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "Content-Length": F.octet_length(block),
    }
    return F.concat(
        _format_header_block(F.lit("WARC/1.1"), fields | common_fields), block
    )


def _record_id(record_type: str, identity_col: str = "identity") -> Column:
    """Build a name-based UUID that is deterministic across tasks and retries."""
    digest = F.sha1(F.concat(F.lit(record_type), identity_col))
    uuid_pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-5$3-8$4-$5>")


def _format_header_block(first_line: Column, fields: dict[str, Column]) -> Column:
    return F.concat(
        first_line, F.lit("\r\n"), _format_header_lines(fields), F.lit("\r\n")
    )


def _format_header_lines(fields: dict[str, Column]) -> Column:
    """Format each non-null field as a ``Name: value`` line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
        for name, value in fields.items()
    )
    return F.concat_ws("", *lines)
