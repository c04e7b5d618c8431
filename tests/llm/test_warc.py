import gzip
import hashlib
from collections import Counter
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_arrow_table,
    collect_row_counts,
    read_sample_rows,
    create_df,
)
from tillcast.llm import queries
from tillcast.llm.tables import SCHEMAS
from tillcast.llm.warc_reader import assemble_captures, read_records, resolve_revisits
from tillcast.llm.warc_writer import write_archives

RESULT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def reference_payload_dedup(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    max_id_by_payload = dict(
        map(reversed, sorted(row for row in payloads if row[0] is not None))
    )
    for page_id, payload in payloads:
        original_id = (
            max_id_by_payload.get(payload) if len(payload) >= 1000 else page_id
        )
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields


def make_warc_record(record_type, record_id, *concurrent_to, block=b""):
    """Build a synthetic WARC record formatted as a third-party crawler might write it."""
    lines = ["WARC/1.0", f"warc-type:{record_type}", "WARC-Record-ID:", f" {record_id}"]
    lines += [f"WARC-Concurrent-To: {concurrent_id}" for concurrent_id in concurrent_to]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""])
    return header.encode() + block + b"\r\n\r\n"


def test_writes_standard_records_and_deduplicates_payloads(spark, tmp_path):
    html = "é" * 500
    rows = [(1, "http://a.test/x?y", html), (2, "http://b.test", html)]
    pages_df = create_df(spark, rows, SCHEMAS["pages"])
    pages_df = pages_df.withColumns(
        {name: F.lit("mine") for name in ("payload", "digest", "original")}
    )
    write_archives(
        pages_df, str(tmp_path / "out"), captured_at=datetime(2020, 1, 2, tzinfo=UTC)
    )
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/part-*")
    )
    assert content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n")
    assert content.count(html.encode()) == 1
    assert content.count(b"\r\nWARC-Date: 2020-01-02T00:00:00Z\r\n") == 6

    captures_df = resolve_revisits(
        assemble_captures(read_records(spark, str(tmp_path / "out")))
    )
    columns = "response.record_type", "request.first_line", "response.payload"
    assert collect_row_counts(captures_df, *columns, "original.response.payload") == {
        ("revisit", "GET /x?y HTTP/1.1", b"", html.encode()): 1,
        ("response", "GET / HTTP/1.1", html.encode(), None): 1,
    }


def test_joins_records_across_files_regardless_of_reference_direction(spark, tmp_path):
    responses = [
        make_warc_record(
            "response", "<r1>", block=make_warc_record("response", "<inside>") + b"\xff"
        ),
        make_warc_record("response", "<r2>", "<q2>"),
        make_warc_record("revisit", "<r3>"),
        make_warc_record("warcinfo", "<info>"),
    ]
    requests_and_metadata = [
        make_warc_record("request", "<q1>", "<r1>"),
        make_warc_record("metadata", "<m1>", "<r1>", "<q1>"),
        make_warc_record("metadata", "<m1b>", "<q1>"),
        make_warc_record("request", "<q2>"),
        make_warc_record("metadata", "<m2>", "<q2>"),
        make_warc_record("request", "<unanswered>", "<missing>"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(responses))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, requests_and_metadata * 2))
    )
    captures_df = resolve_revisits(
        assemble_captures(read_records(spark, str(tmp_path)))
    )
    id_columns = (
        f"{record_type}.record_id"
        for record_type in ("response", "request", "metadata")
    )
    assert collect_row_counts(captures_df, *id_columns, "original") == {
        ("<r1>", "<q1>", ("<m1>", "<m1b>"), None): 1,
        ("<r2>", "<q2>", ("<m2>",), None): 1,
        ("<r3>", None, (), None): 1,
    }


# These archives are deliberately corrupted for the test.
@pytest.mark.parametrize(
    "content",
    [
        b"<html>",
        make_warc_record("response", "<r>", block=b"abcdef")[:-6],
        gzip.compress(make_warc_record("response", "<r>"))[:-9],
    ],
    ids=["no archive", "record cut short", "gzip cut short"],
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(
        PythonException, match="damaged.warc is not a whole WARC archive"
    ):
        read_records(spark, str(tmp_path)).collect()


def test_edge_case_pages_and_many_duplicates_round_trip(spark, tmp_path):
    pages = [(i, f"http://a.test/{i}", "x" * 1000) for i in range(300)]
    pages += [(i, "no url\r\nWARC-Type: revisit", "y" * 999) for i in (400, 401)]
    pages += [(402, None, None), (403, "", "")]
    pages += [(404, "é %", "\r\n\r\nWARC/1.1\r\n\x00😀" * 200_000)]
    pages += [pages[0], pages[299], (299, None, "x" * 1000), (None, None, "x" * 1000)]
    pages += [(None, None, "z" * 1000), (-1, None, "z" * 1001)]
    pq.write_table(
        create_arrow_table(pages, SCHEMAS["pages"]), tmp_path / "pages.parquet"
    )
    result_df = queries.warc_round_trip(spark, str(tmp_path))
    assert collect_row_counts(result_df, *RESULT_COLUMNS) == Counter(
        reference_payload_dedup(pages)
    )


def test_sample_pages_match_reference(spark, sample_dir):
    pages = read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    result_df = queries.warc_round_trip(spark, sample_dir)
    assert collect_row_counts(result_df, *RESULT_COLUMNS) == Counter(
        reference_payload_dedup(pages)
    )
