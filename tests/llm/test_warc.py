"""WARC archives are well formed, and their records are reassembled into captures."""

import gzip
import zlib
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from sluice.llm import jobs, sql
from sluice.llm.warc_captures import assemble_captures, get_metadata_value
from sluice.llm.warc_files import read_records, write_archives
from tests.support import assert_matches_sql, create_df, rows

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2025, 4, 1, 12, tzinfo=timezone.utc)
# Synthetic page body that mimics the end of one WARC record and the start of another.
BODY_WITH_WARC_HEADER = "é" * 50 + "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"


def record(record_type, record_id, block, *extra_headers):
    headers = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <urn:x:{record_id}>",
        *extra_headers,
    ]
    return "\r\n".join(
        [*headers, f"content-length: {len(block)}", "", block, "", ""]
    ).encode()


def test_job_matches_reference_sql(spark, data_dir):
    assert assert_matches_sql(
        jobs.archived_pages(spark, data_dir), data_dir, sql.ARCHIVED_PAGES
    )


def test_job_handles_duplicate_payloads_across_files(spark, many_partitions, tmp_path):
    htmls = [
        None,
        "",
        "x" * 99,
        "x" * 100,
        "é" * 50,
        BODY_WITH_WARC_HEADER,
        BODY_WITH_WARC_HEADER,
        BODY_WITH_WARC_HEADER,
    ]
    pages = [
        (60 - n, f"http://a.example/{n}", htmls[n % len(htmls)]) for n in range(90)
    ]
    pages.append((99, None, "long " * 1_000_000))
    create_df(spark, PAGES_SCHEMA, pages).toPandas().to_parquet(
        tmp_path / "pages.parquet"
    )
    result_df = jobs.archived_pages(spark, str(tmp_path), str(tmp_path))
    assert assert_matches_sql(result_df, str(tmp_path), sql.ARCHIVED_PAGES) == len(
        pages
    )
    assert len(list(tmp_path.glob("warc/*.warc.gz"))) > 1


def test_edge_case_rows_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    pages = [
        (None, None, None),
        (1, "https://a.example/ü b?q=1#top", BODY_WITH_WARC_HEADER),
        (1, "https://a.example/ü b?q=1#top", BODY_WITH_WARC_HEADER),
        (2, "x\r\nWARC-Type: metadata", BODY_WITH_WARC_HEADER),
    ]
    df = create_df(spark, PAGES_SCHEMA, pages).withColumns(
        {"digest": F.lit(1), "key": F.lit(2)}
    )
    assert write_archives(df, f"{tmp_path}/warc", captured_at=NOON) == 3

    captures_df = assemble_captures(read_records(spark, f"{tmp_path}/warc"))
    page_ids = [
        get_metadata_value(column, "Page-ID")
        for column in ("metadata", "original.metadata")
    ]
    assert rows(
        captures_df.select(
            *page_ids, "url", "date", "response.status", "response.payload"
        )
    ) == [
        (None, None, "about:blank", NOON, 200, b""),
        (
            "1",
            None,
            "https://a.example/%C3%BC%20b?q=1#top",
            NOON,
            200,
            BODY_WITH_WARC_HEADER.encode(),
        ),
        (
            "2",
            "1",
            "x%0D%0AWARC-Type:%20metadata",
            NOON,
            200,
            BODY_WITH_WARC_HEADER.encode(),
        ),
    ]

    [archive] = tmp_path.glob("warc/*")
    remaining, blocks = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
        blocks.append(block[:-4])
        remaining = decompressor.unused_data
    assert len(blocks) == 10
    assert b"GET /%C3%BC%20b?q=1 HTTP/1.1\r\nHost: a.example\r\n\r\n" in blocks


def test_reads_third_party_archives(spark, tmp_path):
    content_type = "Content-Type: application/http"
    response = record(
        "response",
        2,
        "HTTP/1.0 404 Gone\n\nbody",
        content_type,
        "WARC-Concurrent-To: <urn:x:1>",
        "WARC-Concurrent-To:\r\n  <urn:x:3>",
        "WARC-Target-URI: <http://a.example/>",
    )
    records = [
        record("request", 1, "POST / HTTP/1.0\r\n\r\nq=1", content_type),
        record(
            "metadata",
            3,
            "outlink: a\r\noutlink: b\r\n",
            "WARC-Concurrent-To: <urn:x:2>",
        ),
        record("metadata", 4, "stray: yes", "WARC-Concurrent-To: <urn:x:absent>"),
        record("revisit", 5, "", "WARC-Refers-To: <urn:x:absent>"),
        record("resource", 6, "plain"),
        response,
    ]
    (tmp_path / "a.warc").write_bytes(response)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    captures_df = assemble_captures(read_records(spark, str(tmp_path)))
    columns = [
        "url",
        "response.status",
        "response.payload",
        "requests.body",
        "metadata.value",
    ]
    assert rows(captures_df, "record_id", *columns, "original") == [
        ("<urn:x:2>", "http://a.example/", 404, b"body", [b"q=1"], ["a", "b"], None),
        ("<urn:x:5>", None, None, None, [], [], None),
        ("<urn:x:6>", None, None, b"plain", [], [], None),
    ]

    (tmp_path / "cut.warc").write_bytes(response[:-10])
    with pytest.raises(Exception, match="cut.warc has a record that is cut off"):
        read_records(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, tmp_path):
    assert write_archives(create_df(spark, PAGES_SCHEMA, []), f"{tmp_path}/warc") == 0
    assert rows(assemble_captures(read_records(spark, f"{tmp_path}/warc"))) == []
