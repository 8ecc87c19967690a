"""Write pages to WARC 1.1 archives and read records from WARC archives."""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.support import files
from sluice.llm.support.tasks import BATCH_BYTES, Batches, map_batches
from sluice.operators.joins import lookup_join
from sluice.scratch import release_scratch_files, materialize_to_parquet

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "page-id"
UNKNOWN_URL = "about:blank"

_RAW_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "head": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_URL_PARTS = re.compile(r"(?:[^:/?#]+://(?:[^/?#]*@)?([^/?#]*))?([^#]*)")


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> int:
    """Write a request, a response and a metadata record per page, and return the capture count.

    ``folder`` must be new. Each non-empty shuffle partition is written as a ``.warc.gz`` file with
    one gzip member per record. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id gets the response record and the others get a
    revisit record that refers to it. The id is stored in the metadata field ``page-id``.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. A null id sorts first
    and gets no metadata field. Rows with the same id, URL and HTML produce one capture. Other
    columns are ignored. Payloads are never truncated, and empty input leaves the folder empty.
    """
    folder = files.create_new_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = (
        pages.select(
            id_column, url_column, F.coalesce(html_column, F.lit("")).cast("binary")
        )
        .toDF("id", "url", "payload")
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn("key", F.md5(F.to_json(F.struct("id", "url", "digest"))))
    )
    dedup_candidates = materialize_to_parquet(
        captures.filter(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    originals = (
        dedup_candidates.groupBy("digest")
        .agg(
            F.min(F.struct("id", "key", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        .filter(F.col("pages") > 1)
    )
    revisits = materialize_to_parquet(
        lookup_join(dedup_candidates, originals, "digest")
        .filter(F.col("key") != F.col("original.key"))
        .select("key", "original")
        .distinct()
    )
    # Partition by capture key rather than payload digest so duplicates don't skew file sizes.
    sorted_captures = (
        captures.repartition("key")
        .join(revisits, "key", "left")
        .sortWithinPartitions("key")
    )
    capture_counts = map_batches(
        sorted_captures, partial(_write_archive, folder, date), "captures long"
    )
    total = capture_counts.agg(F.sum("captures")).first()[0]
    release_scratch_files(dedup_candidates, revisits)
    return total or 0


def _write_archive(folder: str, date: str, batches: Batches) -> Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    capture_count = 0
    info_fields = {
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    rows = chain.from_iterable(
        batch.to_pylist() for batch in chain([first_batch], batches)
    )
    with files.create(f"{folder}/{filename}") as out:
        info_id = _make_record_id("warcinfo", f"{folder}/{filename}", date)
        out.write(
            _serialize_record(
                "warcinfo", info_id, info_fields, b"format: WARC File Format 1.1\r\n"
            )
        )
        for _, group in groupby(rows, itemgetter("key")):
            out.write(b"".join(_build_page_records(next(group), date)))
            capture_count += 1
    yield pa.record_batch({"captures": [capture_count]})


def _make_record_id(record_type: str, key: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_type} {key} {date}').urn}>"


def _escape_url(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters so a URL cannot break a header."""
    return quote(url or UNKNOWN_URL, safe=punctuation)


def _serialize_record(
    record_type: str, record_id: str, fields: dict[str, str], block: bytes
) -> bytes:
    header_fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        **fields,
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in header_fields.items())
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)
    return gzip.compress(record, compresslevel=1, mtime=0)


def _build_page_records(page: dict, date: str) -> Iterator[bytes]:
    """Yield the serialized request, response (or revisit) and metadata records for a page."""
    uri = _escape_url(page["url"])
    response_id = _make_record_id("response", page["key"], date)
    common_fields = {"WARC-Date": date, "WARC-Target-URI": uri}

    def build_companion_record(
        record_type: str, content_type: str, block: str
    ) -> bytes:
        fields = {
            **common_fields,
            "WARC-Concurrent-To": response_id,
            "Content-Type": content_type,
        }
        return _serialize_record(
            record_type,
            _make_record_id(record_type, page["key"], date),
            fields,
            block.encode(),
        )

    host, path = _URL_PARTS.match(uri).groups("")
    request = f"GET /{path.removeprefix('/')} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    yield build_companion_record(
        "request", "application/http; msgtype=request", request
    )

    fields = {
        **common_fields,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    ).encode()
    if original := page["original"]:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id("response", original["key"], date)
        fields["WARC-Refers-To-Target-URI"] = _escape_url(original["url"])
        fields["WARC-Refers-To-Date"] = date
        yield _serialize_record("revisit", response_id, fields, http_head)
    else:
        yield _serialize_record(
            "response", response_id, fields, http_head + page["payload"]
        )

    metadata = (
        "" if page["id"] is None else f"{PAGE_ID_FIELD}: {quote(str(page['id']))}\r\n"
    )
    yield build_companion_record("metadata", "application/warc-fields", metadata)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``folder`` into one row per record.

    The columns are archive, record_id, record_type, url, date, concurrent_to (an array), refers_to,
    head (the WARC header as text), http_head and payload. The payload is the raw content block
    without HTTP headers. Each task streams one file, one record at a time. Truncated files and
    non-WARC content raise an error to prevent silent data loss.
    """
    paths = files.list_files(spark, folder, (".warc", ".warc.gz"))
    broadcast_paths = spark.sparkContext.broadcast(paths)

    def read_partition(batches: Batches) -> Batches:
        for file_index in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            yield from _read_archive(broadcast_paths.value[file_index])

    def get_header_values(name: str) -> Column:
        return F.regexp_extract_all(
            "head", F.lit(rf"(?i)\n{name}:[ \t]*([^\r\n]*[^\s])")
        )

    def get_header_value(name: str) -> Column:
        return F.get(get_header_values(name), 0)

    file_indices = spark.range(len(paths), numPartitions=max(len(paths), 1))
    schema = "archive string, head string, http_head string, payload binary"
    return map_batches(file_indices, read_partition, schema).select(
        "archive",
        get_header_value("WARC-Record-ID").alias("record_id"),
        F.lower(get_header_value("WARC-Type")).alias("record_type"),
        F.regexp_replace(get_header_value("WARC-Target-URI"), "^<(.*)>$", "$1").alias(
            "url"
        ),
        F.try_to_timestamp(get_header_value("WARC-Date")).alias("date"),
        get_header_values("WARC-Concurrent-To").alias("concurrent_to"),
        get_header_value("WARC-Refers-To").alias("refers_to"),
        "head",
        "http_head",
        "payload",
    )


def _read_archive(path: str) -> Batches:
    rows, buffered_bytes = [], 0
    with files.read(path) as file:
        for header, block in _split_records(file, path):
            http_head, payload = None, block
            if _HTTP_CONTENT_TYPE.search(header):
                raw_http_head, *rest = _BLANK_LINE.split(block, maxsplit=1)
                http_head, payload = raw_http_head.decode("latin-1"), b"".join(rest)
            rows.append((path, header.decode(errors="replace"), http_head, payload))
            buffered_bytes += len(header) + len(block)
            if buffered_bytes >= BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=_RAW_RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_RAW_RECORD_SCHEMA)


def _split_records(file: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    """Yield (header, content block) for each record, unfolding header continuation lines."""
    for version_line in file:
        if version_line.isspace():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(
                f"{path} has {version_line[:40]!r} where a record should begin"
            )
        lines = [version_line.rstrip()]
        while line := file.readline().rstrip():
            lines.append(
                lines.pop() + b" " + line.lstrip() if line[:1] in b" \t" else line
            )
        header = b"\n".join(lines)
        length_match = _CONTENT_LENGTH.search(header)
        if not length_match or len(block := file.read(int(length_match[1]))) < int(
            length_match[1]
        ):
            raise ValueError(f"{path} has a record that is cut off or lacks its length")
        yield header, block
