"""Assemble WARC records into one nested row per capture."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.joins import lookup_join
from sluice.scratch import materialize_to_parquet

CAPTURE_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")


def assemble_captures(records: DataFrame, *, payloads: bool = True) -> DataFrame:
    """Join each response, revisit or resource record with its request and metadata records.

    ``records`` comes from ``read_records``. Two records are linked if either references the other
    in WARC-Concurrent-To, even across files. Each row has record_id, record_type, url, date and

    - ``response``: status, http_head, payload_bytes, payload_digest (hex SHA-256) and payload,
      which is null if ``payloads`` is false. A revisit gets the payload of its original;
    - ``requests``: an array of (record_id, http_head, body);
    - ``metadata``: the (name, value) fields of all its metadata records;
    - ``original``: for a revisit, the record_id and metadata of the capture that it refers to.

    Records are deduplicated. Missing companion records give empty arrays, and ``original`` is
    null if a revisit's original is missing. Records without an id, and companion records that
    match no capture, are dropped.
    """
    record_type = F.col("record_type")
    is_companion = record_type.isin(*COMPANION_TYPES)
    has_payload = record_type.isin("response", "resource")
    staged_records = materialize_to_parquet(
        records.filter(F.col("record_id").isNotNull()).select(
            *(
                "record_id",
                "record_type",
                "url",
                "date",
                "concurrent_to",
                "refers_to",
                "http_head",
            ),
            F.when(is_companion, F.col("payload")).alias("body"),
            F.when(
                has_payload,
                F.struct(
                    F.length("payload").cast("long").alias("payload_bytes"),
                    F.sha2("payload", 256).alias("payload_digest"),
                    F.when(F.lit(payloads), F.col("payload")).alias("payload"),
                ),
            ).alias("content"),
        )
    )
    capture_records = staged_records.filter(record_type.isin(*CAPTURE_TYPES))
    captures = capture_records.dropDuplicates(["record_id"]).join(
        _collect_companion_records(
            capture_records, staged_records.filter(is_companion)
        ),
        "record_id",
        "left",
    )
    is_linked_revisit = (record_type == "revisit") & F.col("refers_to").isNotNull()
    # Filter to the few revisited captures first to avoid shuffling every payload again.
    revisited_ids = (
        capture_records.filter(is_linked_revisit)
        .select(F.col("refers_to").alias("record_id"))
        .distinct()
    )
    originals = captures.join(revisited_ids, "record_id", "left_semi").select(
        F.col("record_id").alias("refers_to"),
        "content",
        F.struct("record_id", "metadata").alias("original"),
    )
    revisits = lookup_join(
        captures.filter(is_linked_revisit).drop("content"),
        originals,
        "refers_to",
        "left",
    )
    status = F.regexp_extract("http_head", r"^HTTP/\S+ +(\d{3})", 1).try_cast("int")
    return (
        captures.filter(~is_linked_revisit)
        .unionByName(revisits, allowMissingColumns=True)
        .select(
            *("record_id", "record_type", "url", "date"),
            F.struct(status.alias("status"), "http_head", "content.*").alias(
                "response"
            ),
            *(
                F.coalesce(name, F.array()).alias(name)
                for name in ("requests", "metadata")
            ),
            "original",
        )
    )


def get_metadata_value(fields: Column | str, name: str) -> Column:
    """Return the first value of field ``name`` in a ``metadata`` array, or null if it is missing."""
    return F.get(
        F.filter(fields, lambda field: F.lower(field["name"]) == name.lower()), 0
    )["value"]


def _collect_companion_records(
    capture_records: DataFrame, companions: DataFrame
) -> DataFrame:
    """Aggregate companion records by capture id into (record_id, requests, metadata) rows."""
    concurrent_id = F.explode("concurrent_to")
    companion_refs = capture_records.select(
        F.col("record_id").alias("capture"), concurrent_id.alias("record_id")
    )
    columns = ["capture", "record_type", "record_id", "http_head", "body"]
    links = companions.withColumn("capture", concurrent_id).select(*columns)
    links = links.union(
        lookup_join(companion_refs, companions, "record_id").select(*columns)
    )

    def collect_records(record_type: str, *fields: str) -> Column:
        return F.sort_array(
            F.collect_set(
                F.when(F.col("record_type") == record_type, F.struct(*fields))
            )
        )

    metadata_records = collect_records("metadata", "record_id", "body")
    return links.groupBy(F.col("capture").alias("record_id")).agg(
        collect_records("request", "record_id", "http_head", "body").alias("requests"),
        F.flatten(F.transform(metadata_records, _parse_metadata_fields)).alias(
            "metadata"
        ),
    )


def _parse_metadata_fields(record: Column) -> Column:
    """Parse the ``name: value`` lines of a metadata record into an array of structs."""
    body = F.make_valid_utf8(record["body"].cast("string"))
    pattern = F.lit(r"(?m)^([^\s:]+):[ \t]*([^\r\n]*)")
    names, values = (F.regexp_extract_all(body, pattern, group) for group in (1, 2))
    return F.zip_with(
        names, values, lambda n, v: F.struct(n.alias("name"), v.alias("value"))
    )
