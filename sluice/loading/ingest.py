"""Ingest raw loader messages into the bronze status log."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sluice.functions.text import is_blank, parse_json_fields
from sluice.functions.times import parse_utc
from sluice.schemas import STATUS_FEED, STATUS_LOG
from sluice.scratch import materialize
from sluice.sources.parquet import ParquetTable

ACCEPTED = "accepted"

# The string fields of a message's JSON body.
REPORT_FIELDS = ["table_name", "load_status", "start_time", "end_time", "error_message"]

# Stored messages are looked up in blocks of 2 ** 20 ids, or in one range if there are too many blocks.
ID_BLOCK_BITS = 20
MAX_ID_RANGES = 64

_ACCEPTED_SCHEMA = StructType(
    [*STATUS_LOG, STATUS_FEED["message_id"], STATUS_FEED["sent_at"]]
)
_QUARANTINE_SCHEMA = StructType([*STATUS_FEED, StructField("verdict", StringType())])


def validate_messages(feed: DataFrame) -> DataFrame:
    """Add each message's ``verdict`` and, if it is accepted, its parsed report fields.

    The verdict is 'malformed' if the body is not a JSON object, 'no_table_name' if the table name
    is blank, and 'bad_time' if a timestamp is present but invalid.
    """
    raw = F.col("raw")
    parsed_fields = {name: raw[name] for name in REPORT_FIELDS}
    has_invalid_timestamp = F.lit(False)
    for name in ("start_time", "end_time"):
        parsed_fields[name] = parse_utc(raw[name])
        has_invalid_timestamp |= raw[name].isNotNull() & parsed_fields[name].isNull()
    verdict = (
        F.when(raw.isNull(), "malformed")
        .when(is_blank(raw["table_name"]), "no_table_name")
        .when(has_invalid_timestamp, "bad_time")
        .otherwise(ACCEPTED)
    )
    is_accepted = F.col("verdict") == ACCEPTED
    return (
        feed.withColumn("raw", parse_json_fields("body", REPORT_FIELDS))
        .withColumn("verdict", verdict)
        .withColumns(
            {name: F.when(is_accepted, value) for name, value in parsed_fields.items()}
        )
        .drop("raw")
    )


def _build_id_range_filter(messages: DataFrame) -> Column:
    """Build a filter from a few ranges that cover the message ids, so scans can skip unrelated data.

    A single range would span the whole log as soon as one old message is redelivered.
    """
    message_id = F.col("message_id")
    bounds = (F.min(message_id).alias("first"), F.max(message_id).alias("last"))
    blocks = messages.groupBy(F.shiftright(message_id, ID_BLOCK_BITS)).agg(*bounds)
    ranges = blocks.take(MAX_ID_RANGES + 1)
    if len(ranges) > MAX_ID_RANGES:
        ranges = messages.select(*bounds).collect()
    return reduce(
        or_, (message_id.between(row.first, row.last) for row in ranges), F.lit(False)
    )


class StatusIngestor:
    """Appends each message once: to the status log if accepted, otherwise to a quarantine table.

    The log's files store the message id alongside the six declared columns, hidden from readers
    that use the declared schema. The tables themselves therefore track what has been ingested, so
    a rerun appends only missing messages, even after a failure between the two writes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.log = ParquetTable(spark, f"{folder}/bronze_load_status", _ACCEPTED_SCHEMA)
        self.quarantine = ParquetTable(
            spark, f"{folder}/status_quarantine", _QUARANTINE_SCHEMA
        )

    def record(self, feed: DataFrame) -> None:
        """Append the messages in ``feed`` that have not been ingested yet."""
        messages = materialize(validate_messages(feed.distinct()))
        id_range_filter = _build_id_range_filter(messages)
        is_accepted = F.col("verdict") == ACCEPTED
        accepted_df = messages.filter(is_accepted).drop("body", "verdict")
        rejected_df = messages.filter(~is_accepted).drop(*REPORT_FIELDS)
        for table, df in ((self.log, accepted_df), (self.quarantine, rejected_df)):
            table.append(
                df.join(table.read().filter(id_range_filter), "message_id", "left_anti")
            )

    def accepted(self) -> DataFrame:
        """Return the ingested reports, excluding rows written to the log by other means."""
        ingested_df = self.log.read().filter(F.isnotnull("message_id"))
        return ingested_df.select("message_id", "sent_at", *REPORT_FIELDS)

    def verdicts(self) -> DataFrame:
        """Return every stored message with its verdict and, if accepted, its report fields."""
        return (
            self.accepted()
            .withColumn("verdict", F.lit(ACCEPTED))
            .unionByName(self.quarantine.read(), allowMissingColumns=True)
            .select("message_id", "verdict", *REPORT_FIELDS)
        )
