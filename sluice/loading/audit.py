"""The audit table: one row for each worklist entry that was loaded, blocked or failed."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.times import format_utc
from sluice.loading.control_tables import DEFAULT_TABLE_NAMES
from sluice.schemas import STATUS_LOG, validate, normalize_column_names
from sluice.sources.database import Database

Clock = Callable[[], datetime]


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(timezone.utc)


class AuditLog:
    """The append-only audit table of a database, created if it does not exist."""

    def __init__(
        self,
        database: Database,
        table: str = DEFAULT_TABLE_NAMES.audit,
        clock: Clock = utc_now,
    ):
        database.create(table, STATUS_LOG)
        self.database = database
        self.table = table
        self.clock = clock

    def append(self, records: DataFrame) -> None:
        """Append records in one write, setting ``last_updated``. A null ``table_name`` is rejected."""
        timestamped_records = records.withColumn("last_updated", F.lit(self.clock()))
        self.database.insert(self.table, validate(timestamped_records, STATUS_LOG))

    def read(self) -> DataFrame:
        """Return all audit records."""
        return normalize_column_names(self.database.read(self.table))


def with_record_text(audit: DataFrame) -> DataFrame:
    """Add ``record_text``, the record as a log line, with times in UTC and ``None`` for null."""
    fields = {
        "TableName": F.col("table_name"),
        "LoadStatus": F.col("load_status"),
        "StartTime": format_utc("start_time"),
        "EndTime": format_utc("end_time"),
        "ErrorMessage": F.col("error_message"),
    }
    parts = (
        F.concat(F.lit(f"{label}: "), F.coalesce(value, F.lit("None")))
        for label, value in fields.items()
    )
    return audit.withColumn("record_text", F.concat_ws(", ", *parts))
