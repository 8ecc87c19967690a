"""Persist the outcome of every target in every run, including targets with no audit record."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.loading import outcomes
from sluice.loading.audit import AuditLog

OUTCOMES_TABLE = "silver_load_outcomes"
JOURNAL_SCHEMA = (
    StructType([*outcomes.OUTCOME_SCHEMA])
    .add("run_id", "string")
    .add("attempt", "integer")
)


class RunJournal:
    """Records one run attempt in ``OUTCOMES_TABLE`` and the audit table of the same database."""

    def __init__(
        self, audit_log: AuditLog, run_id: str | None = None, attempt: int = 1
    ):
        audit_log.database.create(OUTCOMES_TABLE, JOURNAL_SCHEMA)
        self.audit = audit_log
        self.run_id = (
            run_id or f"{audit_log.clock():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        self.attempt = attempt

    @property
    def whereabouts(self) -> str:
        """A human-readable description of where :meth:`outcomes` are stored."""
        table_path = f"{self.audit.database.location}/{OUTCOMES_TABLE}"
        return f"{table_path} under run_id {self.run_id!r}, attempt {self.attempt}"

    def record(self, outcomes_df: DataFrame) -> None:
        """Persist the outcomes, then append their audit records."""
        run_metadata = {"run_id": F.lit(self.run_id), "attempt": F.lit(self.attempt)}
        self.audit.database.insert(
            OUTCOMES_TABLE, outcomes_df.withColumns(run_metadata)
        )
        self.audit.append(
            outcomes.build_audit_records(outcomes.explode_entries(outcomes_df))
        )

    def outcomes_of_all_attempts(self) -> DataFrame:
        """Return the outcomes recorded so far across all attempts of this run."""
        return self.audit.database.read(OUTCOMES_TABLE).filter(
            F.col("run_id") == self.run_id
        )

    def outcomes(self) -> DataFrame:
        """Return the outcomes recorded so far by this attempt."""
        return self.outcomes_of_all_attempts().filter(F.col("attempt") == self.attempt)

    def transform_once(
        self,
        target: str,
        transform: Callable[[], None],
        get_last_commit: Callable[[], str | None],
    ) -> datetime:
        """Run the target's transformation and return its start time.

        A single-attempt run does not need to read or write recovery state.
        """
        start_time = self.audit.clock()
        transform()
        return start_time

    def forget(self, targets: Iterable[str]) -> None:
        """Delete any recovery state that :meth:`transform_once` wrote for now-recorded targets."""
