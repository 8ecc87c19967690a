"""Runs that can be interrupted at any point and resumed, including by a different process."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType, TimestampType

from sluice.loading import outcomes
from sluice.loading.audit import AuditLog
from sluice.loading.journal import RunJournal
from sluice.loading.workflow import Workflow
from sluice.plans.worklist import entries
from sluice.schemas import required
from sluice.scratch import materialize
from sluice.sources import folders
from sluice.sources.database import hashed_name

ATTEMPTS_TABLE = "silver_load_attempts"
ATTEMPTS_SCHEMA = StructType(
    [
        required("run_id", StringType()),
        required("attempt", IntegerType()),
        required("started_at", TimestampType()),
    ]
)

_AUDIT_KEY = ["table_name", "load_status", "start_time", "end_time"]


class RestartableRun:
    """Manages the attempts of a single run, such as a nightly load, identified by ``run_id``.

    No progress is kept in memory: completed targets are read from the run's persisted outcomes.
    """

    def __init__(self, workflow: Workflow, run_id: str):
        self._workflow = workflow
        self._run_id = run_id
        self._database = workflow.audit.database
        self._database.create(ATTEMPTS_TABLE, ATTEMPTS_SCHEMA)
        self._outcomes = RunJournal(workflow.audit, run_id).outcomes_of_all_attempts

    def attempt(self, worklist: DataFrame | None = None) -> DataFrame:
        """Process each distinct worklist target that this run has not yet completed.

        Has the same return value and exceptions as :meth:`Workflow.run`.
        """
        workflow = self._workflow
        attempt_number = self._begin_attempt()
        requested_df = workflow.control.dependencies if worklist is None else worklist
        pending_df = entries(requested_df).distinct()
        if attempt_number > 1:
            # The previous attempt may have stopped between persisting outcomes and auditing them.
            unaudited_df = materialize(self._records("left_anti").drop("attempt"))
            if not unaudited_df.isEmpty():
                workflow.audit.append(unaudited_df)
            completed_df = self._outcomes().filter(F.col("outcome") == outcomes.LOADED)
            pending_df = pending_df.join(completed_df, "silver_table_name", "left_anti")
        return workflow.run(
            pending_df, WriteAheadJournal(workflow.audit, self._run_id, attempt_number)
        )

    def audit(self) -> DataFrame:
        """Return this run's audit records, each with its ``attempt`` number."""
        return self._records("left_semi")

    def _begin_attempt(self) -> int:
        prior_attempts = (
            self._database.read(ATTEMPTS_TABLE)
            .filter(F.col("run_id") == self._run_id)
            .count()
        )
        values = [[self._run_id], [prior_attempts + 1], [self._workflow.audit.clock()]]
        attempt_df = self._database.spark.createDataFrame(
            pa.table(values, ATTEMPTS_SCHEMA.names), ATTEMPTS_SCHEMA
        )
        self._database.append(ATTEMPTS_TABLE, attempt_df)
        return prior_attempts + 1

    def _records(self, join_type: str) -> DataFrame:
        """Join the audit records expected from this run's outcomes to the existing records."""
        expected_df = outcomes.build_audit_records(self._outcomes(), "attempt")
        min_start_micros = F.lit(
            expected_df.select(F.unix_micros(F.min("start_time"))).first()[0]
        ).cast("long")
        recent_df = self._workflow.audit.read().filter(
            F.col("start_time") >= F.timestamp_micros(min_start_micros)
        )
        return expected_df.join(recent_df, _AUDIT_KEY, join_type)


class WriteAheadJournal(RunJournal):
    """A journal that records each transformation's start and result in marker files.

    Outcomes are persisted in batches, which are not atomic with the silver table writes.
    The markers allow recovery between the two writes and are deleted once the outcome is persisted.
    """

    def __init__(self, audit_log: AuditLog, run_id: str, attempt: int):
        super().__init__(audit_log, run_id, attempt)
        self._spark = audit_log.database.spark
        self._own_notes: dict[str, list[str]] = defaultdict(list)

    def transform_once(
        self,
        target: str,
        transform: Callable[[], None],
        get_last_commit: Callable[[], str | None],
    ) -> datetime:
        """Transform the target, unless a prior attempt did so without recording the outcome.

        Such an attempt either wrote a success marker or was interrupted after a new table commit.
        """
        for attempt in range(self.attempt - 1, 0, -1):
            if start_marker := self._read(target, attempt, "begun"):
                end_marker = self._read(target, attempt, "ended")
                if (
                    end_marker["succeeded"]
                    if end_marker
                    else get_last_commit() not in (None, start_marker["commit"])
                ):
                    return datetime.fromisoformat(start_marker["time"])
                break
        start_time = self.audit.clock()
        self._note(
            target,
            "begun",
            {"time": start_time.isoformat(), "commit": get_last_commit()},
        )
        try:
            transform()
        except Exception:
            self._note(target, "ended", {"succeeded": False})
            raise
        self._note(target, "ended", {"succeeded": True})
        return start_time

    def forget(self, targets: Iterable[str]) -> None:
        for target in targets:
            for path in self._own_notes.pop(target, []):
                folders.delete_scratch_path(self._spark, path)

    def _path(self, target: str, attempt: int, event: str) -> str:
        name = hashed_name(json.dumps([self.run_id, target]))
        return f"{self.audit.database.location}/.progress/{name}.{attempt}.{event}"

    def _note(self, target: str, event: str, payload: dict) -> None:
        path = self._path(target, self.attempt, event)
        if folders.write_if_absent(self._spark, path, json.dumps(payload).encode()):
            self._own_notes[target].append(path)

    def _read(self, target: str, attempt: int, event: str) -> dict | None:
        text = folders.read_text_file(self._spark, self._path(target, attempt, event))
        return json.loads(text) if text else None
