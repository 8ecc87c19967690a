"""The load workflow: check readiness, transform ready targets, audit, then raise on failure.

Readiness and config are resolved for all targets in one query, and outcomes determined by the plan
alone are audited in one distributed write. Only runnable targets are processed individually, since
each is a separate Spark job. Their results are buffered and written in batches.
"""

from __future__ import annotations

import logging
import re
import time
from collections.abc import Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from itertools import islice

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sluice.defaults import CONCURRENCY
from sluice.loading import chains, outcomes
from sluice.loading.audit import AuditLog, with_record_text
from sluice.loading.control_tables import ControlTables
from sluice.loading.journal import RunJournal
from sluice.loading.transformations import Transformer
from sluice.plans.actions import RUN_SQL, RUNNABLE, plan_actions
from sluice.plans.gate import filter_to_targets, readiness
from sluice.plans.strict_gate import strict_verdicts
from sluice.plans.worklist import (
    find_changed_targets,
    compute_refresh_schedule,
    entries,
    find_failed_targets,
)
from sluice.scratch import materialize

log = logging.getLogger(__name__)

# Flush buffered results when either the batch size or the time interval is reached.
RESULTS_PER_WRITE = 1_000
SECONDS_BETWEEN_WRITES = 60

_STACK_TRACE = re.compile(r"\n\s*(?:JVM|Driver) stacktrace:|\n\tat ")

# Criteria for restricting a run to a subset of targets.
SELECTION_CRITERIA = ("changed", "failed", "due")


class Workflow:
    """Loads the targets of ``control`` and records each outcome in ``audit``.

    Up to ``concurrency`` transformations run at a time. Without a ``transformer`` they are no-op
    stubs that always succeed, which exercises the gate and audit log for any number of targets.
    ``strict`` replaces the standard readiness gate with :mod:`sluice.plans.strict_gate`.
    With ``chained``, targets run in dependency order; see :mod:`sluice.loading.chains`.
    """

    def __init__(
        self,
        control: ControlTables,
        audit: AuditLog,
        transformer: Transformer | None,
        concurrency: int = CONCURRENCY,
        strict: bool = False,
        chained: bool = False,
    ):
        self.control = control
        self.audit = audit
        self._transformer = transformer
        self._concurrency = concurrency
        self._gate = strict_verdicts if strict else readiness
        self._chained = chained
        self._spark = audit.database.spark

    def plan(self, worklist: DataFrame | None = None) -> DataFrame:
        """Return the action :meth:`run` would take for each target, as a dry run."""
        return self._plan(worklist, self.control.config)

    def targets_in_need(self, criterion: str) -> DataFrame:
        """Return a worklist of targets matching ``criterion``: sources 'changed' since the last
        success, a load 'failed' since then, or a refresh is 'due'.
        """
        control = self.control
        audit_df = self.audit.read()
        if criterion == "changed":
            targets_df = find_changed_targets(
                control.dependencies, control.bronze_status, audit_df
            )
        elif criterion == "failed":
            failed_df = find_failed_targets(
                audit_df, control.dependencies, control.bronze_status
            )
            targets_df = failed_df.withColumnRenamed("table_name", "silver_table_name")
        elif criterion == "due":
            due_df = compute_refresh_schedule(
                control.config, audit_df, self.audit.clock()
            ).filter("is_due")
            targets_df = due_df.join(
                entries(control.dependencies).distinct(), "silver_table_name"
            )
        else:
            raise ValueError(
                f"The need must be one of {', '.join(SELECTION_CRITERIA)}, not {criterion!r}"
            )
        # Materialize the worklist so it does not change when the run appends to the audit log.
        return materialize(entries(targets_df))

    def run(
        self, worklist: DataFrame | None = None, journal: RunJournal | None = None
    ) -> DataFrame:
        """Process a worklist of ``silver_table_name`` entries, by default all dependency rows.

        A target that is listed twice is transformed once and audited twice. Returns one outcome
        per entry, or raises :class:`~sluice.loading.outcomes.LoadFailed` after auditing them all.
        """
        config = self.control.config
        if self._transformer is None:
            # Stubs do not need the transformation logic, which is most of the config's size.
            config = config.withColumn("transformation_logic", F.lit(""))
        return self._carry_out(
            self._plan(worklist, config), journal or RunJournal(self.audit)
        )

    def run_one(self, target: str, gated: bool = True) -> DataFrame:
        """Load one target like :meth:`run`, reading only the relevant control rows.

        If ``gated`` is False, the target is loaded regardless of its sources' status.
        """
        if not target or target.isspace():
            raise ValueError("The name of the silver table must not be empty")
        worklist = self._spark.createDataFrame(
            pa.table({"silver_table_name": [target]})
        )
        control = self.control
        config = control.config.filter(F.col("silver_table_name") == target)
        if gated:
            readiness_df = self._gate_of(
                *filter_to_targets(
                    control.dependencies, control.bronze_status, [target]
                )
            )
        else:
            readiness_df = worklist.withColumn(
                "all_dependent_tables_loaded", F.lit(True)
            )
        return self._carry_out(
            plan_actions(worklist, readiness_df, config), RunJournal(self.audit)
        )

    def _plan(self, worklist: DataFrame | None, config: DataFrame) -> DataFrame:
        dependencies = self.control.dependencies
        status = self.control.bronze_status
        entries_df = entries(dependencies if worklist is None else worklist)
        return plan_actions(entries_df, self._gate_of(dependencies, status), config)

    def _gate_of(self, dependencies: DataFrame, status: DataFrame) -> DataFrame:
        readiness_df = self._gate(dependencies, status)
        if self._chained:
            return chains.mark_derived_targets_ready(
                readiness_df, dependencies, self.control.config
            )
        return readiness_df

    def _carry_out(self, plan_df: DataFrame, journal: RunJournal) -> DataFrame:
        start_time = self.audit.clock()
        stages = [materialize(plan_df)]
        if self._chained:
            stages = chains.iter_load_stages(
                stages[0], self.control.config, journal.outcomes
            )
        is_runnable = F.col("planned_action").isin(*RUNNABLE) & F.lit(
            self._transformer is not None
        )
        for stage_df in stages:
            resolved_df = outcomes.derive_outcomes_from_plan(
                stage_df.filter(~is_runnable), start_time, self.audit.clock()
            )
            if not resolved_df.isEmpty():
                journal.record(resolved_df)
            if self._transformer:
                self._load_all(stage_df.filter(is_runnable).toLocalIterator(), journal)
        return outcomes.finalize_outcomes(journal.outcomes(), journal.whereabouts)

    def _load_all(self, tasks: Iterator[Row], journal: RunJournal) -> None:
        """Run the tasks, flushing buffered results even if the run is interrupted."""
        buffer: list[dict] = []
        last_flush = time.monotonic()
        try:
            for results in self._finished_loads(tasks, journal):
                buffer += results
                is_flush_due = time.monotonic() - last_flush >= SECONDS_BETWEEN_WRITES
                if is_flush_due or len(buffer) >= RESULTS_PER_WRITE:
                    results, buffer, last_flush = buffer, [], time.monotonic()
                    self._store(results, journal)
        finally:
            self._store(buffer, journal)

    def _finished_loads(
        self, tasks: Iterator[Row], journal: RunJournal
    ) -> Iterator[list[dict]]:
        """Yield batches of results as tasks complete, limiting the number of tasks in flight."""
        pool = ThreadPoolExecutor(self._concurrency, thread_name_prefix="sluice-load")
        pending: set[Future] = set()
        try:
            while True:
                free_slots = 2 * self._concurrency - len(pending)
                pending |= {
                    pool.submit(self._load, task, journal)
                    for task in islice(tasks, free_slots)
                }
                if not pending:
                    return
                done, pending = wait(pending, SECONDS_BETWEEN_WRITES, FIRST_COMPLETED)
                yield [future.result() for future in done]
        finally:
            pool.shutdown(cancel_futures=True)

    def _load(self, task: Row, journal: RunJournal) -> dict:
        """Transform one target. Errors are returned as outcomes so other targets can continue."""
        transformer = self._transformer
        target = task.silver_table_name
        is_sql = task.planned_action == RUN_SQL
        run = transformer.run_sql if is_sql else transformer.run_loader
        start_time = self.audit.clock()
        try:
            start_time = journal.transform_once(
                target,
                lambda: run(target, task.transformation_logic),
                # SQL commits once. Loaders may commit repeatedly, so a commit doesn't prove completion.
                lambda: transformer.silver.last_commit(target) if is_sql else None,
            )
            outcome, message, row_count = (
                outcomes.LOADED,
                None,
                transformer.row_count(target),
            )
        except Exception as error:
            log.warning("Loading %s failed: %s", target, error)
            outcome, message, row_count = outcomes.ERROR, _summarize_error(error), None
        return {
            "silver_table_name": target,
            "entries": task.entries,
            "outcome": outcome,
            "error_message": message,
            "row_count": row_count,
            "start_time": start_time,
            "end_time": self.audit.clock(),
        }

    def _store(self, results: list[dict], journal: RunJournal) -> None:
        if not results:
            return
        results_df = self._spark.createDataFrame(
            pa.Table.from_pylist(results), outcomes.OUTCOME_SCHEMA
        )
        journal.record(results_df.coalesce(1))
        journal.forget(result["silver_table_name"] for result in results)
        if log.isEnabledFor(logging.INFO):
            for record in with_record_text(
                outcomes.build_audit_records(results_df)
            ).toLocalIterator():
                log.info(record.record_text)


def _summarize_error(error: Exception) -> str:
    """Format an error without Spark's query plan and stack trace, which are already logged."""
    message = str(getattr(error, "java_exception", error))
    if isinstance(error, (PySparkException, Py4JJavaError)):
        message = _STACK_TRACE.split(message)[0]
    if isinstance(error, AnalysisException):
        message = message.partition(";\n")[0]
    return f"{type(error).__name__}: {message.strip()}"
