"""Load planning jobs that read the control tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from sluice.control.dependencies import explode_dependencies
from sluice.defaults import AS_OF
from sluice.functions.status import COMPLETED, FAILED
from sluice.plans import actions, dated_gate, gate, replay, strict_gate, worklist
from sluice.scratch import resolve_job_folder
from sluice.sources.database import Database
from sluice.sources.inputs import Inputs

WATCHED_TARGETS = (
    "sv_ops_overview",
    "sv_shared_calendar",
    "sv_partner's_view",
    "SV_OPS_OVERVIEW",
)


def silver_worklist(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a run's target list and count to the ``worklist`` table for the load job."""
    control_db = Database(spark, resolve_job_folder(spark, work_dir, "control"))
    entries = worklist.entries(Inputs(spark, data_dir).dependencies)
    control_db.replace("worklist", worklist.to_single_list(entries))
    return control_db.read("worklist")


def worklist_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 500
) -> DataFrame:
    """Split the sorted worklist into numbered batches, one per load task."""
    return worklist.to_batches(
        worklist.entries(Inputs(spark, data_dir).dependencies), batch_size
    )


def incremental_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the targets whose sources have new data, so that the others can be skipped."""
    tables = Inputs(spark, data_dir)
    return worklist.find_changed_targets(
        tables.dependencies, tables.bronze_status, tables.audit
    )


def retry_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the targets with unresolved failures, and whether the gate would allow a retry."""
    tables = Inputs(spark, data_dir)
    return worklist.find_failed_targets(
        tables.audit, tables.dependencies, tables.bronze_status
    )


def refresh_due(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Determine whether each target is due, based on its refresh frequency and last refresh."""
    tables = Inputs(spark, data_dir)
    return worklist.compute_refresh_schedule(tables.config, tables.audit, as_of)


def dependency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the JSON dependency lists into one row per element."""
    return explode_dependencies(Inputs(spark, data_dir).dependencies)


def readiness_all(
    spark: SparkSession, data_dir: str, completion_status: str = COMPLETED
) -> DataFrame:
    """Evaluate the load gate for all targets."""
    tables = Inputs(spark, data_dir)
    return gate.readiness(tables.dependencies, tables.bronze_status, completion_status)


def readiness_one(
    spark: SparkSession,
    data_dir: str,
    target: str = "sv_ops_overview",
    completion_status: str = COMPLETED,
) -> DataFrame:
    """Evaluate the load gate for one target, reading only the status rows of its sources."""
    tables = Inputs(spark, data_dir)
    return gate.readiness(
        tables.dependencies, tables.bronze_status, completion_status, [target]
    )


def readiness_selected(
    spark: SparkSession,
    data_dir: str,
    targets: Sequence[str] = WATCHED_TARGETS,
    completion_statuses: Sequence[str] = (COMPLETED, FAILED),
) -> DataFrame:
    """Evaluate the load gate for the selected targets, once per completion status."""
    tables = Inputs(spark, data_dir)
    return gate.readiness_by_status(
        tables.dependencies, tables.bronze_status, completion_statuses, targets
    )


def dependency_status_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the gate's counts by source to show why a target is ready or blocked."""
    tables = Inputs(spark, data_dir)
    return gate.source_effects(tables.dependencies, tables.bronze_status)


def readiness_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check readiness using each source's latest status, and list each target's blockers."""
    tables = Inputs(spark, data_dir)
    return strict_gate.strict_readiness(tables.dependencies, tables.bronze_status)


def readiness_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the targets where the standard and strict gates disagree, and report the causes."""
    tables = Inputs(spark, data_dir)
    return strict_gate.find_gate_disagreements(
        tables.dependencies, tables.bronze_status
    )


def blocker_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank blocking sources by the targets they block, to help prioritize fixes."""
    tables = Inputs(spark, data_dir)
    return strict_gate.rank_blockers(tables.dependencies, tables.bronze_status)


def readiness_for_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each target's readiness for the load date in its dependency row."""
    tables = Inputs(spark, data_dir)
    return dated_gate.load_date_readiness(tables.dependencies, tables.bronze_status)


def readiness_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 4, 1),
    last_day: date = date(2025, 4, 30),
) -> DataFrame:
    """Count the days in a past date range on which each target could have been loaded."""
    tables = Inputs(spark, data_dir)
    return dated_gate.ready_days(
        tables.dependencies, tables.bronze_status, first_day, last_day
    )


def audit_gate_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the sources of each completed silver load were ready when it started."""
    tables = Inputs(spark, data_dir)
    return replay.replay_completed_loads(
        tables.audit, tables.dependencies, tables.bronze_status
    )


def transformation_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each target's current transformation and any missing or conflicting configs."""
    tables = Inputs(spark, data_dir)
    return actions.look_up_transformations(
        worklist.entries(tables.dependencies), tables.config
    )


def load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's planned action as a dry run, without executing or writing anything."""
    tables = Inputs(spark, data_dir)
    gate_results = gate.readiness(tables.dependencies, tables.bronze_status)
    plan = actions.plan_actions(
        worklist.entries(tables.dependencies), gate_results, tables.config
    )
    return plan.drop("entries")
