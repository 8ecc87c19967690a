"""Loading jobs for the tables in a data directory.

Each job writes its output under ``work_dir``, which defaults to a new directory in the cluster's
shared storage. These are reporting jobs, so they log a failed run and still return its results;
the ``run`` command and :class:`~sluice.loading.workflow.Workflow` propagate failures instead.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.loading import control_tables, edit_trial, maintenance
from sluice.loading.audit import AuditLog, with_record_text
from sluice.loading.control_tables import ControlTables
from sluice.loading.ingest import StatusIngestor
from sluice.loading.loaders import LOADERS
from sluice.loading.metering import READING_CHECKS, validate_deliveries
from sluice.loading.outcomes import run_and_report
from sluice.loading.publishing import publish_days
from sluice.loading.reconciliation import reconcile_readings
from sluice.loading.restart import RestartableRun
from sluice.loading.transformations import LoadRequest, Transformer, find_loader
from sluice.loading.workflow import Workflow
from sluice.plans import worklist
from sluice.scratch import resolve_job_folder, new_scratch_path
from sluice.sources.database import Database
from sluice.sources.inputs import Inputs

log = logging.getLogger(__name__)

BRONZE_TABLES = ("bronze_readings", "bronze_meters")


def _database(spark: SparkSession, work_dir: str | None, name: str) -> Database:
    return Database(spark, resolve_job_folder(spark, work_dir, name))


def _transformer(
    inputs: Inputs, work_dir: str | None, *bronze_tables: str
) -> Transformer:
    locations = {name: inputs.location(name) for name in bronze_tables}
    return Transformer(_database(inputs.spark, work_dir, "silver"), locations, LOADERS)


def _build_core_workflow(
    inputs: Inputs, work_dir: str | None, concurrency: int
) -> Workflow:
    work_dir = work_dir or new_scratch_path(inputs.spark, "load")
    control = ControlTables(
        inputs.read("core_dependencies"),
        inputs.read("core_config"),
        inputs.bronze_status,
    )
    audit = AuditLog(_database(inputs.spark, work_dir, "control"))
    return Workflow(
        control, audit, _transformer(inputs, work_dir, *BRONZE_TABLES), concurrency
    )


def silver_load_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    concurrency: int = 4,
) -> DataFrame:
    """Check dependencies, load and audit all core targets, and return each entry's outcome."""
    return run_and_report(
        _build_core_workflow(Inputs(spark, data_dir), work_dir, concurrency).run
    )


def silver_load_one_target(
    spark: SparkSession,
    data_dir: str,
    target: str = "silver_stray_readings",
    work_dir: str | None = None,
) -> DataFrame:
    """Run the workflow for one core target and return its new audit record and row count."""
    workflow = _build_core_workflow(Inputs(spark, data_dir), work_dir, concurrency=1)
    start_time = workflow.audit.clock()
    outcome = run_and_report(workflow.run_one, target).first()
    new_audit_df = workflow.audit.read().filter(F.col("start_time") >= start_time)
    return new_audit_df.withColumn("row_count", F.lit(outcome.row_count).cast("long"))


def silver_load_restart(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_id: str = "nightly",
    stop_after_share: float = 0.5,
    concurrency: int = 4,
) -> DataFrame:
    """Stop a core run partway, resume it from persisted state, and return its audit records."""
    inputs = Inputs(spark, data_dir)
    work_dir = work_dir or new_scratch_path(spark, "load")
    targets = worklist.entries(inputs.read("core_dependencies"))

    partial_run = RestartableRun(
        _build_core_workflow(inputs, work_dir, concurrency), run_id
    )
    run_and_report(
        partial_run.attempt, worklist.take_target_fraction(targets, stop_after_share)
    )

    resumed_run = RestartableRun(
        _build_core_workflow(inputs, work_dir, concurrency), run_id
    )
    run_and_report(resumed_run.attempt)
    return resumed_run.audit().select("table_name", "attempt", "load_status")


def fleet_load_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime = datetime(2025, 5, 2, tzinfo=timezone.utc),
) -> DataFrame:
    """Run all fleet targets with stub loaders, appending to a persisted copy of the audit table."""
    inputs = Inputs(spark, data_dir)
    audit = AuditLog(_database(spark, work_dir, "control"), clock=lambda: now)
    if audit.read().isEmpty():
        audit.database.append(audit.table, inputs.audit)
    control = ControlTables(inputs.dependencies, inputs.config, inputs.bronze_status)
    run_and_report(Workflow(control, audit, transformer=None).run)
    return audit.read()


def control_tables_setup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Create and populate the four control tables, and return a profile of the stored columns."""
    inputs = Inputs(spark, data_dir)
    database = _database(spark, work_dir, "control")
    seed_data = ControlTables(
        inputs.dependencies,
        inputs.config.drop("last_refreshed", "created_at", "updated_at"),
        inputs.bronze_status.drop("last_updated"),
    )
    control_tables.set_up_control_tables(database, seed_data)
    return control_tables.profile_control_tables(database)


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit table with the formatted log line for each record."""
    return with_record_text(Inputs(spark, data_dir).audit)


def sql_transformation(
    spark: SparkSession,
    data_dir: str,
    target: str = "silver_meter_activity",
    work_dir: str | None = None,
) -> DataFrame:
    """Run a core target's configured SQL without a dependency check and return the output table."""
    inputs = Inputs(spark, data_dir)
    transformer = _transformer(inputs, work_dir, *BRONZE_TABLES)
    transformer.run_configured(target, inputs.read("core_config"))
    return transformer.silver.read(target)


def named_load_readings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the ``load_readings`` loader and return the resulting table of typed readings."""
    transformer = _transformer(Inputs(spark, data_dir), work_dir, "bronze_readings")
    transformer.run_loader("silver_readings", "/load_readings")
    return transformer.silver.read("silver_readings")


def named_load_meters(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    increment_from: datetime = datetime(2025, 4, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Run ``load_meters`` on an initial and an incremental batch, and return the output table."""
    changes_df = Inputs(spark, data_dir).read("bronze_meters")
    silver = _database(spark, work_dir, "silver")
    loader = find_loader(LOADERS, "/load_meters")
    is_initial = F.coalesce(F.col("changed_at") < increment_from, F.lit(False))
    for batch_filter in (is_initial, ~is_initial):
        bronze = {"bronze_meters": changes_df.filter(batch_filter)}
        loader(LoadRequest(bronze.get, silver, "silver_meters"))
    return silver.read("silver_meters")


def named_load_site_usage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the ``load_site_usage`` loader and return the resulting daily consumption table."""
    transformer = _transformer(Inputs(spark, data_dir), work_dir, *BRONZE_TABLES)
    transformer.run_loader("silver_site_usage", "/load_site_usage")
    return transformer.silver.read("silver_site_usage")


def checked_silver_publish(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_failed_percent: float = 5.0,
) -> DataFrame:
    """Validate readings, publish valid ones, and quarantine days above the failure threshold."""
    inputs = Inputs(spark, data_dir)
    work_dir = work_dir or new_scratch_path(spark, "publish")
    return run_and_report(
        publish_days,
        validate_deliveries(*map(inputs.read, BRONZE_TABLES)),
        READING_CHECKS,
        _database(spark, work_dir, "silver"),
        "silver_checked_readings",
        AuditLog(_database(spark, work_dir, "control")),
        max_failed_percent,
    )


def transformation_edit_diff(
    spark: SparkSession,
    data_dir: str,
    target: str = "silver_meter_activity",
    keys: tuple[str, ...] = ("meter_id",),
    work_dir: str | None = None,
) -> DataFrame:
    """Run a core target's SQL before and after its latest edit, and return a row-level diff."""
    inputs = Inputs(spark, data_dir)
    statements = edit_trial.get_last_sql_edit(inputs.read("core_config"), target)
    old_df, new_df = _transformer(inputs, work_dir, *BRONZE_TABLES).preview(*statements)
    for change in edit_trial.describe_schema_changes(old_df, new_df):
        log.warning("The edit of %s %s", target, change)
    return edit_trial.diff_rows(old_df, new_df, keys)


def readings_reconciliation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reconcile bronze readings with the silver table, loading it first if it does not exist."""
    transformer = _transformer(Inputs(spark, data_dir), work_dir, "bronze_readings")
    if not transformer.silver.exists("silver_readings"):
        transformer.run_loader("silver_readings", "/load_readings")
    deliveries_df = Inputs(spark, data_dir).read("bronze_readings")
    return reconcile_readings(deliveries_df, transformer.silver.read("silver_readings"))


def bronze_status_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest raw status messages into the log or quarantine, and return the validation results."""
    ingestor = StatusIngestor(spark, resolve_job_folder(spark, work_dir, "control"))
    ingestor.record(Inputs(spark, data_dir).read("status_feed"))
    return ingestor.verdicts()


def current_status_upsert(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    increment_from: datetime = datetime(2025, 4, 26, tzinfo=timezone.utc),
) -> DataFrame:
    """Build the table of each source's current status, then upsert the newer reports into it."""
    reports_df = Inputs(spark, data_dir).bronze_status
    database = _database(spark, work_dir, "control")
    is_incremental = F.coalesce(F.col("last_updated") >= increment_from, F.lit(False))
    for batch_filter in (~is_incremental, is_incremental):
        maintenance.upsert_current_status(
            database, "current_status", reports_df.filter(batch_filter)
        )
    return database.read("current_status")


def status_log_compaction(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact both logs into daily partitions, dropping redundant rows, and return row counts."""
    path = resolve_job_folder(spark, work_dir, "compacted_logs")
    return maintenance.compact_logs(Inputs(spark, data_dir).logs, path)
