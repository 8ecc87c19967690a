"""Per-target load outcomes and the exception raised for an incomplete run."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.functions.status import COMPLETED, FAILED, DEPENDENCIES_INCOMPLETE_MESSAGE
from sluice.loading.transformations import UNSUPPORTED_MESSAGE
from sluice.plans.actions import BLOCKED, NO_CONFIG, NO_STATUS, RUNNABLE, UNSUPPORTED

log = logging.getLogger(__name__)

# Outcomes in addition to NO_STATUS, BLOCKED and NO_CONFIG, which are determined during planning.
LOADED = "loaded"
ERROR = "error"

OUTCOME_SCHEMA = (
    StructType()
    .add("silver_table_name", "string")
    .add("entries", "long")
    .add("outcome", "string")
    .add("error_message", "string")
    .add("row_count", "long")
    .add("start_time", "timestamp")
    .add("end_time", "timestamp")
)

# Maximum number of target outcomes listed in a failed run's error message.
MAX_TARGETS_IN_ERROR = 50
ENTRY_BATCH_SIZE = 10_000

_MESSAGES = {
    NO_STATUS: "Dependency check: no listed bronze table has a status",
    BLOCKED: DEPENDENCIES_INCOMPLETE_MESSAGE,
    NO_CONFIG: "Config lookup: no transformation is configured",
    UNSUPPORTED: UNSUPPORTED_MESSAGE,
}


class LoadFailed(RuntimeError):
    """Raised after auditing if any target was not loaded. ``outcomes`` contains every entry."""

    def __init__(self, message: str, outcomes: DataFrame):
        super().__init__(message)
        self.outcomes = outcomes


def run_and_report(run_fn: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Call ``run_fn`` and return its outcomes, logging and suppressing any :class:`LoadFailed`."""
    try:
        return run_fn(*args)
    except LoadFailed as exc:
        log.warning("%s", exc)
        return exc.outcomes


def _load_status() -> Column:
    outcome = F.col("outcome")
    return F.when(outcome == LOADED, COMPLETED).when(
        outcome.isin(BLOCKED, ERROR), FAILED
    )


def derive_outcomes_from_plan(
    plan_df: DataFrame, start_time: datetime, end_time: datetime
) -> DataFrame:
    """Derive outcomes from the plan alone, treating runnable targets as loaded."""
    action = F.col("planned_action")
    outcome = F.when(action.isin(*RUNNABLE), LOADED).when(action == UNSUPPORTED, ERROR)
    message = F.coalesce(
        *(F.when(action == name, text) for name, text in _MESSAGES.items())
    )
    return plan_df.select(
        "silver_table_name",
        "entries",
        outcome.otherwise(action).alias("outcome"),
        message.alias("error_message"),
        F.lit(None).cast("long").alias("row_count"),
        F.lit(start_time).alias("start_time"),
        F.lit(end_time).alias("end_time"),
    )


def explode_entries(outcomes_df: DataFrame) -> DataFrame:
    """Explode each target's outcome into one row per worklist entry, numbered by ``entry_no``."""
    entry_count = F.col("entries").cast("int")
    batch_start = F.col("entry_no")
    batch_starts = F.sequence(F.lit(1), entry_count, F.lit(ENTRY_BATCH_SIZE))
    entry_numbers = F.sequence(
        batch_start, F.least(batch_start + (ENTRY_BATCH_SIZE - 1), entry_count)
    )
    batches_df = outcomes_df.withColumn("entry_no", F.explode(batch_starts)).hint(
        "rebalance"
    )
    return batches_df.withColumn("entry_no", F.explode(entry_numbers))


def build_audit_records(entry_outcomes_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Build an audit record per entry, skipping those with no dependency check result or config."""
    return entry_outcomes_df.select(
        F.col("silver_table_name").alias("table_name"),
        _load_status().alias("load_status"),
        "start_time",
        "end_time",
        "error_message",
        *extra_columns,
    ).filter(F.isnotnull("load_status"))


def finalize_outcomes(outcomes_df: DataFrame, outcomes_location: str) -> DataFrame:
    """Return one row per worklist entry; raise :class:`LoadFailed` if any target was not loaded."""
    report_df = explode_entries(outcomes_df).select(
        "silver_table_name",
        "entry_no",
        "outcome",
        _load_status().alias("load_status"),
        "error_message",
        "row_count",
    )
    not_loaded_df = outcomes_df.filter(F.col("outcome") != LOADED)
    counts = dict(not_loaded_df.groupBy("outcome").count().collect())
    if not counts:
        return report_df
    summary = ", ".join(
        f"{count} {outcome}" for outcome, count in sorted(counts.items())
    )
    listed_rows = not_loaded_df.orderBy("silver_table_name").take(MAX_TARGETS_IN_ERROR)
    lines = [f"Silver tables not loaded ({summary}):"]
    lines += [f"  {row.silver_table_name}: {row.error_message}" for row in listed_rows]
    if omitted_count := sum(counts.values()) - len(listed_rows):
        lines.append(f"  and {omitted_count} more")
    lines.append(f"Every outcome is stored in {outcomes_location}")
    raise LoadFailed("\n".join(lines), report_df)
