"""The load gate: a target is ready when every status row of every listed source is complete.

The gate counts (dependency entry, status row) pairs over the full history. Duplicates multiply the
counts, and a source with no status rows produces no pairs, so it does not block. The pairs are
never materialized, because a widely used source with a long history would produce billions.
Instead, the log is pre-aggregated to two counts per source, which are summed per target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.control.dependencies import listings
from sluice.functions.status import COMPLETED, has_status
from sluice.operators.joins import lookup_join

MAX_PUSHED_SOURCES = 1_000


def count_statuses_by_source(
    status: DataFrame, completion_status: str = COMPLETED
) -> DataFrame:
    """Aggregate the status log to (bronze_table, status_rows, completed_rows) for the gate."""
    return status.groupBy(F.col("table_name").alias("bronze_table")).agg(
        F.count("*").alias("status_rows"),
        F.count_if(has_status(completion_status)).alias("completed_rows"),
    )


def readiness_from_totals(
    dependency_entries: DataFrame, status_counts: DataFrame, *keys: str
) -> DataFrame:
    """Compute readiness per target and any extra grouping ``keys`` from dependency entries and
    the output of :func:`count_statuses_by_source`.
    """
    total_count = F.sum("status_rows")
    completed_count = F.sum("completed_rows")
    return (
        lookup_join(dependency_entries, status_counts, "bronze_table")
        .groupBy("silver_table_name", *keys)
        .agg(
            total_count.alias("total_dependent_bronze_tables"),
            completed_count.alias("total_completed_dependent_bronze_tables"),
            (total_count == completed_count).alias("all_dependent_tables_loaded"),
        )
    )


def readiness(
    dependencies: DataFrame,
    status: DataFrame,
    completion_status: str = COMPLETED,
    targets: Sequence[str] | None = None,
) -> DataFrame:
    """Evaluate the load gate for all targets, or only for ``targets`` if given.

    Targets with no matching status rows are omitted.
    """
    if targets is not None:
        dependencies, status = filter_to_targets(dependencies, status, targets)
    return readiness_from_totals(
        listings(dependencies), count_statuses_by_source(status, completion_status)
    )


def readiness_by_status(
    dependencies: DataFrame,
    status: DataFrame,
    completion_statuses: Sequence[str],
    targets: Sequence[str] | None = None,
) -> DataFrame:
    """Compute :func:`readiness` for each completion status in a single pass over the log."""
    if targets is not None:
        dependencies, status = filter_to_targets(dependencies, status, targets)
    count_exprs = (
        F.struct(
            F.lit(status_name).alias("completion_status"),
            F.count_if(has_status(status_name)).alias("completed_rows"),
        )
        for status_name in dict.fromkeys(completion_statuses)
    )
    status_counts = (
        status.groupBy(F.col("table_name").alias("bronze_table"))
        .agg(F.count("*").alias("status_rows"), F.array(*count_exprs).alias("counts"))
        .select("bronze_table", "status_rows", F.inline("counts"))
    )
    return readiness_from_totals(
        listings(dependencies), status_counts, "completion_status"
    )


def filter_to_targets(
    dependencies: DataFrame, status: DataFrame, targets: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Filter the dependencies to ``targets`` and the status log to their sources.

    Up to ``MAX_PUSHED_SOURCES`` sources are pushed down to the log scan as a predicate. Above that
    limit, the log is returned unfiltered and the gate's join selects the relevant rows.
    """
    target_dependencies = dependencies.filter(
        F.col("silver_table_name").isin(list(targets))
    )
    sources = (
        listings(target_dependencies)
        .select("bronze_table")
        .take(MAX_PUSHED_SOURCES + 1)
    )
    if len(sources) <= MAX_PUSHED_SOURCES:
        status = status.filter(
            F.col("table_name").isin([row.bronze_table for row in sources])
        )
    return target_dependencies, status


def source_effects(dependencies: DataFrame, status: DataFrame) -> DataFrame:
    """Return each source's contribution to its target's counts and its effect on the gate:
    'passes', 'blocks' or 'ignored' (no status rows).
    """
    dependency_counts = (
        listings(dependencies)
        .groupBy("silver_table_name", "bronze_table")
        .agg(F.count("*").alias("times_listed"))
    )
    effect = (
        F.when(F.col("status_rows") == 0, "ignored")
        .when(F.col("status_rows") == F.col("completed_rows"), "passes")
        .otherwise("blocks")
    )
    return (
        lookup_join(
            dependency_counts, count_statuses_by_source(status), "bronze_table", "left"
        )
        .fillna(0, ["status_rows", "completed_rows"])
        .select(
            *dependency_counts.columns,
            "status_rows",
            "completed_rows",
            effect.alias("effect"),
        )
    )
