"""Build full and incremental worklists of the target tables to process in a run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.control.config import REFRESH_HOURS
from sluice.control.dependencies import get_target_sources
from sluice.control.status_log import get_last_completed
from sluice.functions.status import FAILED, has_status
from sluice.functions.text import normalize_text
from sluice.functions.times import HOUR, to_whole_units
from sluice.operators.joins import lookup_join
from sluice.operators.measures import row_number, running_sum, total
from sluice.operators.ordered import SlicedWindows
from sluice.plans.gate import readiness


def entries(dependencies: DataFrame) -> DataFrame:
    """Return the full worklist with one entry per dependency row, including duplicate targets."""
    return dependencies.select("silver_table_name")


def to_single_list(worklist: DataFrame) -> DataFrame:
    """Aggregate the worklist into one row with its count and sorted names, for scheduler fan-out.

    The row must fit in a single task. Use :func:`to_batches` for larger worklists.
    """
    name_counts = worklist.groupBy("silver_table_name").agg(
        F.count("*").alias("copies")
    )
    repeated_names = F.array_repeat("silver_table_name", F.col("copies").cast("int"))
    return name_counts.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("count_silver_tables"),
        F.flatten(F.sort_array(F.collect_list(repeated_names))).alias(
            "silver_table_names"
        ),
    )


def to_batches(worklist: DataFrame, batch_size: int = 500) -> DataFrame:
    """Split the sorted worklist into numbered batches of ``batch_size``; the last may be smaller.

    Duplicate names are pre-aggregated and shuffled as one row per batch they span.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    name_counts = worklist.groupBy("silver_table_name").agg(
        F.count("*").alias("copies")
    )
    with_offsets = SlicedWindows().scan(
        name_counts, ["silver_table_name"], end=running_sum(F.col("copies"))
    )
    start = F.col("end") - F.col("copies")
    end = F.col("end")
    batch = F.col("batch")
    batch_indices = F.sequence(
        to_whole_units(start, batch_size), to_whole_units(end - 1, batch_size)
    )
    count_in_batch = F.least(end, (batch + 1) * batch_size) - F.greatest(
        start, batch * batch_size
    )
    repeated_names = F.array_repeat("silver_table_name", count_in_batch.cast("int"))
    return (
        with_offsets.withColumn("batch", F.explode(batch_indices))
        .repartition("batch")
        .groupBy("batch")
        .agg(
            F.flatten(F.sort_array(F.collect_list(repeated_names))).alias(
                "silver_table_names"
            )
        )
        .select(
            (batch + 1).alias("batch_no"),
            F.size("silver_table_names").alias("batch_size"),
            "silver_table_names",
        )
    )


def extract_worklist_entries(df: DataFrame) -> DataFrame:
    """Extract entries from :func:`to_single_list`, :func:`to_batches` or any per-target report."""
    if "silver_table_name" in df.columns:
        return entries(df)
    return df.select(F.explode("silver_table_names").alias("silver_table_name"))


def take_target_fraction(worklist: DataFrame, fraction: float) -> DataFrame:
    """Return the first ``fraction`` of the distinct targets in name order, for staged loading."""
    numbered_targets = SlicedWindows().scan(
        worklist.distinct(),
        ["silver_table_name"],
        place=row_number(),
        of=total(F.lit(1)),
    )
    return entries(numbered_targets.filter(F.col("place") <= F.col("of") * fraction))


def find_changed_targets(
    dependencies: DataFrame, status: DataFrame, audit: DataFrame
) -> DataFrame:
    """Return targets with a source that has loaded since their last successful run started."""
    last_successes = get_last_completed(audit, "start_time").toDF(
        "silver_table_name", "last_success"
    )
    source_loads = get_last_completed(status, "end_time").toDF(
        "bronze_table", "loaded_at"
    )
    target_sources = lookup_join(
        get_target_sources(dependencies), last_successes, "silver_table_name", "left"
    )
    return (
        lookup_join(target_sources, source_loads, "bronze_table")
        .filter(F.isnull("last_success") | (F.col("last_success") < F.col("loaded_at")))
        .groupBy("silver_table_name", "last_success")
        .agg(
            F.count("*").alias("changed_sources"),
            F.max("loaded_at").alias("newest_source_load"),
        )
    )


def find_failed_targets(
    audit: DataFrame, dependencies: DataFrame, status: DataFrame
) -> DataFrame:
    """Return targets that failed since their last success, and whether the gate allows a retry."""
    failures = audit.filter(has_status(FAILED) & F.isnotnull("start_time"))
    last_successes = get_last_completed(audit, "start_time").toDF(
        "table_name", "last_success"
    )
    failed_runs = failures.select("table_name", "start_time").distinct()
    unresolved_failures = (
        lookup_join(failed_runs, last_successes, "table_name", "left")
        .filter(
            F.isnull("last_success") | (F.col("start_time") > F.col("last_success"))
        )
        .groupBy(F.col("table_name").alias("silver_table_name"))
        .agg(
            F.count("*").alias("failed_runs"),
            F.min("start_time").alias("first_failed_at"),
            F.max("start_time").alias("last_failed_at"),
        )
    )
    can_retry = F.coalesce("all_dependent_tables_loaded", F.lit(False))
    return (
        unresolved_failures.join(entries(dependencies).distinct(), "silver_table_name")
        .join(readiness(dependencies, status), "silver_table_name", "left")
        .select(*unresolved_failures.columns, can_retry.alias("can_retry"))
        .withColumnRenamed("silver_table_name", "table_name")
    )


def compute_refresh_schedule(
    config: DataFrame, audit: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute each configured target's next refresh time and whether it is due by ``as_of``.

    A target that has never been refreshed is due. ``is_due`` is null if the frequency is unknown.
    """
    last_edit = F.max(F.struct("updated_at", "refresh_frequency"))
    schedules = config.groupBy("silver_table_name").agg(
        normalize_text(last_edit["refresh_frequency"]).alias("frequency"),
        F.max("last_refreshed").alias("noted_refresh"),
    )
    audited_refreshes = get_last_completed(audit, "end_time").toDF(
        "silver_table_name", "audited_refresh"
    )
    hours_by_frequency = F.map_from_arrays(
        F.lit(list(REFRESH_HOURS)), F.lit(list(REFRESH_HOURS.values()))
    )
    interval_hours = F.try_element_at(hours_by_frequency, F.col("frequency")).cast(
        "long"
    )
    last_refresh = F.greatest("noted_refresh", "audited_refresh")
    due_at = F.timestamp_micros(F.unix_micros(last_refresh) + interval_hours * HOUR)
    return schedules.join(audited_refreshes, "silver_table_name", "left").select(
        "silver_table_name",
        "frequency",
        last_refresh.alias("last_refresh"),
        due_at.alias("due_at"),
        F.when(interval_hours.isNotNull(), due_at.isNull() | (due_at <= as_of)).alias(
            "is_due"
        ),
    )
