"""Queries over the two status logs: bronze load status reports and silver load audit records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.status import COMPLETED, FAILED, has_status, status_rank
from sluice.functions.text import digest
from sluice.functions.times import micros_between, utc_day
from sluice.operators.aggregates import max_row_per_key
from sluice.operators.measures import lag
from sluice.operators.ordered import Windows, apply_per_key

# Order by event time, not arrival time, so a late-arriving report never supersedes a newer load.
REPORT_ORDER = ["start_time", "end_time", "load_status"]


def union_status_logs(bronze_status: DataFrame, audit: DataFrame) -> DataFrame:
    """Union both logs, adding a ``layer`` column set to 'bronze' or 'silver'."""
    return bronze_status.select(F.lit("bronze").alias("layer"), "*").unionByName(
        audit.select(F.lit("silver").alias("layer"), "*")
    )


def deduplicate_reports(logs: DataFrame, **derived_columns: Column) -> DataFrame:
    """Deduplicate the output of :func:`union_status_logs`, counting occurrences in ``copies``.

    Messages can be long stack traces, so only a hash of ``error_message`` is shuffled. Pass any
    expressions that need the message as ``derived_columns``, which are computed first.
    """
    keys = [name for name in logs.columns if name != "error_message"]
    return (
        logs.withColumns({"_message": digest("error_message"), **derived_columns})
        .groupBy(*keys, "_message", *derived_columns)
        .agg(F.count("*").alias("copies"))
        .drop("_message")
    )


def latest_status(status: DataFrame) -> DataFrame:
    """Return (bronze_table, load_status) from each source's latest report."""
    latest = max_row_per_key(status, ["table_name"], REPORT_ORDER)
    return latest.select(F.col("table_name").alias("bronze_table"), "load_status")


def get_last_completed(log: DataFrame, time_col: str) -> DataFrame:
    """Return (table_name, ``time_col``) with the latest timestamp of each table's completed loads."""
    completed = log.filter(has_status(COMPLETED) & F.isnotnull(time_col))
    return completed.groupBy("table_name").agg(F.max(time_col).alias(time_col))


def first_completions(status: DataFrame) -> DataFrame:
    """Return (bronze_table, load_day, completed_at) for each source's first completion per UTC day."""
    return (
        status.filter(has_status(COMPLETED) & F.isnotnull("end_time"))
        .groupBy(
            F.col("table_name").alias("bronze_table"),
            utc_day("end_time").alias("load_day"),
        )
        .agg(F.min("end_time").alias("completed_at"))
    )


def get_state_changes(status: DataFrame) -> DataFrame:
    """Return (bronze_table, time, is_completed, was_completed) for each source's initial state
    and every later transition to or from 'Completed'.

    The state is the status of the report with the latest end time, with ties broken by the
    greatest status. ``was_completed`` is null for the initial state.
    """
    is_completed = (F.max(status_rank()) == 1).alias("is_completed")

    def find_transitions(reports: DataFrame, windows: Windows) -> DataFrame:
        states = reports.groupBy("table_name", "end_time").agg(is_completed)
        lagged = windows.scan(
            states, ["end_time"], was_completed=lag(F.col("is_completed"))
        )
        return lagged.filter(~F.col("is_completed").eqNullSafe(F.col("was_completed")))

    transitions = apply_per_key(
        status.filter(F.isnotnull("end_time")), ["table_name"], find_transitions
    )
    return transitions.withColumnsRenamed(
        {"table_name": "bronze_table", "end_time": "time"}
    )


def get_load_results(log: DataFrame, time_col: str) -> DataFrame:
    """Return (table_name, ``time_col``, failed) per finished load; failures take precedence."""
    return (
        log.filter(has_status(COMPLETED, FAILED) & F.isnotnull(time_col))
        .groupBy("table_name", time_col)
        .agg(F.bool_or(has_status(FAILED)).alias("failed"))
    )


def has_valid_duration() -> Column:
    """Return whether a row is a completed load with valid start and end times."""
    return has_status(COMPLETED) & (F.col("end_time") >= F.col("start_time"))


def get_load_durations(log: DataFrame, *keys: str) -> DataFrame:
    """Return distinct completed loads with valid times, adding ``duration`` in microseconds."""
    return (
        log.filter(has_valid_duration())
        .select(*keys, "table_name", "start_time", "end_time")
        .distinct()
        .withColumn("duration", micros_between("start_time", "end_time"))
    )


def get_load_intervals(log: DataFrame, *keys: str) -> DataFrame:
    """Return distinct loads with a positive duration, regardless of status."""
    intervals = log.filter(F.col("end_time") > F.col("start_time"))
    return intervals.select(*keys, "table_name", "start_time", "end_time").distinct()
