"""Load timeline analysis: stuck loads, missed loads, overlapping runs and peak concurrency."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.control.status_log import get_load_intervals
from sluice.functions.status import RUNNING, has_status
from sluice.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    micros_between,
    period_start,
    to_whole_units,
)
from sluice.operators.measures import lead, row_number, running_sum, total
from sluice.operators.ordered import Windows, apply_per_key
from sluice.session import get_shuffle_partitions


def _to_boundary_events(intervals: DataFrame) -> DataFrame:
    """Explode each interval into its start ``time`` (``opens`` = 1) and end (``opens`` = 0)."""
    return intervals.select(
        "*", F.posexplode(F.array("end_time", "start_time")).alias("opens", "time")
    )


def find_stuck_loads(
    status: DataFrame, as_of: datetime, grace_period: int = HOUR
) -> DataFrame:
    """Find loads older than ``grace_period`` microseconds that have only reported 'Running'."""

    def with_next_start(reports: DataFrame, windows: Windows) -> DataFrame:
        loads = reports.groupBy("table_name", "start_time").agg(
            F.bool_and(has_status(RUNNING)).alias("only_running")
        )
        return windows.scan(loads, ["start_time"], next_start=lead(F.col("start_time")))

    age = micros_between("start_time", F.lit(as_of))
    return (
        apply_per_key(
            status.filter(F.isnotnull("start_time")), ["table_name"], with_next_start
        )
        .filter(F.col("only_running") & (age > grace_period))
        .select(
            "table_name",
            "start_time",
            to_whole_units(age, SECOND).alias("age_seconds"),
            "next_start",
        )
    )


def find_unusual_gaps(
    status: DataFrame,
    as_of: datetime,
    factor: float = 2.5,
    min_duration: int = HOUR,
    min_gaps: int = 5,
) -> DataFrame:
    """Find gaps between a source's load starts that exceed ``factor`` times its median gap.

    Includes the open gap from the last start to ``as_of``, with a null ``gap_end``. The dependency
    gate cannot detect these gaps, because a load that never starts logs no failure.
    """
    gap = F.col("gap")
    is_median = F.col("rank") == to_whole_units(F.col("starts"), 2)

    def find_candidate_gaps(starts: DataFrame, windows: Windows) -> DataFrame:
        gaps = windows.scan(
            starts.distinct(), ["gap_start"], gap_end=lead(F.col("gap_start"))
        )
        gap_exprs = {
            "gap": micros_between("gap_start", F.coalesce("gap_end", F.lit(as_of))),
            "is_open": F.isnull("gap_end"),
        }
        # The open gap ranks last, so the median closed gap's rank is half the number of starts.
        ranked = windows.scan(
            gaps.withColumns(gap_exprs),
            ["is_open", "gap", "gap_start"],
            rank=row_number(),
            starts=total(F.lit(1)),
        )
        candidates = ranked.filter(
            (F.col("starts") > min_gaps) & (is_median | (gap >= min_duration))
        )
        # A plain window is safe: gaps never overlap, so the time range bounds a source's long gaps.
        median_gap = F.max(F.when(is_median, gap)).over(
            Window.partitionBy("table_name")
        )
        return candidates.withColumn("usual", median_gap)

    starts = status.select("table_name", F.col("start_time").alias("gap_start"))
    return (
        apply_per_key(
            starts.filter(F.isnotnull("gap_start")), ["table_name"], find_candidate_gaps
        )
        .filter((gap >= min_duration) & (gap > factor * F.col("usual")))
        .select(
            "table_name",
            "gap_start",
            "gap_end",
            (gap / SECOND).alias("gap_seconds"),
            (F.col("usual") / SECOND).alias("usual_seconds"),
        )
    )


def overlapping_runs(audit: DataFrame) -> DataFrame:
    """Find runs that overlap other runs of the same table, with their overlap counts.

    Runs that only share an endpoint do not overlap. A run's count is the number of other runs
    started before its end minus those ended by its start. Running counts avoid a self-join.
    """
    return apply_per_key(audit, ["table_name"], _count_overlaps).filter(
        F.col("overlapping_runs") > 0
    )


def _count_overlaps(audit: DataFrame, windows: Windows) -> DataFrame:
    start_flag = F.col("opens")
    # End events sort before start events with the same timestamp.
    running_counts = windows.scan(
        _to_boundary_events(get_load_intervals(audit)),
        ["time", "opens", "start_time", "end_time"],
        started=running_sum(start_flag),
        ended=running_sum(1 - start_flag),
    )
    signed_count = F.when(start_flag == 1, -F.col("ended")).otherwise(F.col("started"))
    return running_counts.groupBy("table_name", "start_time", "end_time").agg(
        (F.sum(signed_count) - 1).alias("overlapping_runs")
    )


def hourly_peaks(logs: DataFrame) -> DataFrame:
    """Compute peak load concurrency and its timestamp per layer and UTC hour.

    Concurrency is measured at load starts, using running sums over the events in each minute, then
    the minutes in each hour, then the hours. Pre-aggregating by timestamp costs an extra shuffle,
    so it is only done when event times are clustered. It does not affect the result.
    """
    changes = _to_boundary_events(get_load_intervals(logs, "layer")).select(
        "layer", "time", (2 * F.col("opens") - 1).alias("change")
    )
    starts = F.greatest("change", F.lit(0))
    if _times_coincide(logs):
        changes = changes.groupBy("layer", "time").agg(
            F.sum(starts).alias("starts"), F.sum("change").alias("change")
        )
        starts = F.col("starts")
    changes_by_minute = changes.repartition(
        get_shuffle_partitions(logs.sparkSession), period_start("time", MINUTE), "layer"
    )
    start_delta = F.when(starts > 0, F.col("change"))
    minutes = _roll_up_periods(
        changes_by_minute, MINUTE, starts, start_delta, F.col("time")
    )
    hours = _roll_up_periods(
        minutes, HOUR, F.col("starts"), F.col("peak"), F.col("peak_at")
    )
    return (
        hours.select(
            "layer", "time", "starts", _rebase_peak(F.col("peak"), "layer"), "peak_at"
        )
        .toDF("layer", "hour_start", "loads_started", "peak_active", "peak_at")
        .filter(F.col("loads_started") > 0)
    )


def _times_coincide(logs: DataFrame) -> bool:
    """Check a partition-sized sample for clustered start and end times, as with scheduled loads.

    Returns True if map-side aggregation would remove at least a quarter of a task's rows, or if one
    minute of the full log would fill at least an eighth of a partition.
    """
    partitions = get_shuffle_partitions(logs.sparkSession)
    sample = logs.filter(F.col("end_time") > F.col("start_time")).sample(
        1 / partitions, seed=0
    )
    n_rows, n_times, peak_rows = (
        _to_boundary_events(sample)
        .groupBy(period_start("time", MINUTE), "layer")
        .agg(
            F.count("*").alias("rows"), F.size(F.collect_set("time")).alias("instants")
        )
        .agg(F.sum("rows"), F.sum("instants"), F.max("rows"))
        .first()
    )
    return n_rows is not None and (
        n_rows - n_times >= n_rows / 4 or peak_rows * partitions >= n_rows / 8
    )


def _rebase_peak(peak: Column, *partition_cols: str) -> Column:
    """Make ``peak`` relative to the start of its window partition instead of its own period."""
    # End events sort before start events with the same timestamp.
    window = Window.partitionBy(*partition_cols).orderBy("time", "change")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return F.sum("change").over(running_window) - F.col("change") + peak


def _roll_up_periods(
    periods: DataFrame, length: int, starts: Column, peak: Column, peak_at: Column
) -> DataFrame:
    """Aggregate periods into longer ones, each with its net ``change`` and relative ``peak``."""
    # Negate the timestamp so that ties resolve to the earliest peak.
    max_peak = F.max(F.struct("peak", (-F.unix_micros(peak_at)).alias("earliness")))
    return (
        periods.withColumn("period", period_start("time", length))
        .withColumn("peak", _rebase_peak(peak, "period", "layer"))
        .groupBy(F.col("period").alias("time"), "layer")
        .agg(
            F.sum(starts).alias("starts"),
            F.sum("change").alias("change"),
            max_peak["peak"].alias("peak"),
            F.timestamp_micros(-max_peak["earliness"]).alias("peak_at"),
        )
    )
