"""Monitoring jobs over the status logs in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sluice.defaults import AS_OF
from sluice.monitoring import durations, failures, service_levels, summaries, timeline
from sluice.sources.inputs import Inputs


def daily_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed and failed loads per layer and day, with subtotals and a grand total."""
    return summaries.daily_summary(Inputs(spark, data_dir).logs)


def owner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each team's silver loads by week, separating gate failures from load failures."""
    inputs = Inputs(spark, data_dir)
    return summaries.weekly_scorecard(inputs.audit, inputs.config)


def approx_active_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of sources with a completed load per day and trailing week."""
    return summaries.estimate_active_tables(Inputs(spark, data_dir).bronze_status)


def load_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact run-time statistics per table to identify those close to the timeout."""
    return durations.duration_statistics(Inputs(spark, data_dir).logs)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail run-time percentiles per layer and day."""
    return durations.daily_percentiles(Inputs(spark, data_dir).logs)


def slow_load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bronze loads that took over three times the average of the previous ten loads."""
    return durations.find_slow_loads(Inputs(spark, data_dir).bronze_status)


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures and affected tables by the error's first line, with numbers masked."""
    return failures.count_failures_by_signature(Inputs(spark, data_dir).logs)


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source's episodes of consecutive failures and their time to recovery."""
    return failures.outages(Inputs(spark, data_dir).bronze_status)


def stuck_loads(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List bronze loads that started over an hour ago and have no terminal status."""
    return timeline.find_stuck_loads(Inputs(spark, data_dir).bronze_status, as_of)


def missed_load_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List periods of inactivity much longer than the source's typical load interval."""
    return timeline.find_unusual_gaps(Inputs(spark, data_dir).bronze_status, as_of)


def overlapping_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List silver loads that overlapped another load of the same table."""
    return timeline.overlapping_runs(Inputs(spark, data_dir).audit)


def load_concurrency_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak load concurrency per hour for cluster sizing."""
    return timeline.hourly_peaks(Inputs(spark, data_dir).logs)


def source_availability(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Measure the fraction of time during which each source's latest result was a success."""
    return service_levels.availability(Inputs(spark, data_dir).bronze_status, as_of)


def silver_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Measure each target's backlog of unprocessed bronze loads and its processing lag."""
    inputs = Inputs(spark, data_dir)
    return service_levels.compute_freshness(
        inputs.dependencies, inputs.bronze_status, inputs.audit, as_of
    )
