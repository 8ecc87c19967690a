"""Streaming jobs over the tables in a data folder.

Each job processes all available files and stops. Rerunning with the same ``work_dir`` resumes from
its checkpoint; without a ``work_dir``, the job starts from scratch in the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.scratch import resolve_job_folder
from sluice.sources.inputs import Inputs
from sluice.streaming.alerts import FailureBursts, FailureRate
from sluice.streaming.gates import DailyReleases, StreamingReadinessGate
from sluice.streaming.readings import StreamingReadings
from sluice.streaming.status import StreamingStatusIngest, LoadPairs, LatestStatusTable


def _read_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).stream("bronze_load_status")


def stream_readiness(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the stored readiness of all targets with each batch of bronze status events."""
    dependencies = Inputs(spark, data_dir).dependencies
    gate = StreamingReadinessGate(
        spark, resolve_job_folder(spark, work_dir, "live_gate"), dependencies
    )
    return gate.catch_up(_read_status_stream(spark, data_dir))


def stream_release_triggers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Record a release for a target's daily load once all of its sources have completed."""
    dependencies = Inputs(spark, data_dir).dependencies
    releases = DailyReleases(
        spark, resolve_job_folder(spark, work_dir, "daily_releases"), dependencies
    )
    return releases.catch_up(_read_status_stream(spark, data_dir))


def stream_status_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append incoming loader messages to the status log and quarantine invalid ones."""
    ingest = StreamingStatusIngest(
        spark, resolve_job_folder(spark, work_dir, "live_intake")
    )
    return ingest.catch_up(Inputs(spark, data_dir).stream("status_feed"))


def stream_latest_status(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each source's latest load and last successful load."""
    latest_status = LatestStatusTable(
        spark, resolve_job_folder(spark, work_dir, "status_board")
    )
    return latest_status.catch_up(_read_status_stream(spark, data_dir))


def stream_load_pairing(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join each 'Running' event with the result of its load, regardless of arrival order."""
    pairs = LoadPairs(spark, resolve_job_folder(spark, work_dir, "load_pairs"))
    return pairs.catch_up(_read_status_stream(spark, data_dir))


def stream_failure_rate(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track the bronze load failure rate over a one-hour window that slides every 15 minutes."""
    rate = FailureRate(spark, resolve_job_folder(spark, work_dir, "failure_rate"))
    return rate.catch_up(_read_status_stream(spark, data_dir))


def stream_failure_bursts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Group a source's failures that are at most 30 minutes apart into a single alert."""
    bursts = FailureBursts(spark, resolve_job_folder(spark, work_dir, "failure_bursts"))
    return bursts.catch_up(_read_status_stream(spark, data_dir))


def stream_load_readings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally merge new bronze readings into the silver readings table."""
    readings = StreamingReadings(
        spark, resolve_job_folder(spark, work_dir, "live_readings")
    )
    return readings.catch_up(Inputs(spark, data_dir).stream("bronze_readings"))
