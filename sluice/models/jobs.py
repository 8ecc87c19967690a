"""Model jobs over the status logs in a data directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from sluice.models.error_causes import group_by_cause
from sluice.models.failure_risk import predict_failure_probabilities
from sluice.models.run_time import HORIZON_DAYS, predict_run_times
from sluice.models.source_classes import classify_sources
from sluice.sources.inputs import Inputs

TRAIN_BEFORE = datetime(2025, 4, 15, tzinfo=timezone.utc)


def load_failure_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict each held-out bronze load's failure probability using only earlier loads."""
    return predict_failure_probabilities(
        Inputs(spark, data_dir).bronze_status, train_before
    )


def load_duration_model(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = TRAIN_BEFORE,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return the predicted and actual run time of each held-out bronze load."""
    return predict_run_times(
        Inputs(spark, data_dir).bronze_status, train_before, horizon_days
    )


def source_behaviour_clusters(
    spark: SparkSession, data_dir: str, classes: int = 4
) -> DataFrame:
    """Cluster sources by schedule, run time and reliability, with alert thresholds per cluster."""
    return classify_sources(Inputs(spark, data_dir).bronze_status, classes)


def error_cause_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster failure messages from the bronze and silver logs by cause."""
    return group_by_cause(Inputs(spark, data_dir).logs)
