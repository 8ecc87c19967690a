"""Cluster bronze tables by load behaviour, so schedules and alerts can be set per cluster."""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.control.status_log import has_valid_duration
from sluice.functions.status import COMPLETED, FAILED, has_status
from sluice.functions.times import HOUR, SECOND, micros_between
from sluice.operators.aggregates import exact_percentiles
from sluice.operators.measures import lead
from sluice.operators.ordered import Windows, apply_per_key
from sluice.scratch import materialize

# Alert thresholds: inactivity in typical load intervals, and run time in standard deviations.
SILENCE_FACTOR = 2.5
SLOW_DEVIATIONS = 3

# Known schedules, in hours between loads. Each source is assigned the closest to its median gap.
SCHEDULE_INTERVAL_HOURS = (1, 4, 12, 24, 72, 168, 720)

SOURCES_PER_TASK = 20_000

_DECIMALS = 4


def _geometric_mean(value: Column | str) -> Column:
    return F.expm1(F.avg(F.log1p(value)))


def _round_metrics(metrics: dict[str, Column]) -> list[Column]:
    """Round metrics to remove floating-point noise caused by summation order."""
    return [F.round(value, _DECIMALS).alias(name) for name, value in metrics.items()]


def _median_gaps(starts: DataFrame, windows: Windows) -> DataFrame:
    with_next_df = windows.scan(
        starts.distinct(), ["start_time"], next=lead(F.col("start_time"))
    )
    gaps_df = with_next_df.withColumn(
        "gap", micros_between("start_time", "next")
    ).dropna()
    return exact_percentiles(gaps_df, windows, "gap", {"median_gap": 50})


def compute_source_metrics(status: DataFrame) -> DataFrame:
    """Compute each source's median load interval, run-time mean and spread, and failure rate.

    A metric is null when the source has too few loads to compute it.
    """
    duration_seconds = micros_between("start_time", "end_time") / SECOND
    failure_flag = F.when(has_status(COMPLETED, FAILED), has_status(FAILED).cast("int"))
    loads_df = status.groupBy("table_name", "start_time").agg(
        F.max(F.when(has_valid_duration(), duration_seconds)).alias("seconds"),
        F.max(failure_flag).alias("failed"),
    )
    metrics = {
        "typical_seconds": _geometric_mean("seconds"),
        "log_spread": F.stddev(F.log1p("seconds")),
        "failure_rate": F.avg("failed"),
    }
    gaps_df = apply_per_key(
        status.select("table_name", "start_time").dropna(), ["table_name"], _median_gaps
    )
    interval_cols = _round_metrics({"interval_hours": F.col("median_gap") / HOUR})
    return (
        loads_df.groupBy("table_name")
        .agg(F.count("start_time").alias("loads"), *_round_metrics(metrics))
        .join(gaps_df, "table_name", "left")
        .select("table_name", "loads", *interval_cols, *metrics)
    )


def _schedule_bucket() -> Column:
    """Return the source's 1-based index in ``SCHEDULE_INTERVAL_HOURS``, or 0 if unknown."""
    lower_bounds = [
        0.0,
        *(
            math.sqrt(shorter * longer)
            for shorter, longer in pairwise(SCHEDULE_INTERVAL_HOURS)
        ),
    ]
    return F.size(
        F.filter(F.lit(lower_bounds), lambda bound: bound <= F.col("interval_hours"))
    )


def _standardize_features(sources_df: DataFrame) -> Column:
    """Return run-time and failure-rate z-scores, imputing missing values with the mean."""
    features = [F.log1p("typical_seconds"), F.sqrt("failure_rate")]
    stats = sources_df.select(
        *(F.array(F.avg(col), F.stddev(col)) for col in features)
    ).first()
    z_scores = (
        F.round((feature - (mean or 0.0)) / (stddev or 1.0), _DECIMALS)
        for feature, (mean, stddev) in zip(features, stats, strict=True)
    )
    return F.array(*(F.coalesce(z_score, F.lit(0.0)) for z_score in z_scores))


def _assign_clusters(sources_df: DataFrame, classes: int, seed: int) -> DataFrame:
    """Add each source's k-means cluster as ``prediction``."""
    # Initial centroids are sampled by position, so partitioning and order must be deterministic.
    num_partitions = 1 + sources_df.count() // SOURCES_PER_TASK
    partitioned_df = sources_df.repartition(
        num_partitions, "table_name"
    ).sortWithinPartitions("table_name")
    sources_df = materialize(partitioned_df)
    z_scores = _standardize_features(sources_df)
    if len(sources_df.select(z_scores).distinct().take(2)) < 2:
        return sources_df.withColumn("prediction", F.lit(0))
    features_df = sources_df.withColumn("features", array_to_vector(z_scores))
    model = KMeans(k=classes, seed=seed, tol=0.01).fit(features_df)
    return materialize(model.transform(features_df).drop("features"))


def classify_sources(status: DataFrame, classes: int = 4, seed: int = 1) -> DataFrame:
    """Return each source's metrics and cluster, with the cluster's profile and alert thresholds.

    Sources with different schedules never share a cluster. Each schedule has at most ``classes``
    clusters, found by k-means on run time and failure rate. The inactivity threshold uses the
    cluster's longest load interval, so no source alerts on its normal schedule. Clusters are
    numbered from 1 in descending order of size.
    """
    clustered_df = _assign_clusters(
        materialize(compute_source_metrics(status)), classes, seed
    )
    clustered_df = clustered_df.withColumn(
        "prediction", _schedule_bucket() * classes + F.col("prediction")
    )
    log_run_time = F.log1p("typical_seconds")
    variance = F.var_pop(log_run_time) + F.coalesce(
        F.avg(F.col("log_spread") ** 2), F.lit(0.0)
    )
    profile_metrics = {
        "cluster_interval_hours": _geometric_mean("interval_hours"),
        "cluster_typical_seconds": _geometric_mean("typical_seconds"),
        "cluster_failure_rate": F.avg("failure_rate"),
        "alert_silent_hours": SILENCE_FACTOR * F.max("interval_hours"),
        "alert_slow_seconds": F.expm1(
            F.avg(log_run_time) + SLOW_DEVIATIONS * F.sqrt(variance)
        ),
    }
    cluster_sizes = (
        clustered_df.groupBy("prediction")
        .agg(-F.count("*"), F.min("table_name"))
        .collect()
    )
    clusters_by_size = [
        row.prediction for row in sorted(cluster_sizes, key=lambda row: row[1:])
    ]
    cluster_number = F.array_position(
        F.lit(clusters_by_size).cast("array<int>"), F.col("prediction")
    )
    profiles_df = clustered_df.groupBy("prediction").agg(
        cluster_number.cast("int").alias("cluster_no"),
        F.count("*").alias("cluster_size"),
        *_round_metrics(profile_metrics),
    )
    # The profiles have one row per cluster, so they are small enough to broadcast.
    return clustered_df.join(F.broadcast(profiles_df), "prediction").drop("prediction")
