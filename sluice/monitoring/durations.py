"""Duration metrics for completed loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.control.status_log import get_load_durations
from sluice.defaults import LOADER_TIMEOUT_SECONDS
from sluice.functions.times import SECOND, utc_day
from sluice.operators.aggregates import exact_percentiles
from sluice.operators.measures import trailing_sum, row_number
from sluice.operators.ordered import Windows, apply_per_key

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def duration_statistics(
    logs: DataFrame, timeout_seconds: int = LOADER_TIMEOUT_SECONDS
) -> DataFrame:
    """Compute exact run-time statistics and count loads over the timeout, per layer and table."""
    duration = F.col("duration")
    frequency = F.col("frequency")
    over_timeout_count = F.when(
        duration > timeout_seconds * SECOND, frequency
    ).otherwise(0)

    def compute_stats_in_micros(reports: DataFrame, windows: Windows) -> DataFrame:
        return exact_percentiles(
            get_load_durations(reports, "layer"),
            windows,
            "duration",
            {"median": 50, "p95": 95},
            others=[
                F.sum(frequency).alias("loads"),
                F.sum(duration.cast("decimal(20,0)") * frequency)
                .cast("double")
                .alias("sum"),
                F.max(duration).alias("max"),
                F.sum(over_timeout_count).alias("over_timeout"),
            ],
        ).withColumn("mean", F.col("sum") / F.col("loads"))

    stats_df = apply_per_key(logs, ["table_name", "layer"], compute_stats_in_micros)
    seconds_cols = (
        (F.col(name) / SECOND).alias(f"{name}_seconds")
        for name in ("mean", "median", "p95", "max")
    )
    return stats_df.select(
        "layer", "table_name", "loads", *seconds_cols, "over_timeout"
    )


def daily_percentiles(
    logs: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Estimate run-time percentiles per layer and UTC start day using mergeable sketches."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(
        F.col("duration") / SECOND, quantiles, PERCENTILE_ACCURACY
    )
    return (
        get_load_durations(logs, "layer")
        .groupBy("layer", utc_day("start_time").alias("load_day"))
        .agg(
            F.count("*").alias("loads"),
            *(
                estimates[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def find_slow_loads(
    status: DataFrame, factor: float = 3, window_size: int = 10, min_history: int = 5
) -> DataFrame:
    """Find loads taking over ``factor`` times the mean of the previous ``window_size`` loads."""
    duration = F.col("duration")
    baseline_total = F.col("spent")
    baseline_count = F.least(F.col("number") - 1, F.lit(window_size))

    def with_baseline(reports: DataFrame, windows: Windows) -> DataFrame:
        return windows.scan(
            get_load_durations(reports),
            ["start_time", "end_time"],
            number=row_number(),
            spent=trailing_sum(duration, window_size),
        )

    return (
        apply_per_key(status, ["table_name"], with_baseline)
        .filter(
            (baseline_count >= min_history)
            & (duration * baseline_count > factor * baseline_total)
        )
        .select(
            "table_name",
            "start_time",
            "end_time",
            (duration / SECOND).alias("duration_seconds"),
            (baseline_total / baseline_count / SECOND).alias("baseline_seconds"),
        )
    )
