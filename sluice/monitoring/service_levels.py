"""Service-level metrics: source availability and target freshness."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.control.dependencies import get_target_sources
from sluice.control.status_log import get_last_completed, get_state_changes
from sluice.functions.status import COMPLETED, has_status
from sluice.functions.times import SECOND, micros_between
from sluice.operators.as_of import as_of_join
from sluice.operators.joins import lookup_join
from sluice.operators.measures import running_max, running_sum

_MAX_AGE_SENTINEL = 2**62


def availability(status: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the fraction of time each source was in 'Completed' status since its first result.

    An outage starts with any other result and lasts until the next completed load. Results at or
    after ``as_of`` are ignored.
    """
    is_down = ~F.col("is_completed")
    was_down = F.coalesce(~F.col("was_completed"), F.lit(False))
    outage_delta = is_down.cast("int") - was_down.cast("int")
    age = micros_between("time", F.lit(as_of))
    # An outage's duration is the age of its start event minus the age of its end event.
    downtime = F.sum(outage_delta * age.cast("decimal(20,0)")).cast("long")
    return (
        get_state_changes(status.filter(F.col("end_time") < as_of))
        .groupBy("bronze_table")
        .agg(
            F.min("time").alias("first_result"),
            F.count_if(is_down).alias("outages"),
            (downtime / SECOND).alias("down_seconds"),
            ((F.max(age) - downtime) / F.max(age)).alias("availability"),
            (F.sum(outage_delta) > 0).alias("is_down"),
        )
    )


def compute_freshness(
    dependencies: DataFrame, status: DataFrame, audit: DataFrame, as_of: datetime
) -> DataFrame:
    """Summarize the bronze loads pending at ``as_of`` for each target that has sources.

    A load is pending if it completed after the target's last successful run started.
    ``lag_seconds`` is the age of the oldest pending load, or 0 if the target is up to date.
    """
    now = F.lit(as_of)
    last_successes = get_last_completed(
        audit.filter(F.col("start_time") <= now), "start_time"
    )
    target_sources = lookup_join(
        get_target_sources(dependencies),
        last_successes.toDF("silver_table_name", "last_success"),
        "silver_table_name",
        "left",
    )
    # The as-of join is ordered by age, so it accumulates the loads newer than the last success.
    max_pending_age = micros_between("last_success", now) - 1
    cutoffs = target_sources.withColumn(
        "age", F.coalesce(max_pending_age, F.lit(_MAX_AGE_SENTINEL))
    )
    loads = (
        status.filter(has_status(COMPLETED) & (F.col("end_time") <= now))
        .select("table_name", micros_between("end_time", now))
        .distinct()
        .toDF("bronze_table", "age")
        .withColumns({"pending": F.lit(1), "lag": F.col("age")})
    )
    return (
        as_of_join(
            cutoffs,
            loads,
            ["bronze_table"],
            "age",
            pending=running_sum,
            lag=running_max,
        )
        .groupBy("silver_table_name", "last_success")
        .agg(
            F.count("pending").alias("changed_sources"),
            F.zeroifnull(F.sum("pending")).alias("pending_loads"),
            (F.zeroifnull(F.max("lag")) / SECOND).alias("lag_seconds"),
        )
    )
