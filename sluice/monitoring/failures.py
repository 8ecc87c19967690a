"""Error signatures and outage durations for failed loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.control.status_log import deduplicate_reports, get_load_results
from sluice.functions.status import FAILED, NO_MESSAGE, has_status
from sluice.functions.text import mask_numbers
from sluice.functions.times import SECOND, micros_between
from sluice.operators.measures import lag, running_sum
from sluice.operators.ordered import Windows, apply_per_key


def count_failures_by_signature(logs: DataFrame) -> DataFrame:
    """Count distinct failures by layer and ``signature`` (first message line, numbers masked)."""
    first_line = mask_numbers(F.substring_index("error_message", "\n", 1))
    signature = F.when(F.col("headline") != "", F.col("headline")).otherwise(NO_MESSAGE)
    return (
        deduplicate_reports(logs.filter(has_status(FAILED)), headline=first_line)
        .groupBy("layer", signature.alias("signature"))
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("table_name").alias("table_count"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
        )
    )


def outages(status: DataFrame) -> DataFrame:
    """Return each source's episodes of consecutive failures, with the recovery time if any."""
    return apply_per_key(status, ["table_name"], _group_failure_episodes)


def _group_failure_episodes(status: DataFrame, windows: Windows) -> DataFrame:
    failed = F.col("failed")
    end_time = F.col("end_time")
    success_flag = (~failed).cast("int")
    outage_events_df = windows.scan(
        get_load_results(status, "end_time"),
        ["end_time"],
        successes=running_sum(success_flag),
        after_failure=lag(failed),
    ).filter(failed | F.col("after_failure"))
    # Gaps and islands: consecutive failures and their recovery share the same prior success count.
    return (
        outage_events_df.groupBy(
            "table_name", (F.col("successes") - success_flag).alias("episode")
        )
        .agg(
            F.min(F.when(failed, end_time)).alias("failed_at"),
            F.count_if(failed).alias("failures"),
            F.min(F.when(~failed, end_time)).alias("recovered_at"),
        )
        .filter(F.col("failures") > 0)
        .withColumn(
            "outage_seconds", micros_between("failed_at", "recovered_at") / SECOND
        )
        .drop("episode")
    )
