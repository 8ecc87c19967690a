"""Publish validated rows to daily partitions and quarantine the rest."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.status import COMPLETED, FAILED, has_status
from sluice.loading.audit import AuditLog
from sluice.loading.outcomes import LoadFailed
from sluice.operators.joins import lookup_join
from sluice.scratch import release_scratch_files, materialize_to_parquet
from sluice.sources.database import Database

# Quarantine reason for a valid row whose day exceeded the failure threshold.
DAY_HELD_BACK = "day_held_back"


def publish_days(
    checked: DataFrame,
    checks: Sequence[str],
    silver: Database,
    target: str,
    audit: AuditLog,
    max_failed_percent: float,
) -> DataFrame:
    """Route rows to ``target`` or ``<target>_quarantine``, audit each day, and return daily counts.

    ``checked`` must have ``load_day`` and ``failed_check`` (null or one of ``checks``). If more than
    ``max_failed_percent`` of a day's rows fail, the entire day is quarantined. Both tables are
    overwritten, so reruns add no duplicates. If any day is quarantined,
    :class:`~sluice.loading.outcomes.LoadFailed` is raised with the counts after all writes finish.
    """
    start_time = audit.clock()
    checked = materialize_to_parquet(checked.hint("rebalance", "load_day"))
    failed_count = F.count("failed_check")
    row_count = F.count("*")
    date_str = F.col("load_day").cast("string")
    exceeds_threshold = failed_count * 100 > row_count * F.lit(
        Decimal(str(max_failed_percent))
    )
    message = F.format_string(
        "%s: %d of %d rows failed", date_str, failed_count, row_count
    )
    daily_stats_df = materialize_to_parquet(
        checked.groupBy("load_day").agg(
            F.when(exceeds_threshold, FAILED).otherwise(COMPLETED).alias("load_status"),
            row_count.alias("checked_rows"),
            *(
                F.count_if(F.col("failed_check") == check).alias(check)
                for check in checks
            ),
            F.when(exceeds_threshold, message).alias("error_message"),
        )
    )

    reason = F.coalesce("failed_check", F.when(has_status(FAILED), DAY_HELD_BACK))
    data_columns = [
        name for name in checked.columns if name not in ("load_day", "failed_check")
    ]
    flagged_df = lookup_join(checked, daily_stats_df, "load_day").select(
        *data_columns, reason.alias("reason"), "load_day"
    )
    report_df = daily_stats_df.drop("error_message")
    for table, output_df, count_column in (
        (
            target,
            flagged_df.filter(F.isnull("reason")).drop("reason"),
            "published_rows",
        ),
        (
            f"{target}_quarantine",
            flagged_df.filter(F.isnotnull("reason")),
            "quarantined_rows",
        ),
    ):
        silver.create(table, output_df.schema, partition_by=["load_day"])
        silver.overwrite(table, output_df)
        counts_df = (
            silver.read(table).groupBy("load_day").agg(row_count.alias(count_column))
        )
        report_df = report_df.join(counts_df, "load_day", "left").fillna(
            0, [count_column]
        )
    release_scratch_files(checked)

    audit.append(
        daily_stats_df.select("load_status", "error_message").withColumns(
            {
                "table_name": F.lit(target),
                "start_time": F.lit(start_time),
                "end_time": F.lit(audit.clock()),
            }
        )
    )
    if errors := sorted(
        row.error_message for row in daily_stats_df.filter(has_status(FAILED)).collect()
    ):
        raise LoadFailed(
            "\n  ".join([f"Days of {target} held back:", *errors]), report_df
        )
    return report_df
