"""Data quality checks for the status logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.control.status_log import deduplicate_reports
from sluice.functions.status import CANCELLED, COMPLETED, FAILED, RUNNING, has_status
from sluice.functions.text import is_blank
from sluice.functions.times import HOUR, micros_between


def count_faults(logs: DataFrame, late_threshold_micros: int = HOUR) -> DataFrame:
    """Count total rows, duplicates and rows failing each check, per layer and table.

    A row can fail multiple checks. It is late if it was written more than
    ``late_threshold_micros`` after its load ended.
    """
    checks = {
        "unknown_status": ~has_status(COMPLETED, FAILED, RUNNING, CANCELLED),
        "missing_start": F.isnull("start_time"),
        "missing_end": has_status(COMPLETED, FAILED) & F.isnull("end_time"),
        "ends_before_start": F.col("end_time") < F.col("start_time"),
        "silent_failures": has_status(FAILED) & F.col("no_message"),
        "late_rows": micros_between("end_time", "last_updated") > late_threshold_micros,
    }
    occurrences = F.col("copies")
    fault_counts = {
        name: F.sum(F.when(is_faulty, occurrences))
        for name, is_faulty in checks.items()
    }
    return (
        deduplicate_reports(logs, no_message=is_blank("error_message"))
        .groupBy("layer", "table_name")
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.sum(occurrences - 1).alias("repeated_rows"),
            *(F.zeroifnull(count).alias(name) for name, count in fault_counts.items()),
        )
    )
