"""Status log maintenance to keep reads fast: current-status upserts and log compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.control.status_log import REPORT_ORDER
from sluice.functions.status import COMPLETED, FAILED, RUNNING, has_status
from sluice.functions.times import utc_day
from sluice.operators.day_sets import pack_days, unpack_days
from sluice.operators.joins import lookup_join, union_all
from sluice.sources.database import Database
from sluice.sources.parquet import ParquetTable, overwrite_partitions

_PARTITION_COLUMNS = ["layer", "load_day"]


def upsert_current_status(
    database: Database, table: str, reports_df: DataFrame
) -> None:
    """Upsert ``reports_df`` into a table holding the latest report for each source.

    ``merge_action`` records this merge's effect on each row: 'inserted', 'updated' or 'kept'.
    """
    report_struct = F.struct(*REPORT_ORDER, "error_message")
    existing_df = (
        database.read(table) if database.exists(table) else reports_df.limit(0)
    )
    candidates_df = union_all(
        [
            existing_df.select("table_name", report_struct.alias("old")),
            reports_df.select("table_name", report_struct.alias("new")),
        ]
    )
    old, new = F.max("old"), F.max("new")
    action = (
        F.when(old.isNull(), "inserted").when(new > old, "updated").otherwise("kept")
    )
    merged_df = candidates_df.groupBy("table_name").agg(
        F.greatest(old, new).alias("latest"), action.alias("merge_action")
    )
    fields = ("load_status", "start_time", "end_time", "error_message")
    latest_columns = (F.col("latest")[name].alias(name) for name in fields)
    database.replace(
        table, merged_df.select("table_name", *latest_columns, "merge_action")
    )


def drop_redundant_reports(logs_df: DataFrame) -> DataFrame:
    """Deduplicate both layers' logs and drop the 'Running' rows of finished loads."""
    load_keys = ["table_name", "layer", "start_time"]
    is_start_event = has_status(RUNNING) & F.isnotnull("start_time")
    # Nearly all loads finish, so join against the unfinished ones to keep the lookup side small.
    unfinished_df = (
        logs_df.filter(is_start_event | has_status(COMPLETED, FAILED))
        .groupBy(*load_keys)
        .agg(F.bool_and(is_start_event).alias("is_unfinished"))
        .filter("is_unfinished")
    )
    running_df = lookup_join(
        logs_df.filter(is_start_event), unfinished_df, load_keys, "left_semi"
    )
    return logs_df.filter(~is_start_event).unionByName(running_df).distinct()


def compact_logs(logs_df: DataFrame, path: str) -> DataFrame:
    """Apply :func:`drop_redundant_reports` and write the logs to ``path``.

    Output is partitioned by layer and UTC start date, and a rerun overwrites those partitions.
    Files are sorted by table, so a single target's dependency check can skip most of each file.
    Returns per-partition row counts before and after compaction, the latter read from the output.
    """
    dated_df = logs_df.withColumn("load_day", utc_day("start_time"))
    overwrite_partitions(
        drop_redundant_reports(dated_df),
        path,
        _PARTITION_COLUMNS,
        ["table_name", "start_time"],
    )

    compacted_df = ParquetTable(logs_df.sparkSession, path, dated_df.schema).read()
    tables_df = unpack_days(
        pack_days(compacted_df, "load_day", "layer", "table_name"), "load_day"
    )
    dfs_by_metric = {
        "rows_before": dated_df,
        "rows_after": compacted_df,
        "table_count": tables_df,
    }
    counts_df = union_all(
        df.groupBy(*_PARTITION_COLUMNS).agg(F.count("*").alias(name))
        for name, df in dfs_by_metric.items()
    )
    return counts_df.groupBy(*_PARTITION_COLUMNS).agg(
        *(F.zeroifnull(F.sum(n)).alias(n) for n in dfs_by_metric)
    )
