"""Streaming dependency checks: current readiness and daily releases for each target.

Both assume static dependencies. After changing the dependencies, restart with a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.control.dependencies import listings, get_target_sources
from sluice.control.status_log import first_completions
from sluice.operators.day_sets import pack_days, unpack_days
from sluice.operators.joins import lookup_join
from sluice.plans.gate import (
    MAX_PUSHED_SOURCES,
    readiness_from_totals,
    count_statuses_by_source,
)
from sluice.scratch import materialize, materialize_to_parquet
from sluice.sources.change_table import ChangeTable
from sluice.sources.keyed_table import KeyedTable, partition_by_day
from sluice.streaming.live_table import StreamingTable

_TOTAL_COL = "total_dependent_bronze_tables"
_COMPLETED_COL = "total_completed_dependent_bronze_tables"


def _filter_affected_targets(sources_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return all rows of ``sources_df`` whose target depends on a source in ``changes_df``."""
    matched_df = lookup_join(
        sources_df, changes_df.select("bronze_table").distinct(), "bronze_table"
    )
    return lookup_join(
        sources_df,
        matched_df.select("silver_table_name").distinct(),
        "silver_table_name",
    )


def _get_complete_days(sources_df: DataFrame, completions_df: DataFrame) -> DataFrame:
    """Return, for each target, bitmasks of the days on which all of its sources completed."""
    return (
        lookup_join(
            sources_df,
            pack_days(completions_df, "load_day", "bronze_table"),
            "bronze_table",
        )
        .groupBy("silver_table_name", "sources", "period")
        .agg(F.bit_and("days").alias("days"), F.count("*").alias("active"))
        .filter((F.col("active") == F.col("sources")) & (F.col("days") != 0))
        .select("silver_table_name", "period", "days")
    )


class StreamingReadinessGate(StreamingTable):
    """Readiness of all targets, equivalent to the batch check over the events processed so far.

    Readiness counts are additive, so each micro-batch is counted independently and added to the
    totals of the targets that depend on its sources, without looking up the stored counts.
    """

    def __init__(self, spark: SparkSession, folder: str, dependencies: DataFrame):
        super().__init__(spark, folder)
        # Sort to enable data skipping when filtering on a few sources.
        self._listed = materialize_to_parquet(
            listings(dependencies).sortWithinPartitions("bronze_table")
        )
        self._counts = ChangeTable(
            spark,
            f"{folder}/readiness",
            f"silver_table_name string, {_TOTAL_COL} bigint, {_COMPLETED_COL} bigint",
            ["silver_table_name"],
            {_TOTAL_COL: F.sum, _COMPLETED_COL: F.sum},
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("table_name", "load_status")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        totals_df = materialize(count_statuses_by_source(batch_df))
        dependencies_df = self._listed
        sources = [row.bronze_table for row in totals_df.take(MAX_PUSHED_SOURCES + 1)]
        if len(sources) <= MAX_PUSHED_SOURCES:
            dependencies_df = dependencies_df.filter(
                F.col("bronze_table").isin(sources)
            )
        self._counts.add(readiness_from_totals(dependencies_df, totals_df), batch_id)

    def read(self) -> DataFrame:
        is_ready = F.col(_TOTAL_COL) == F.col(_COMPLETED_COL)
        return self._counts.read().withColumn("all_dependent_tables_loaded", is_ready)


class DailyReleases(StreamingTable):
    """One row per target and UTC day on which all of its sources have completed.

    ``released_at`` is the latest of the sources' first completion times. A late-arriving event
    with an earlier completion time updates the existing release instead of adding a duplicate.
    """

    def __init__(self, spark: SparkSession, folder: str, dependencies: DataFrame):
        super().__init__(spark, folder)
        sources_df = get_target_sources(dependencies)
        counts_df = sources_df.groupBy("silver_table_name").agg(
            F.count("*").alias("sources")
        )
        self._sources = materialize_to_parquet(
            lookup_join(sources_df, counts_df, "silver_table_name")
        )
        self._completions = KeyedTable(
            spark,
            f"{folder}/first_completions",
            "bronze_table string, load_day date, completed_at timestamp",
            ["bronze_table", "load_day"],
            partition_by_day(F.col("load_day")),
        )
        self._releases = KeyedTable(
            spark,
            f"{folder}/releases",
            "silver_table_name string, load_day date, sources bigint, released_at timestamp, "
            "last_source string",
            ["silver_table_name", "load_day"],
            partition_by_day(F.col("load_day")),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(first_completions(batch_df))
        self._completions.merge(
            incoming_df, batch_id, F.min("completed_at").alias("completed_at")
        )

        completions_df = self._completions.read(near=incoming_df)
        affected_df = materialize(_filter_affected_targets(self._sources, incoming_df))
        ready_df = lookup_join(
            affected_df,
            _get_complete_days(affected_df, completions_df),
            "silver_table_name",
        )
        latest_first_key = F.struct(-F.unix_micros("completed_at"), "bronze_table")
        releases_df = (
            lookup_join(
                unpack_days(ready_df, "load_day"),
                completions_df,
                ["bronze_table", "load_day"],
            )
            .groupBy("silver_table_name", "load_day", "sources")
            .agg(
                F.max("completed_at").alias("released_at"),
                F.min(latest_first_key)["bronze_table"].alias("last_source"),
            )
        )
        self._releases.upsert(materialize(releases_df), batch_id)

    def read(self) -> DataFrame:
        return self._releases.read()
