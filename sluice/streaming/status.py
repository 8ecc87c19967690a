"""Streaming tables for bronze load status: ingestion, latest status per source and load pairing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.control.status_log import REPORT_ORDER
from sluice.functions.status import COMPLETED, FAILED, RUNNING, has_status
from sluice.functions.times import DAY, micros_between, utc_day
from sluice.loading.ingest import StatusIngestor
from sluice.sources.change_table import ChangeTable
from sluice.sources.keyed_table import KeyedTable, partition_by_day
from sluice.streaming.live_table import StreamingTable


class StreamingStatusIngest(StreamingTable):
    """Ingests raw loader messages into the status log, deduplicating redeliveries of any age."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.intake = StatusIngestor(spark, folder)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.intake.record(batch_df)

    def read(self) -> DataFrame:
        return self.intake.accepted()


class LatestStatusTable(StreamingTable):
    """Tracks the latest load, last success time and report count for each source."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._board = ChangeTable(
            spark,
            f"{folder}/status_board",
            "table_name string, "
            "latest struct<start_time timestamp, end_time timestamp, load_status string>, "
            "last_success timestamp, reports bigint",
            ["table_name"],
            {"latest": F.max, "last_success": F.max, "reports": F.sum},
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "table_name",
            F.struct(*REPORT_ORDER).alias("latest"),
            F.when(has_status(COMPLETED), F.col("end_time")).alias("last_success"),
            F.lit(1).alias("reports"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._board.add(batch_df, batch_id)

    def read(self) -> DataFrame:
        latest_cols = (
            f"latest.{name}" for name in ("load_status", "start_time", "end_time")
        )
        return self._board.read().select(
            "table_name", *latest_cols, "last_success", "reports"
        )


class LoadPairs(StreamingTable):
    """Pairs each load reported as 'Running' with its result, once available.

    A result is valid if it ends within ``max_duration`` microseconds of the start. The result with
    the latest end time is used, and failures take precedence on ties. A result that arrives before
    its 'Running' report is stored but not returned until that report arrives.
    """

    def __init__(self, spark: SparkSession, folder: str, max_duration: int = DAY):
        super().__init__(spark, folder)
        self._max_duration = max_duration
        self._loads = KeyedTable(
            spark,
            f"{folder}/loads",
            "table_name string, start_time timestamp, announced boolean, "
            "completed_at timestamp, failed_at timestamp",
            ["table_name", "start_time"],
            partition_by_day(utc_day("start_time")),
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        has_valid_duration = micros_between("start_time", "end_time").between(
            0, self._max_duration
        )
        is_result = has_status(COMPLETED, FAILED) & has_valid_duration
        return stream_df.filter(
            F.isnotnull("start_time") & (has_status(RUNNING) | is_result)
        ).select(
            "table_name",
            "start_time",
            has_status(RUNNING).alias("announced"),
            F.when(has_status(COMPLETED), F.col("end_time")).alias("completed_at"),
            F.when(has_status(FAILED), F.col("end_time")).alias("failed_at"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._loads.merge(
            batch_df,
            batch_id,
            F.bool_or("announced").alias("announced"),
            F.max("completed_at").alias("completed_at"),
            F.max("failed_at").alias("failed_at"),
        )

    def read(self) -> DataFrame:
        end_time = F.greatest("completed_at", "failed_at")
        status = F.when(end_time.isNull(), RUNNING).when(
            end_time == F.col("failed_at"), FAILED
        )
        return (
            self._loads.read()
            .filter("announced")
            .select(
                "table_name",
                "start_time",
                status.otherwise(COMPLETED).alias("load_status"),
                end_time.alias("end_time"),
            )
        )
