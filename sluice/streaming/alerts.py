"""Streaming failure alerts: the overall failure rate and per-source failure bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.status import COMPLETED, FAILED, has_status
from sluice.functions.times import MINUTE, micros_between, period_start, utc_day
from sluice.sources.keyed_table import KeyedTable, partition_by_day
from sluice.streaming.live_table import StreamingTable


class FailureRate(StreamingTable):
    """The failure rate of finished bronze loads, in sliding windows over ``end_time``."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "60 minutes",
        slide: str = "15 minutes",
    ):
        super().__init__(spark, folder)
        self._window = F.window("end_time", length, slide)
        self._rates = KeyedTable(
            spark,
            f"{folder}/failure_rates",
            "window_start timestamp, finished bigint, failed bigint, failure_rate double",
            ["window_start"],
            partition_by_day(F.trunc(utc_day("window_start"), "month")),
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(has_status(COMPLETED, FAILED) & F.isnotnull("end_time"))
            .groupBy(self._window)
            .agg(
                F.count("*").alias("finished"),
                F.count_if(has_status(FAILED)).alias("failed"),
            )
            .select(F.col("window.start").alias("window_start"), "finished", "failed")
            .withColumn("failure_rate", F.col("failed") / F.col("finished"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._rates.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._rates.read()


class FailureBursts(StreamingTable):
    """Each source's failures, sessionized into bursts with gaps of up to ``max_gap`` microseconds.

    Spark's session windows require a watermark, but a late failure may merge two bursts.
    Failures are instead counted in time buckets of width ``max_gap``, which never span two bursts,
    and adjacent buckets are merged on read. A source has one row per bucket however often it fails.
    """

    def __init__(self, spark: SparkSession, folder: str, max_gap: int = 30 * MINUTE):
        super().__init__(spark, folder)
        self._max_gap = max_gap
        self._slots = KeyedTable(
            spark,
            f"{folder}/failure_slots",
            "table_name string, slot timestamp, first timestamp, last timestamp, reports bigint",
            ["table_name", "slot"],
            partition_by_day(utc_day("slot")),
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        failures_df = stream_df.filter(has_status(FAILED) & F.isnotnull("end_time"))
        return failures_df.select(
            "table_name",
            period_start("end_time", self._max_gap).alias("slot"),
            F.col("end_time").alias("first"),
            F.col("end_time").alias("last"),
            F.lit(1).alias("reports"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._slots.merge(
            batch_df,
            batch_id,
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("reports").alias("reports"),
        )

    def read(self) -> DataFrame:
        source_window = Window.partitionBy("table_name").orderBy("slot")
        is_burst_start = (
            micros_between(F.lag("last").over(source_window), "first") > self._max_gap
        )
        return (
            self._slots.read()
            .withColumn("opens_burst", is_burst_start)
            .withColumn("burst", F.count_if("opens_burst").over(source_window))
            .groupBy("table_name", "burst")
            .agg(
                F.min("first").alias("burst_start"),
                F.max("last").alias("burst_end"),
                F.sum("reports").alias("reports"),
            )
            .filter(F.col("burst_start") < F.col("burst_end"))
            .drop("burst")
        )
