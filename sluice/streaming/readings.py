"""Incremental load of silver readings, for bronze data too large for a full refresh every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.loading.metering import DELIVERY_ORDER, parse_deliveries
from sluice.sources.change_table import ChangeTable
from sluice.streaming.live_table import StreamingTable


class StreamingReadings(StreamingTable):
    """The latest version of each reading, equivalent to a full load of the files processed so far.

    Each batch writes only its own rows, regardless of the age of the readings it corrects. Raw
    strings are stored because they serve as tie-breakers during deduplication.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._readings = ChangeTable(
            spark,
            f"{folder}/readings",
            "reading_id bigint, "
            "delivery struct<ingested_at timestamp, kwh string, read_at string, meter_id bigint>",
            ["reading_id"],
            {"delivery": F.max},
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(F.isnotnull("reading_id"))
        return valid_df.select(
            "reading_id", F.struct(*DELIVERY_ORDER).alias("delivery")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._readings.add(batch_df, batch_id)

    def read(self) -> DataFrame:
        return parse_deliveries(
            self._readings.read().select("reading_id", "delivery.*")
        )
