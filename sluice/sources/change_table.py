"""A merge-on-read table: a stream appends changes, and reads aggregate them by key."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from sluice.sources import folders
from sluice.sources.parquet import create_empty_df

# Minimum number of consecutive segments per compaction. They are compacted once the oldest is no
# larger than the rest combined.
MERGED_AT_ONCE = 8


class _Segment(NamedTuple):
    """A folder with one row per key that changed in batches ``first`` through ``last``."""

    first: int
    last: int
    folder: str


class ChangeTable:
    """A table with one row per key, suited to updates that affect both old and recent keys.

    Each batch writes only its changed keys to a new segment, so its cost is independent of the
    table size. ``merges`` maps each non-key column to the aggregate function that combines a key's
    rows, such as sum or max. Segments of similar size are compacted periodically, which rewrites
    a row about once each time the table doubles in size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merges: Mapping[str, Callable[[str], Column]],
    ):
        self._spark = spark
        self._path = folders.qualify_path(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._keys = list(keys)
        self._merges = [agg_func(name).alias(name) for name, agg_func in merges.items()]
        self._own_folders: set[str] = set()

    def add(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently, skipping it if it was already committed before a crash."""
        segments = self._segments()
        if not segments or segments[-1].last < batch_id:
            self._compact([*segments, self._write(changes_df, batch_id, batch_id)])

    def read(self) -> DataFrame:
        """Return the current rows. Keys found only in the oldest segment skip aggregation."""
        segments = self._segments()
        if not segments:
            return create_empty_df(self._spark, self._schema)
        base_df = self._rows(segments[:1])
        if len(segments) == 1:
            return base_df
        delta_df = self._rows(segments[1:])
        changed_df = base_df.join(delta_df, self._keys, "left_semi").unionByName(
            delta_df
        )
        return base_df.join(delta_df, self._keys, "left_anti").unionByName(
            self._merged(changed_df)
        )

    def _rows(self, segments: Sequence[_Segment]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(s.folder for s in segments)
        )

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self._keys).agg(*self._merges)

    def _write(self, rows: DataFrame, first: int, last: int) -> _Segment:
        folder = f"{self._path}/{first:010d}-{last:010d}-{uuid.uuid4().hex[:8]}"
        self._merged(rows).write.parquet(folder)
        self._own_folders.add(folder)
        return _Segment(first, last, folder)

    def _segments(self) -> list[_Segment]:
        """List committed segments in batch order, excluding those superseded by compaction."""
        committed = (
            _Segment(*map(int, folder.rpartition("/")[2].split("-")[:2]), folder)
            for folder in folders.list_committed_folders(
                self._spark, self._path, "*-*-*"
            )
        )
        segments: list[_Segment] = []
        for segment in sorted(
            committed, key=lambda segment: (segment.first, -segment.last)
        ):
            if not segments or segments[-1].last < segment.first:
                segments.append(segment)
        return segments

    def _compact(self, segments: Sequence[_Segment]) -> None:
        if len(segments) < MERGED_AT_ONCE:
            return
        sizes = [folders.size(self._spark, segment.folder) for segment in segments]
        for start in range(len(segments) - MERGED_AT_ONCE + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                # Superseded segments are retained until the next compaction for active readers.
                for stale_folder in self._own_folders - {
                    segment.folder for segment in segments
                }:
                    folders.delete_scratch_path(self._spark, stale_folder)
                    self._own_folders.remove(stale_folder)
                self._write(
                    self._rows(segments[start:]),
                    segments[start].first,
                    segments[-1].last,
                )
                return
