"""Upserts of streaming micro-batches into date-partitioned Parquet tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.schemas import conform_to_schema
from sluice.sources.parquet import ParquetTable, overwrite_partitions


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the expression that derives it from a row's key."""

    name: str
    data_type: str
    value: Column


def partition_by_day(day: Column) -> Partitioning:
    """Return daily partitioning, for growing tables whose updates mostly affect recent dates."""
    return Partitioning("day", "date", day)


class KeyedTable:
    """A table with one row per key, where each batch rewrites only the affected partitions.

    Overwriting a folder is not atomic, so each partition has two copies. A batch reads the newer
    copy, overwrites the older one, and tags the rows with its batch ID. A batch replayed after a
    crash ignores rows with its own ID, so it starts from the same state as the first attempt.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partitioning: Partitioning,
    ):
        metadata_ddl = (
            f"batch_id bigint, {partitioning.name} {partitioning.data_type}, copy int"
        )
        self._files = ParquetTable(
            spark, path, StructType.fromDDL(f"{schema}, {metadata_ddl}")
        )
        self._keys = list(keys)
        self._partitioning = partitioning
        self._folder = F.col(partitioning.name)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current rows, pruned to the partitions of the rows in ``near`` if given."""
        return self._rows_of(self._newest_copies(near))

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Replace existing rows that match ``changes_df`` by key, and insert rows with new keys."""
        self._rewrite(
            changes_df,
            batch_id,
            lambda df: df.join(changes_df, self._keys, "left_anti").unionByName(
                changes_df
            ),
        )

    def merge(self, changes_df: DataFrame, batch_id: int, *aggregates: Column) -> None:
        """Upsert by combining each key's existing and incoming rows with ``aggregates``."""
        self._rewrite(
            changes_df,
            batch_id,
            lambda df: df.unionByName(changes_df).groupBy(*self._keys).agg(*aggregates),
        )

    def _rewrite(
        self,
        changes_df: DataFrame,
        batch_id: int,
        apply_changes: Callable[[DataFrame], DataFrame],
    ) -> None:
        previous_copies = self._newest_copies(changes_df, before_batch=batch_id)
        updated_df = (
            apply_changes(self._rows_of(previous_copies))
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .withColumn(self._partitioning.name, self._partitioning.value)
            .withColumn("copy", 1 - self._copy_in(previous_copies))
        )
        partition_by = [self._partitioning.name, "copy"]
        overwrite_partitions(
            conform_to_schema(updated_df, self._files.schema),
            self._files.path,
            partition_by,
        )

    def _newest_copies(
        self, near: DataFrame | None, before_batch: int | None = None
    ) -> dict:
        """Map each stored partition to the copy (0 or 1) that holds its latest rows."""
        if not self._files.exists():
            return {}
        # Ignore missing files, since a running stream may be overwriting the older copies.
        stored_df = self._files.read(ignoreMissingFiles="true")
        if near is not None:
            affected_partitions = (
                near.select(self._partitioning.value).distinct().collect()
            )
            stored_df = stored_df.filter(
                self._folder.isin([row[0] for row in affected_partitions])
            )
        if before_batch is not None:
            stored_df = stored_df.filter(F.col("batch_id") < before_batch)
        return dict(
            stored_df.groupBy(self._folder).agg(F.max_by("copy", "batch_id")).collect()
        )

    def _copy_in(self, copies: dict) -> Column:
        return self._folder.isin(
            [partition for partition in copies if copies[partition]]
        ).cast("int")

    def _rows_of(self, copies: dict) -> DataFrame:
        predicate = self._folder.isin(list(copies)) & (
            F.col("copy") == self._copy_in(copies)
        )
        return (
            self._files.read()
            .filter(predicate)
            .drop("batch_id", self._partitioning.name, "copy")
        )
