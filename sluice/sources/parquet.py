"""Path-based Parquet tables."""

from __future__ import annotations

import secrets
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sluice.schemas import conform_to_schema
from sluice.sources import folders


class IncompleteAppendError(RuntimeError):
    """The staging folder was deleted during an append, so some rows may be missing."""


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    return conform_to_schema(spark.range(0).limit(0).select(), schema)


@contextmanager
def own_staging(spark: SparkSession, table_folder: str) -> Iterator[dict[str, str]]:
    """Yield write options that give an append an isolated staging folder, deleted on success.

    By default, all appends to a table share one staging folder. An append could then commit files
    left behind by a killed job, or delete the staged files of a concurrent append.

    A failed write still deletes all of the table's staging folders, so a concurrent append may
    silently commit only its later tasks. A marker file that is deleted along with those folders
    is used to detect this and raise :class:`IncompleteAppendError`.
    """
    attempt_id = str(1 + secrets.randbits(30))
    staging_path = f"{table_folder}/_temporary/{attempt_id}"
    # Keep the marker outside the staging folder, because everything inside it gets committed.
    marker_path = f"{staging_path}.intact"
    if not folders.write_if_absent(spark, marker_path, b""):
        raise FileExistsError(f"{staging_path} belongs to another append")
    try:
        yield {
            "mapreduce.job.application.attempt.id": attempt_id,
            "mapreduce.fileoutputcommitter.cleanup.skipped": "true",
        }
        if not folders.exists(spark, marker_path):
            raise IncompleteAppendError(
                f"Another write to {table_folder} cleared the files that this append had staged; "
                "some of its rows may be missing"
            )
    finally:
        folders.delete_scratch_path(spark, marker_path)
    folders.delete_scratch_path(spark, staging_path)


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str] = ()
) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite.

    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    (
        df.hint("rebalance", *partition_by)
        .sortWithinPartitions(*partition_by, *sort_by)
        .write.partitionBy(*partition_by)
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .parquet(path)
    )


@dataclass(frozen=True)
class ParquetTable:
    """A folder of Parquet files with a declared schema. Reads as empty before the first write."""

    spark: SparkSession
    path: str
    schema: StructType

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return folders.exists(self.spark, self.path)

    def read(self, **options: str) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist yet."""
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).options(**options).parquet(self.path)

    def append(self, df: DataFrame) -> None:
        """Append ``df``, matching columns by name and filling missing columns with nulls."""
        with own_staging(self.spark, self.path) as options:
            conform_to_schema(df, self.schema).write.options(**options).mode(
                "append"
            ).parquet(self.path)
