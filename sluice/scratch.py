"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

from sluice.session import default_setting
from sluice.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_step_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a local master may fall back on a temporary folder: the machines of a cluster could
    not see each other's files there.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="sluice-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_job_folder(spark: SparkSession, work_dir: str | None, name: str) -> str:
    """Return the path to ``name`` under ``work_dir``, or under a new scratch path if unset."""
    return f"{work_dir or new_scratch_path(spark, 'job')}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to Parquet files that are deleted when the application exits.

    A checkpoint from :func:`materialize` inherits its plan's size estimate, which iterative
    self-joins square on every iteration. Files provide accurate size statistics, so Spark can
    still choose a good join strategy. Upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    with default_setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.parquet(path, compression="zstd")
    folders.delete_on_exit(spark, path)
    materialized = spark.read.schema(df.schema).parquet(path)
    _step_folders[materialized] = path
    return materialized


class AppendOnlyTable:
    """A scratch table of same-schema DataFrames, written separately and read in a single scan."""

    def __init__(self) -> None:
        self._steps: list[DataFrame] = []
        self.stored_bytes = 0

    def add(self, df: DataFrame) -> DataFrame:
        """Append ``df`` using :func:`materialize_to_parquet` and return the materialized rows."""
        materialized = materialize_to_parquet(df)
        self._steps.append(materialized)
        self.stored_bytes += folders.size(
            materialized.sparkSession, _step_folders[materialized]
        )
        return materialized

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        reader = self._steps[0].sparkSession.read.schema(self._steps[0].schema)
        return reader.parquet(*(_step_folders[df] for df in self._steps))


def release_scratch_files(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize_to_parquet` results; ignore other DataFrames."""
    for df in dfs:
        if path := _step_folders.pop(df, None):
            folders.delete_scratch_path(df.sparkSession, path)
