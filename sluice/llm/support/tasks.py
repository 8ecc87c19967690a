"""Helpers for running Python functions on executors over bounded-size Arrow batches."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import sluice
from sluice.scratch import new_scratch_path
from sluice.sources import folders

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Keep batches small: intermediate arrays use about 30 times the memory of the input text batch.
BATCH_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]

_configured_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def configure_session(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    package_dir = Path(sluice.__file__).parent
    # If the package is not a directory, it came from an archive that spark-submit already shipped.
    if spark.sparkContext in _configured_contexts or not package_dir.is_dir():
        return
    zip_path = f"{new_scratch_path(spark, 'library')}.zip"
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folders.write_if_absent(spark, zip_path, zip_buffer.getvalue())
    folders.delete_on_exit(spark, zip_path)
    spark.sparkContext.addPyFile(zip_path)
    _configured_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, producing a DataFrame with ``schema``."""
    configure_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *inputs: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF of ``return_type``, passing one array per input column."""

    def compute(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    configure_session(SparkSession.active())
    return F.arrow_udf(compute, return_type)(*inputs)
