"""Readers for job input tables, stored as Parquet under one folder or in a catalog database."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sluice import schemas
from sluice.control.status_log import union_status_logs
from sluice.sources import folders

CATALOG_PREFIX = "catalog:"

INPUT_SCHEMAS = {
    "bronze_load_status": schemas.STATUS_LOG,
    "silver_load_status": schemas.STATUS_LOG,
    "silver_dependencies": schemas.DEPENDENCIES,
    "silver_config": schemas.CONFIG,
    "core_dependencies": schemas.DEPENDENCIES,
    "core_config": schemas.CONFIG,
    "status_feed": schemas.STATUS_FEED,
    "bronze_readings": schemas.BRONZE_READINGS,
    "bronze_meters": schemas.BRONZE_METERS,
}


def read_location(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet path, or a catalog table given as ``catalog:<database>.<table>``."""
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX))
    return (spark.read.schema(schema) if schema else spark.read).parquet(location)


def read_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table from Parquet, or from a hand-editable ``.csv`` (with header) or ``.jsonl``.

    A CSV or JSON row that does not match ``schema`` raises an error instead of yielding nulls.
    """
    strict_reader = spark.read.schema(schema).options(mode="FAILFAST", timeZone="UTC")
    if path.endswith(".csv"):
        return strict_reader.csv(
            path, header=True, enforceSchema=False, multiLine=True, escape='"'
        )
    if path.endswith(".jsonl"):
        return strict_reader.json(path)
    return schemas.normalize_column_names(spark.read.parquet(path))


@dataclass(frozen=True)
class Inputs:
    """Reader for the ``INPUT_SCHEMAS`` tables at ``data_dir``.

    ``data_dir`` is a folder containing each table as ``<name>.parquet`` or, as in the control
    database, ``<name>``. Use ``catalog:<database>`` to read a database's tables or views instead.
    """

    spark: SparkSession
    data_dir: str

    def location(self, name: str) -> str:
        """Return the location of table ``name`` in the form :func:`read_location` accepts."""
        if self.data_dir.startswith(CATALOG_PREFIX):
            return f"{self.data_dir}.{name}"
        folder = f"{self.data_dir}/{name}"
        return folder if folders.exists(self.spark, folder) else f"{folder}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table. Files use the declared schema, which avoids a schema inference job."""
        schema = INPUT_SCHEMAS[name]
        return schemas.select_declared_columns(
            read_location(self.spark, self.location(name), schema), schema
        )

    def stream(self, name: str, files_per_batch: int = 10_000) -> DataFrame:
        """Read a table as a file stream, splitting any backlog into micro-batches."""
        location = self.location(name)
        schema = INPUT_SCHEMAS[name]
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if location.startswith(CATALOG_PREFIX):
            stream_df = reader.table(location.removeprefix(CATALOG_PREFIX))
            return schemas.select_declared_columns(stream_df, schema)
        # A file source requires a folder or a glob; the braces turn a single file into a glob.
        parent, _, basename = location.rpartition("/")
        return reader.schema(schema).parquet(f"{parent}/{{{basename}}}")

    @property
    def bronze_status(self) -> DataFrame:
        """Status events from the bronze loaders."""
        return self.read("bronze_load_status")

    @property
    def audit(self) -> DataFrame:
        """Audit records from previous silver loads."""
        return self.read("silver_load_status")

    @property
    def logs(self) -> DataFrame:
        """The union of bronze status events and audit records, distinguished by ``layer``."""
        return union_status_logs(self.bronze_status, self.audit)

    @property
    def dependencies(self) -> DataFrame:
        """The source tables that each target depends on."""
        return self.read("silver_dependencies")

    @property
    def config(self) -> DataFrame:
        """The load configuration for each target."""
        return self.read("silver_config")
