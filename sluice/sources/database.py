"""Catalog access for the control tables and the silver tables that stored SQL can query."""

from __future__ import annotations

import hashlib
import json
import re
import threading
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sluice.schemas import (
    SchemaViolation,
    check_columns,
    validate,
    normalize_column_names,
)
from sluice.scratch import release_scratch_files, materialize_to_parquet
from sluice.sources import folders
from sluice.sources.parquet import create_empty_df, own_staging

_CATALOG_NAME_PATTERN = re.compile(r"[A-Za-z0-9_]{1,128}")
_VERSIONS_DIR = ".versions"
_ORIGINAL_NAMES_DIR = ".names"
# File formats that embed their schema.
_SELF_DESCRIBING_FORMATS = ("parquet", "orc")

_claim_lock = threading.Lock()


def hashed_name(name: str) -> str:
    """Return a valid catalog identifier for ``name``, with a hash suffix to avoid collisions."""
    slug = re.sub(r"[^a-z0-9]+", "_", name.lower())[-60:].strip("_")
    return f"t_{slug}_{hashlib.sha256(name.encode()).hexdigest()[:24]}"


@dataclass(frozen=True)
class TableDefinition:
    """A table's storage format, partition columns and location."""

    storage_format: str
    partition_columns: list[str]
    location: str


class Database:
    """A catalog database whose Parquet tables are stored under ``location``.

    The files are the source of truth. A catalog without a metastore does not persist across
    applications, so existing tables are registered when the database is added to the catalog.

    A table keeps its name if it is a valid catalog identifier, so SQL can reference it. The catalog
    is case-insensitive: when names differ only in case, the first one stored keeps the name.
    The others, and names with unsupported characters, get a :func:`hashed_name`.
    """

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        self.spark = spark
        self.location = folders.qualify_path(spark, location)
        self.name = name or hashed_name(self.location)
        self._spellings: dict[str, str] = {}
        if not spark.catalog.databaseExists(self.name):
            spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
                args={"name": self.name, "location": self.location},
            )
            self._register_stored_tables()

    def qualified(self, table: str) -> str:
        """Return the database-qualified table name for use in SQL."""
        return f"{self.name}.`{self._identifier(table)}`"

    def claim(self, table: str) -> None:
        """Reserve the table name for this exact casing, unless it is already reserved."""
        with _claim_lock:
            if _CATALOG_NAME_PATTERN.fullmatch(table) and not self._spelling(table):
                folders.write_if_absent(
                    self.spark, self._spelling_note(table), table.encode()
                )

    def exists(self, table: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        """Refresh and read the table, so that files added by other writers are included."""
        self.spark.catalog.refreshTable(self.qualified(table))
        return self.spark.table(self.qualified(table))

    def definition(self, table: str) -> TableDefinition:
        """Return the table's storage metadata from the catalog."""
        return _definition(self.spark, self.qualified(table))

    def last_commit(self, table: str) -> str | None:
        """Return a version token that changes with each commit, or None if there are no commits."""
        location = self.exists(table) and self.definition(table).location
        commit_time = location and folders.get_commit_time(self.spark, location)
        return f"{location} {commit_time}" if commit_time else None

    def create(
        self, table: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create the table if it does not exist in the catalog."""
        self.claim(table)
        if self.exists(table):
            return
        if partition_by:
            self.spark.sql(
                f"CREATE TABLE {self.qualified(table)} ({schema.toDDL()}) USING parquet "
                f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION :folder",
                args={"folder": self._folder(table)},
            )
        else:
            self._register(table, self._folder(table), schema)

    def drop(self, table: str, if_exists: bool = True) -> None:
        """Drop the table. Tables created by this class are external, so their files remain."""
        self.spark.sql(
            f"DROP TABLE {'IF EXISTS' if if_exists else ''} {self.qualified(table)}"
        )

    def truncate(self, table: str) -> None:
        """Delete all rows by overwriting, since ``TRUNCATE TABLE`` rejects external tables."""
        self.overwrite(table, create_empty_df(self.spark, self.read(table).schema))

    def append(self, table: str, df: DataFrame) -> None:
        """Validate that required columns contain no nulls, then :meth:`insert` the rows."""
        self.insert(
            table, validate(df, normalize_column_names(self.read(table)).schema)
        )

    def insert(self, table: str, df: DataFrame) -> None:
        """Insert ``df`` with an explicit column list, leaving the table's other columns null.

        Raises :class:`~sluice.schemas.SchemaViolation` on a schema mismatch, before writing.
        """
        target_df = self.read(table)
        normalized_df = normalize_column_names(target_df)
        check_columns(df, normalized_df.schema)
        column_mapping = dict(
            zip(normalized_df.columns, target_df.columns, strict=True)
        )
        columns = ", ".join(f"`{column_mapping[name]}`" for name in df.columns)
        with own_staging(self.spark, self.definition(table).location) as options:
            statement = f"INSERT INTO {self.qualified(table)} {_format_with_clause(options)} ({columns})"
            self.spark.sql(statement + " SELECT * FROM {rows}", rows=df)

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Overwrite all partitions in place, matching columns by name.

        This is not atomic: existing rows are deleted before the new rows are written.
        """
        with_clause = _format_with_clause({"partitionOverwriteMode": "static"})
        statement = f"INSERT OVERWRITE {self.qualified(table)} {with_clause} BY NAME"
        df.sparkSession.sql(statement + " SELECT * FROM {rows}", rows=df)

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, which may read from the same table.

        The table is left intact if computing ``df`` fails.

        A table created by this method is written to a new version folder each time, and the catalog
        is updated once the write completes. Old versions are left for active readers, and their
        cleanup to the storage retention policy. Any other table keeps its schema, format,
        partitioning and location.
        """
        self.claim(table)
        versions_dir = f"{self._folder(table)}{_VERSIONS_DIR}"
        definition = self.definition(table) if self.exists(table) else None
        if definition and not definition.location.startswith(f"{versions_dir}/"):
            self._refill(table, df, definition.partition_columns)
            return
        versions = folders.list_committed_folders(self.spark, versions_dir, "*")
        next_version = (
            int(versions[-1].rpartition("/")[2].partition("-")[0]) + 1
            if versions
            else 1
        )
        folder = f"{versions_dir}/{next_version:08d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(folder)
        if definition and self.read(table).dtypes == df.dtypes:
            # Switch the location atomically so that concurrent loads never find the table missing.
            statement = f"ALTER TABLE {self.qualified(table)} SET LOCATION :folder"
            self.spark.sql(statement, args={"folder": folder})
        else:
            self.drop(table)
            self._register(table, folder, df.schema)

    def _refill(
        self, table: str, df: DataFrame, partition_columns: Sequence[str]
    ) -> None:
        """Cast ``df`` to the table's schema and stage it in full before overwriting the table."""
        schema = self.read(table).schema
        if sorted(map(str.lower, df.columns)) != sorted(map(str.lower, schema.names)):
            raise SchemaViolation(
                f"{table} has the columns {schema.names}, not {df.columns}"
            )
        typed_df = df.to(schema.toNullable())
        if partition_columns:
            typed_df = typed_df.hint("rebalance", *partition_columns)
        staged_df = materialize_to_parquet(typed_df)
        self.overwrite(table, staged_df)
        release_scratch_files(staged_df)

    def _spelling_note(self, table: str) -> str:
        return f"{self.location}/{_ORIGINAL_NAMES_DIR}/{table.lower()}"

    def _spelling(self, table: str) -> str | None:
        """Return the table name in its reserved casing, or None if it is not reserved."""
        if table.lower() not in self._spellings:
            if reserved_name := folders.read_text_file(
                self.spark, self._spelling_note(table)
            ):
                self._spellings[table.lower()] = reserved_name
        return self._spellings.get(table.lower())

    def _identifier(self, table: str) -> str:
        is_usable = _CATALOG_NAME_PATTERN.fullmatch(table) and self._spelling(
            table
        ) in (None, table)
        return table.lower() if is_usable else hashed_name(table)

    def _folder(self, table: str) -> str:
        return f"{self.location}/{self._identifier(table)}"

    def _register(self, table: str, folder: str, schema: StructType) -> None:
        self.spark.catalog.createTable(self.qualified(table), folder, "parquet", schema)

    def _register_stored_tables(self) -> None:
        latest_folders = {}
        for pattern in ("*", f"*{_VERSIONS_DIR}/*"):
            for folder in folders.list_committed_folders(
                self.spark, self.location, pattern
            ):
                relative_path = folder.removeprefix(f"{self.location}/")
                latest_folders[relative_path.partition(_VERSIONS_DIR)[0]] = folder
        for identifier, folder in latest_folders.items():
            storage_format = folders.detect_data_format(self.spark, folder)
            if (
                _CATALOG_NAME_PATTERN.fullmatch(identifier)
                and storage_format in _SELF_DESCRIBING_FORMATS
            ):
                name = f"{self.name}.`{identifier}`"
                self.spark.catalog.createTable(name, folder, storage_format)
                if _definition(self.spark, name).partition_columns:
                    self.spark.catalog.recoverPartitions(name)


def _format_with_clause(options: Mapping[str, str]) -> str:
    return "WITH ({})".format(
        ", ".join(f"'{key}' = '{value}'" for key, value in options.items())
    )


def _definition(spark: SparkSession, name: str) -> TableDefinition:
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").collect()[0][0]
    )
    return TableDefinition(
        metadata.get("provider", "").lower(),
        metadata.get("partition_columns", []),
        metadata.get("location", ""),
    )
