"""Create, populate and profile the four control tables in a catalog database."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice import schemas
from sluice.functions.text import digest
from sluice.operators.joins import lookup_join, union_all
from sluice.scratch import materialize, materialize_to_parquet
from sluice.sources.database import Database


@dataclass(frozen=True)
class TableNames:
    """The names of the control tables in their database."""

    bronze_status: str = "bronze_load_status"
    dependencies: str = "silver_dependencies"
    config: str = "silver_config"
    audit: str = "silver_load_status"


DEFAULT_TABLE_NAMES = TableNames()


@dataclass(frozen=True)
class ControlTables:
    """The three control tables used to plan a run."""

    dependencies: DataFrame
    config: DataFrame
    bronze_status: DataFrame

    @classmethod
    def read(
        cls, database: Database, table_names: TableNames = DEFAULT_TABLE_NAMES
    ) -> ControlTables:
        """Read the control tables from a database, accepting snake_case or CamelCase column names."""
        tables = (
            table_names.dependencies,
            table_names.config,
            table_names.bronze_status,
        )
        return cls(
            *(schemas.normalize_column_names(database.read(table)) for table in tables)
        )


def set_up_control_tables(
    database: Database,
    source: ControlTables,
    table_names: TableNames = DEFAULT_TABLE_NAMES,
) -> None:
    """Create and populate the control tables; columns missing from ``source`` are left null.

    This is idempotent. The dependency and config tables hold definitions and are rebuilt.
    The two logs hold history and are never truncated: the bronze log only gets its missing rows.
    All input is validated and the definitions are materialized before any table is modified, so
    ``source`` may be read from these same tables.
    """
    status_reports = schemas.validate(source.bronze_status, schemas.STATUS_LOG)
    definitions = [
        (
            table_names.dependencies,
            schemas.DEPENDENCIES,
            materialize(source.dependencies),
        ),
        (table_names.config, schemas.CONFIG, materialize(source.config)),
    ]
    for _, schema, df in definitions:
        schemas.validate(df, schema)

    for table, schema, df in definitions:
        database.drop(table)
        database.create(table, schema)
        database.truncate(table)
        database.insert(table, df)

    database.create(table_names.audit, schemas.STATUS_LOG)
    database.create(table_names.bronze_status, schemas.STATUS_LOG)
    existing = schemas.select_declared_columns(
        database.read(table_names.bronze_status), schemas.STATUS_LOG
    )
    new_rows = (
        source.bronze_status
        if existing.isEmpty()
        else _find_new_rows(status_reports, existing)
    )
    database.insert(table_names.bronze_status, new_rows)


def _find_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Like ``exceptAll``, but shuffle only the digests of rows that already exist."""
    timestamps = (
        F.unix_micros(name) for name in ("start_time", "end_time", "last_updated")
    )
    row_struct = F.struct("table_name", "load_status", "error_message", *timestamps)
    row_digest = digest(F.to_json(row_struct))
    incoming, existing = (
        df.withColumn("digest", row_digest) for df in (incoming, existing)
    )
    signed_rows = incoming.withColumn("n", F.lit(1)).union(
        existing.withColumn("n", F.lit(-1))
    )
    missing_digests = materialize_to_parquet(
        signed_rows.groupBy("digest").agg(F.sum("n").alias("n")).filter("n > 0")
    )
    incoming, existing = (
        lookup_join(df, missing_digests, "digest", "left_semi")
        for df in (incoming, existing)
    )
    return incoming.exceptAll(existing).drop("digest")


def profile_control_tables(
    database: Database, table_names: TableNames = DEFAULT_TABLE_NAMES
) -> DataFrame:
    """Return one row per control table column, with its definition, row count and non-null count."""
    return union_all(
        _profile_table(table, database.read(table))
        for table in vars(table_names).values()
    )


def _profile_table(table: str, df: DataFrame) -> DataFrame:
    column_profiles = (
        F.struct(
            F.lit(table).alias("control_table"),
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(schemas.is_required(field)).alias("is_required"),
            F.count("*").alias("row_count"),
            F.count(field.name).alias("filled_count"),
        )
        for position, field in enumerate(df.schema, start=1)
    )
    return df.agg(F.array(*column_profiles).alias("columns")).select(
        F.inline("columns")
    )
