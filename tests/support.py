"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluice.registry import AREAS, get_area_jobs
from sluice.sources.database import Database
from sluice.sources.inputs import INPUT_SCHEMAS

BASE_TIME = datetime(2025, 4, 1, tzinfo=timezone.utc)


def at(**offset: float) -> datetime:
    """Return a timestamp offset from 2025-04-01 UTC, e.g. ``at(days=2, hours=3)``."""
    return BASE_TIME + timedelta(**offset)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override Spark session config values and restore them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def _to_arrow_table(schema: StructType | str, records: Iterable[tuple]) -> pa.Table:
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [dict(zip(spark_schema.names, record)) for record in records]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema.toNullable()))


def create_df(
    spark: SparkSession, schema: StructType | str, records: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    return spark.createDataFrame(_to_arrow_table(schema, records))


def write_input_file(path: Path, table_name: str, records: Iterable[tuple]) -> None:
    """Write records to a single Parquet file using the input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(INPUT_SCHEMAS[table_name], records), path)


def write_inputs(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to ``folder`` and return its path; omitted tables are empty."""
    for name in INPUT_SCHEMAS:
        write_input_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def _sorted_tuples(table: pa.Table) -> list[tuple]:
    def sort_key(record: tuple) -> list:
        non_floats = [value for value in record if not isinstance(value, float)]
        return [
            (value is not None, type(value).__name__, value) for value in non_floats
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first and timestamps in UTC."""
    return _sorted_tuples((df.select(*columns) if columns else df).toArrow())


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Return the result of :func:`run_sql` as sorted tuples."""
    return _sorted_tuples(run_sql(data_dir, statement))


def get_job_statements() -> dict[str, str]:
    """Return the reference SQL for each job that defines it, keyed by job name."""
    statements = {}
    for area in AREAS:
        if find_spec(f"sluice.{area}.sql"):
            constants = vars(import_module(f"sluice.{area}.sql"))
            statements |= {
                n: constants[n.upper()]
                for n in get_area_jobs(area)
                if n.upper() in constants
            }
    return statements


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12)
    return left == right


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> int:
    """Assert that column names, types and rows match the SQL result; return the row count."""
    actual = df.toArrow()
    expected = run_sql(data_dir, statement)
    assert _column_types(actual) == _column_types(expected)
    for actual_row, expected_row in zip(
        _sorted_tuples(actual), _sorted_tuples(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows
    return actual.num_rows


def reopen_database(database: Database) -> Database:
    """Reopen the database as a new process would, with existing files but no catalog entries."""
    return Database(database.spark, database.location, f"reopened_{uuid.uuid4().hex}")


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings, measured in code points."""
    costs = list(range(len(right) + 1))
    for row, a in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, b in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (a != b),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]
