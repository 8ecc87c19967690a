"""Run a target's configured transformation: a SQL statement or a registered loader."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.control.config import NOTEBOOK, SQL, get_current_transformations
from sluice.defaults import LOADER_TIMEOUT_SECONDS
from sluice.sources.database import Database
from sluice.sources.inputs import read_location

UNSUPPORTED_MESSAGE = "Unsupported transformation type"

# Configured SQL is not tuned for data skew, so force skew join optimization even if it adds a
# shuffle. The caller's settings take precedence.
STATEMENT_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


@dataclass(frozen=True)
class LoadRequest:
    """Loader inputs: a bronze table reader, the silver database and the target table name."""

    bronze: Callable[[str], DataFrame]
    silver: Database
    target: str


Loader = Callable[[LoadRequest], None]


def find_loader(loaders: Mapping[str, Loader], path: str) -> Loader:
    """Return the loader named by the last segment of a configured path."""
    _, separator, name = path.rpartition("/")
    if not separator:
        raise LookupError(f"{path!r} is no path; a loader is named as /{path}")
    if name not in loaders:
        raise LookupError(
            f"No loader named {name!r}; known are {', '.join(sorted(loaders))}"
        )
    return loaders[name]


@contextmanager
def time_limit(spark: SparkSession, seconds: float) -> Iterator[None]:
    """Cancel this thread's Spark jobs once ``seconds`` have passed, and raise TimeoutError."""
    sc = spark.sparkContext
    job_tag = f"sluice-{uuid.uuid4().hex}"
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        # After the timeout, keep cancelling any new jobs that the block submits.
        while not finished.wait(1 if timed_out.is_set() else seconds):
            timed_out.set()
            sc.cancelJobsWithTag(job_tag)

    sc.addJobTag(job_tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    except Exception as error:
        if timed_out.is_set():
            raise TimeoutError(f"Cancelled after {seconds} seconds") from error
        raise
    finally:
        finished.set()
        sc.removeJobTag(job_tag)


def _is_query(session: SparkSession, statement: str) -> bool:
    """Check for a query without executing it: ``DESCRIBE QUERY`` parses only for queries."""
    try:
        session.sql(f"DESCRIBE QUERY {statement}")
    except ParseException:
        return False
    return True


@dataclass(frozen=True)
class Transformer:
    """Builds silver tables in ``silver`` from bronze tables.

    Bronze tables are read from ``bronze_locations`` if listed there, otherwise from the catalog.
    Configured statements are trusted code: anyone who can edit the config can run arbitrary SQL.
    """

    silver: Database
    bronze_locations: Mapping[str, str]
    loaders: Mapping[str, Loader]
    loader_timeout: float = LOADER_TIMEOUT_SECONDS

    def run_sql(self, target: str, statement: str) -> None:
        """Run one statement. A query's result overwrites the target table; any other statement
        is expected to write that table itself.
        """
        session = self._session_for(statement)
        self.silver.claim(target)
        if _is_query(session, statement):
            self.silver.replace(target, session.sql(statement))
        else:
            session.sql(statement)

    def preview(self, *statements: str) -> list[DataFrame]:
        """Return query results without writing them. Raise ValueError for any non-query."""
        session = self._session_for(" ".join(statements))
        if not all(_is_query(session, statement) for statement in statements):
            raise ValueError("Only a query can be tried without writing anything")
        return [session.sql(statement) for statement in statements]

    def run_loader(self, target: str, path: str) -> None:
        """Run the loader named by ``path``, enforcing the loader timeout."""
        loader = find_loader(self.loaders, path)
        with time_limit(self.silver.spark, self.loader_timeout):
            loader(LoadRequest(self._read_bronze, self.silver, target))

    def run_configured(self, target: str, config: DataFrame) -> None:
        """Run the target's current transformation, bypassing the readiness gate and audit log."""
        config_row = get_current_transformations(
            config.filter(F.col("silver_table_name") == target)
        ).first()
        if config_row is None:
            raise LookupError(f"No transformation is configured for {target!r}")
        run = {SQL: self.run_sql, NOTEBOOK: self.run_loader}.get(
            config_row.transformation_logic_type
        )
        if run is None:
            raise ValueError(
                f"{UNSUPPORTED_MESSAGE}: {config_row.transformation_logic_type!r}"
            )
        run(target, config_row.transformation_logic)

    def row_count(self, target: str) -> int | None:
        """Return the target's row count, or None if it is missing (its SQL wrote elsewhere)."""
        return self.silver.read(target).count() if self.silver.exists(target) else None

    def _read_bronze(self, name: str) -> DataFrame:
        spark = self.silver.spark
        location = self.bronze_locations.get(name)
        return read_location(spark, location) if location else spark.table(name)

    def _session_for(self, statement: str) -> SparkSession:
        """Create a session with the caller's settings, the ``silver`` database and bronze views.

        A separate session lets each statement see the current table state, and isolates its
        settings and temporary objects from the caller and from other targets.
        """
        session = self.silver.spark.newSession()
        settings = STATEMENT_SETTINGS | self.silver.spark.conf.getAll
        for key, value in settings.items() - session.conf.getAll.items():
            session.conf.set(key, value)
        session.catalog.setCurrentDatabase(self.silver.name)
        for name, location in self.bronze_locations.items():
            if name.lower() in statement.lower():
                read_location(session, location).createTempView(name)
        return session
