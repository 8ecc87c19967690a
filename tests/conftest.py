"""Fixtures shared by all tests."""

import os
import sys
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from sluice.operators import ordered
from sluice.scratch import AppendOnlyTable
from sluice.session import build_session
from tests.installation import LocalDeployment
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Without its native library, Hadoop starts a process for every local file it writes.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC "
            + (
                "-Djdk.lang.Process.launchMechanism=vfork"
                if sys.platform == "linux"
                else ""
            ),
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def site(spark: SparkSession, tmp_path: Path) -> LocalDeployment:
    return LocalDeployment(spark, tmp_path)


@pytest.fixture
def walk_steps(monkeypatch: pytest.MonkeyPatch) -> list[tuple[DataFrame, DataFrame]]:
    """Capture the query and the materialized rows for each step of a graph traversal."""
    steps, original_add = [], AppendOnlyTable.add

    def add_and_record(table: AppendOnlyTable, df: DataFrame) -> DataFrame:
        steps.append((df, original_add(table, df)))
        return steps[-1][1]

    monkeypatch.setattr(AppendOnlyTable, "add", add_and_record)
    return steps


@pytest.fixture
def many_partitions(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Simulate large inputs: split skewed keys and disable coalescing and auto-broadcast joins."""
    monkeypatch.setattr(ordered, "MIN_LARGE_KEY_ROWS", 20)
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield
