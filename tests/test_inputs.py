"""Tests for the input sources supported by the jobs and the control table setup."""

import json
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError

from sluice.loading import jobs as loading
from sluice.loading.control_tables import ControlTables, set_up_control_tables
from sluice.plans.jobs import readiness_all
from sluice.schemas import BRONZE_READINGS, CONFIG, DEPENDENCIES, STATUS_LOG
from sluice.sources.database import Database
from sluice.sources.inputs import read_file
from sluice.streaming.jobs import stream_readiness
from tests.support import at, create_df, rows, settings

DEPENDENCY_ROW = (
    "t",
    '["a", "b"]',
    False,
    at(hours=3),
    date(2025, 4, 2),
    "first line\nsecond line",
)


@pytest.fixture
def database(spark, tmp_path):
    return Database(spark, f"{tmp_path}/control")


@pytest.mark.parametrize("job", [readiness_all, stream_readiness])
def test_job_reads_control_database_directory(spark, database, job):
    control_tables = ControlTables(
        create_df(spark, DEPENDENCIES, [DEPENDENCY_ROW]),
        create_df(spark, CONFIG, []),
        create_df(spark, STATUS_LOG, [("a", "Completed"), ("b", "Failed")]),
    )
    set_up_control_tables(database, control_tables)
    assert rows(job(spark, database.location)) == [("t", 2, 1, False)]


@pytest.mark.parametrize("job", [readiness_all, stream_readiness])
def test_job_reads_catalog_tables_with_camel_case_columns(spark, database, job):
    dependencies_df = create_df(
        spark, "SilverTableName string, BronzeTables string", [DEPENDENCY_ROW]
    )
    status_df = create_df(
        spark, "TableName string, LoadStatus string", [("a", "Completed")]
    )
    database.replace("silver_dependencies", dependencies_df)
    database.replace("bronze_load_status", status_df)
    assert rows(job(spark, f"catalog:{database.name}")) == [("t", 1, 1, True)]


def test_stored_sql_reads_bronze_tables_from_catalog(spark, database):
    statement = "SELECT count(*) AS n FROM bronze_readings"
    database.replace(
        "core_config", create_df(spark, CONFIG, [("t", None, "SQL", statement)])
    )
    database.replace("bronze_readings", create_df(spark, BRONZE_READINGS, [(1,), (2,)]))
    assert rows(loading.sql_transformation(spark, f"catalog:{database.name}", "t")) == [
        (2,)
    ]


def test_csv_and_jsonl_timestamps_are_read_in_utc(spark, tmp_path):
    serialized_row = [
        *DEPENDENCY_ROW[:3],
        "2025-04-01 03:00:00",
        "2025-04-02",
        DEPENDENCY_ROW[5],
    ]
    files = {
        "lists.jsonl": json.dumps(dict(zip(DEPENDENCIES.names, serialized_row))),
        "lists.csv": ",".join(DEPENDENCIES.names)
        + '\nt,"[""a"", ""b""]",false,2025-04-01 03:00:00,2025-04-02,"first line\nsecond line"',
    }
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        for name, text in files.items():
            (tmp_path / name).write_text(text)
            assert rows(read_file(spark, f"{tmp_path}/{name}", DEPENDENCIES)) == [
                DEPENDENCY_ROW
            ]


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("swapped.csv", ",".join(reversed(DEPENDENCIES.names)) + "\nnote,,,,,t"),
        ("mistyped.jsonl", '{"silver_table_name": "t", "load_date": "soon"}'),
    ],
)
def test_read_file_raises_on_schema_mismatch(spark, tmp_path, name, text):
    (tmp_path / name).write_text(text)
    with pytest.raises(Py4JJavaError, match=name):
        read_file(spark, f"{tmp_path}/{name}", DEPENDENCIES).collect()
