"""Tests for table storage: catalog operations, upserts and job idempotency."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from sluice.loading import ingest
from sluice.loading import jobs as loading
from sluice.loading.audit import AuditLog
from sluice.loading.control_tables import (
    ControlTables,
    TableNames,
    profile_control_tables,
    set_up_control_tables,
)
from sluice.loading.ingest import StatusIngestor
from sluice.loading.maintenance import drop_redundant_reports
from sluice.loading.workflow import Workflow
from sluice.quality import dependency_lists
from sluice.schemas import (
    CONFIG,
    DEPENDENCIES,
    STATUS_FEED,
    STATUS_LOG,
    SchemaViolation,
)
from sluice.scratch import (
    release_scratch_files,
    get_shared_folder,
    materialize_to_parquet,
)
from sluice.sources import change_table
from sluice.sources.change_table import ChangeTable
from sluice.sources.database import Database
from sluice.sources.folders import exists
from sluice.sources.keyed_table import KeyedTable, partition_by_day
from sluice.sources.parquet import IncompleteAppendError, ParquetTable, own_staging
from tests.odd_tables import generate_edge_case_tables
from tests.support import at, create_df, reopen_database, rows, write_inputs

COUNTS_SCHEMA = "name string, on date, n bigint"
MONDAY = date(2025, 4, 7)
TUESDAY = date(2025, 4, 8)


@pytest.fixture
def database(spark, tmp_path):
    return Database(spark, f"{tmp_path}/control")


@pytest.fixture
def content(spark):
    return ControlTables(
        create_df(spark, DEPENDENCIES, [("t", '["b"]')]),
        create_df(spark, CONFIG, [("t", None, "SQL", "SELECT 1")]),
        create_df(spark, STATUS_LOG, [("b", "Completed"), ("b", "Completed")]),
    )


def get_parquet_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def test_append_matches_columns_by_name_and_fills_missing_with_null(spark, database):
    database.create("log", STATUS_LOG)
    database.append(
        "log",
        create_df(spark, "load_status string, table_name string", [("Failed", "b")]),
    )
    assert rows(database.read("log")) == [("b", "Failed", None, None, None, None)]


@pytest.mark.parametrize(
    "columns",
    [
        "load_status string",
        "table_name string, extra string",
        "table_name string, end_time string",
    ],
)
def test_append_rejects_schema_mismatch(spark, database, columns):
    database.create("log", STATUS_LOG)
    with pytest.raises(SchemaViolation):
        database.append("log", create_df(spark, columns, [("a", "b")]))
    assert database.read("log").isEmpty()


def test_truncate_keeps_table_and_drop_respects_if_exists(spark, database):
    database.create("log", STATUS_LOG)
    database.append("log", create_df(spark, STATUS_LOG, [("b",)]))
    database.truncate("log")
    assert database.read("log").isEmpty()
    database.drop("log", if_exists=False)
    database.drop("log")
    with pytest.raises(AnalysisException, match="NOT_FOUND"):
        database.drop("log", if_exists=False)


def test_arbitrary_names_map_to_distinct_tables_inside_database(
    spark, tmp_path, database
):
    names = ["orders", "Orders", "../orders", "it's 在庫", "x" * 300]
    for row_count, name in enumerate(names):
        database.replace(name, spark.range(row_count))
    database = reopen_database(database)
    assert [database.read(name).count() for name in names] == list(range(len(names)))
    assert [path.name for path in tmp_path.iterdir()] == ["control"]


def test_database_path_supports_special_characters(spark, tmp_path, content):
    database = Database(spark, f"{tmp_path}/o'brien's 100% données")
    set_up_control_tables(database, content)
    for row_count in (2, 3):
        database.replace("t", spark.range(row_count))
        assert database.read("t").count() == row_count
    assert len(list(tmp_path.glob("*/t.versions/*"))) == 2
    database = reopen_database(database)
    assert database.read("t").count() == 3
    assert ControlTables.read(database).bronze_status.count() == 2
    assert len(list(tmp_path.iterdir())) == 1


@pytest.mark.parametrize("new_process", [False, True])
def test_setup_is_idempotent_and_preserves_history(
    spark, database, content, new_process
):
    set_up_control_tables(database, content)
    AuditLog(database).append(create_df(spark, STATUS_LOG, [("t", "Completed")]))
    database.append(
        "bronze_load_status", create_df(spark, STATUS_LOG, [("later", "Failed")])
    )
    profile_before = rows(profile_control_tables(database))
    if new_process:
        database = reopen_database(database)
    set_up_control_tables(database, content)
    assert rows(profile_control_tables(database)) == profile_before
    assert len(profile_before) == 28


def test_setup_from_its_own_tables_preserves_data(database, content):
    set_up_control_tables(database, content)
    profile_before = rows(profile_control_tables(database))
    set_up_control_tables(database, ControlTables.read(database))
    assert rows(profile_control_tables(database)) == profile_before


def test_setup_validates_input_before_dropping_tables(spark, database, content):
    set_up_control_tables(database, content)
    null_logic_df = create_df(spark, CONFIG, [("t", None, "SQL", None)])
    invalid_content = ControlTables(
        content.dependencies.limit(0), null_logic_df, content.bronze_status
    )
    with pytest.raises(SchemaViolation, match="transformation_logic"):
        set_up_control_tables(database, invalid_content)
    assert database.read("silver_dependencies").count() == 1


def test_run_supports_existing_tables_with_camel_case_columns(spark, database):
    log_schema = (
        "TableName string, LoadStatus string, StartTime timestamp, EndTime timestamp, "
        "ErrorMessage string, LastUpdated timestamp"
    )
    existing_tables = {
        "reports": create_df(spark, log_schema, [("B1", "Completed")]),
        "lists": create_df(
            spark, "SilverTableName string, BronzeTables string", [("S1", '["B1"]')]
        ),
        "recipes": create_df(
            spark,
            "SilverTableName string, TransformationLogicType string, TransformationLogic string, "
            "Owner string, UpdatedAt timestamp",
            [("S1", "Notebook", "/jobs/s1")],
        ),
        "history": create_df(spark, log_schema, []),
    }
    for table, df in existing_tables.items():
        df.write.saveAsTable(database.qualified(table))
    control = ControlTables.read(database, TableNames(*existing_tables))
    audit = AuditLog(database, "history")
    Workflow(control, audit, transformer=None).run()
    with pytest.raises(SchemaViolation, match="table_name"):
        audit.append(create_df(spark, STATUS_LOG, [(None, "Completed")]))
    assert rows(database.read("history"), "TableName", "LoadStatus") == [
        ("S1", "Completed")
    ]


@pytest.fixture
def counts(spark, tmp_path):
    return KeyedTable(
        spark,
        f"{tmp_path}/t",
        COUNTS_SCHEMA,
        ["name", "on"],
        partition_by_day(F.col("on")),
    )


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, counts):
    counts.upsert(
        create_df(
            spark,
            COUNTS_SCHEMA,
            [("a", MONDAY, 1), ("a", TUESDAY, 5), ("b", TUESDAY, 1)],
        ),
        0,
    )
    monday_mtimes = get_parquet_mtimes(tmp_path / "t" / "day=2025-04-07")
    counts.upsert(
        create_df(spark, COUNTS_SCHEMA, [("a", TUESDAY, 2), ("c", TUESDAY, 1)]), 1
    )
    counts.merge(
        create_df(spark, COUNTS_SCHEMA, [("b", TUESDAY, 2)]), 2, F.sum("n").alias("n")
    )
    assert rows(counts.read()) == [
        ("a", MONDAY, 1),
        ("a", TUESDAY, 2),
        ("b", TUESDAY, 3),
        ("c", TUESDAY, 1),
    ]
    assert (
        monday_mtimes
        and get_parquet_mtimes(tmp_path / "t" / "day=2025-04-07") == monday_mtimes
    )


def test_retrying_partially_written_batch_does_not_double_count(
    spark, tmp_path, counts
):
    def increment_counts(batch_id):
        increments_df = create_df(
            spark, COUNTS_SCHEMA, [("a", MONDAY, 1), ("a", TUESDAY, 1)]
        )
        counts.merge(increments_df, batch_id, F.sum("n").alias("n"))

    increment_counts(0)
    increment_counts(1)
    mtimes_before = get_parquet_mtimes(tmp_path)
    increment_counts(2)
    for new_file in (
        get_parquet_mtimes(tmp_path / "t" / "day=2025-04-08").keys()
        - mtimes_before.keys()
    ):
        new_file.unlink()
    assert rows(counts.read()) == [("a", MONDAY, 3), ("a", TUESDAY, 2)]
    increment_counts(2)
    assert rows(counts.read()) == [("a", MONDAY, 3), ("a", TUESDAY, 3)]


def test_changes_apply_exactly_once_across_compactions_retries_and_restarts(
    monkeypatch, spark, tmp_path
):
    monkeypatch.setattr(change_table, "MERGED_AT_ONCE", 3)

    def open_table():
        return ChangeTable(
            spark, str(tmp_path), "key int, n bigint", ["key"], {"n": F.sum}
        )

    table = open_table()
    table.add(
        spark.range(5_000).select(F.col("id").cast("int"), F.lit(1)).toDF("key", "n"), 0
    )
    initial_mtimes = get_parquet_mtimes(tmp_path)
    for batch_id in range(1, 10):
        for writer in (table, open_table()):
            writer.add(
                create_df(spark, "key int, n bigint", [(0, 1), (-batch_id, 1)]),
                batch_id,
            )
    assert dict(rows(open_table().read())) == dict.fromkeys(range(-9, 5_000), 1) | {
        0: 10
    }
    assert initial_mtimes.items() < get_parquet_mtimes(tmp_path).items()
    assert len(list(tmp_path.iterdir())) <= 6


def test_release_deletes_only_scratch_files(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    source_df = spark.read.parquet(f"{tmp_path}/given")
    materialized_df = materialize_to_parquet(source_df)
    scratch_file = materialized_df.inputFiles()[0]
    release_scratch_files(source_df, materialized_df)
    assert source_df.count() == 3 and not exists(spark, scratch_file)


@pytest.mark.parametrize("by_name", [False, True])
def test_files_staged_by_killed_append_are_never_committed(
    spark, tmp_path, database, by_name
):
    table_dir = tmp_path / "control" / "log"
    report_df = create_df(spark, STATUS_LOG, [("b", "Completed")])
    database.create("log", STATUS_LOG)
    database.append("log", report_df)
    [committed_file] = get_parquet_mtimes(table_dir)
    staging_dir = table_dir / "_temporary" / "0" / "task_202504010000_0001_m_000000"
    staging_dir.mkdir(parents=True)
    shutil.copy(committed_file, staging_dir / "part-killed.parquet")

    if by_name:
        database.append("log", report_df)
    else:
        ParquetTable(spark, str(table_dir), STATUS_LOG).append(report_df)
    assert database.read("log").count() == 2


def test_append_detects_staging_deleted_by_concurrent_failed_append(spark, tmp_path):
    table = ParquetTable(spark, f"{tmp_path}/log", STATUS_LOG)
    failing_df = spark.range(1).selectExpr("CAST(1 div id AS string) AS table_name")
    with pytest.raises(IncompleteAppendError), own_staging(spark, table.path):
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            table.append(failing_df)
    table.append(create_df(spark, STATUS_LOG, [("b", "Completed")]))
    assert rows(table.read(), "table_name") == [("b",)]
    assert list(tmp_path.glob("log/_temporary/*")) == []


def test_concurrent_appends_are_all_committed(spark, database):
    database.create("log", STATUS_LOG)
    names = [f"t{n:02d}" for n in range(24)]
    report_dfs = [create_df(spark, STATUS_LOG, [(name,)]) for name in names]
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda df: database.append("log", df), report_dfs))
    assert rows(database.read("log"), "table_name") == list(zip(names))


def test_ingestor_appends_each_message_to_control_table_exactly_once(
    spark, database, content
):
    set_up_control_tables(database, content)
    ingestor = StatusIngestor(spark, database.location)
    # The loader messages are synthetic test data.
    valid = (1, at(), '{"table_name": "new", "end_time": "2025-04-01 02:00:00"}')
    malformed = (2, at(), "back in five minutes")
    late = (0, at(), '{"table_name": "newer"}')
    for batch in ([valid, valid, malformed], [valid, malformed], [late, malformed]):
        ingestor.record(create_df(spark, STATUS_FEED, batch))
    assert rows(
        ControlTables.read(database).bronze_status.filter("table_name <> 'b'")
    ) == [
        ("new", None, None, at(hours=2), None, None),
        ("newer", None, None, None, None, None),
    ]
    assert rows(ingestor.quarantine.read()) == [(*malformed, "malformed")]


@pytest.mark.parametrize("max_ranges", [1, 64])
def test_redelivered_messages_are_deduplicated_with_sparse_ids(
    monkeypatch, spark, tmp_path, max_ranges
):
    monkeypatch.setattr(ingest, "MAX_ID_RANGES", max_ranges)
    ids = [-(2**63), -1, 0, 2**20, 2**40, 2**63 - 1]
    ingestor = StatusIngestor(spark, str(tmp_path))
    for delivered_ids in (ids[::2], ids, ids[1:]):
        ingestor.record(
            create_df(
                spark, STATUS_FEED, [(message_id, at()) for message_id in delivered_ids]
            )
        )
    assert rows(ingestor.verdicts(), "message_id") == list(zip(ids))


def test_setup_accepts_status_log_created_by_ingestor(spark, tmp_path, content):
    # The loader message is synthetic test data.
    feed_df = create_df(spark, STATUS_FEED, [(1, at(), '{"table_name": "a"}')])
    StatusIngestor(spark, f"{tmp_path}/control").record(feed_df)
    database = Database(spark, f"{tmp_path}/control")
    set_up_control_tables(database, content)
    assert rows(database.read("bronze_load_status"), "table_name") == [
        ("a",),
        ("b",),
        ("b",),
    ]


def test_dependency_list_repair_preserves_other_columns_and_is_idempotent(
    spark, database
):
    dependencies = [
        ("a", "y, x ,x", True, at(), date(2025, 4, 1), "note"),
        ("b", '["x'),
        ("c", " "),
    ]
    dependency_lists.repair_dependency_lists(
        create_df(spark, DEPENDENCIES, dependencies), database
    )
    expected = [("a", '["x","y"]', *dependencies[0][2:])]
    assert rows(database.read(dependency_lists.REPAIRED_TABLE)) == expected
    quarantine_df = database.read(dependency_lists.QUARANTINE_TABLE)
    assert rows(quarantine_df, "bronze_tables", "list_format") == [
        (" ", "missing"),
        ('["x', "malformed"),
    ]

    dependency_lists.repair_dependency_lists(
        database.read(dependency_lists.REPAIRED_TABLE), database
    )
    assert rows(database.read(dependency_lists.REPAIRED_TABLE)) == expected
    assert database.read(dependency_lists.QUARANTINE_TABLE).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        loading.control_tables_setup,
        loading.sql_transformation,
        loading.named_load_readings,
        loading.named_load_meters,
        loading.bronze_status_ingest,
    ],
)
def test_job_is_idempotent(spark, data_dir, tmp_path, job):
    first_result = rows(job(spark, data_dir, work_dir=str(tmp_path)))
    assert rows(job(spark, data_dir, work_dir=str(tmp_path))) == first_result


def test_reconciliation_reports_readings_missing_from_silver_table(spark, tmp_path):
    initial_readings = [
        (1, 7, None, "1", at()),
        (1, 7, None, "2", at(hours=1)),
        (None, 7, None, "3", at()),
    ]
    loading.named_load_readings(
        spark,
        write_inputs(tmp_path / "then", bronze_readings=initial_readings),
        str(tmp_path),
    )
    updated_dir = write_inputs(
        tmp_path / "now",
        bronze_readings=[*initial_readings, (2, 7, None, "4", at(days=1))],
    )
    report_df = loading.readings_reconciliation(spark, updated_dir, str(tmp_path))
    assert rows(
        report_df, "ingest_day", "without_id", "superseded", "stored", "missing"
    ) == [
        (date(2025, 4, 1), 1, 1, 1, 0),
        (date(2025, 4, 2), 0, 0, 0, 1),
    ]


def test_current_status_is_independent_of_incremental_cutoff(spark, data_dir):
    early_cutoff_df, late_cutoff_df = (
        loading.current_status_upsert(spark, data_dir, increment_from=cutoff).drop(
            "merge_action"
        )
        for cutoff in (at(days=-20), at(days=99))
    )
    assert rows(early_cutoff_df) == rows(late_cutoff_df)


def test_compaction_writes_daily_partitions_and_is_idempotent(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in", **generate_edge_case_tables(2))
    input_mtimes = get_parquet_mtimes(data_dir)
    first_result = rows(loading.status_log_compaction(spark, data_dir, str(tmp_path)))
    assert (
        rows(loading.status_log_compaction(spark, data_dir, str(tmp_path)))
        == first_result
    )
    assert get_parquet_mtimes(data_dir) == input_mtimes
    assert len(
        list(tmp_path.glob("compacted_logs/layer=*/load_day=*/*.parquet"))
    ) == len(first_result)
    compacted_df = spark.read.parquet(f"{tmp_path}/compacted_logs")
    assert drop_redundant_reports(compacted_df).count() == compacted_df.count()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
