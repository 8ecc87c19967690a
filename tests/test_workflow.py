"""Tests for load runs from dependency check to audit log, including failures, restarts and timeouts."""

import threading

import duckdb
import pytest
from pyspark.sql import functions as F

from sluice.control.sql import (
    DEPENDENCY_CHECK_CTE,
    build_current_config_cte,
    build_elements_cte,
)
from sluice.functions.status import DEPENDENCIES_INCOMPLETE_MESSAGE
from sluice.loading import jobs
from sluice.loading import workflow as workflow_module
from sluice.loading.outcomes import LoadFailed
from sluice.loading.restart import RestartableRun
from sluice.loading.workflow import SELECTION_CRITERIA
from sluice.schemas import STATUS_LOG, SchemaViolation
from sluice.sources.database import Database
from tests.installation import CLOSED, OPEN, UNREPORTED, copied
from tests.support import at, create_df, rows, settings, fetch_sql_rows


def test_run_processes_all_targets_and_writes_audit_before_raising(site):
    workflow = site.workflow(
        (
            "by_query",
            OPEN,
            "SQL",
            "-- distinct meters\nSELECT DISTINCT meter_id FROM meters;",
        ),
        ("by_create", OPEN, "SQL", "CREATE TABLE by_create AS SELECT * FROM meters"),
        copied("twice"),
        copied("twice"),
        copied("held", CLOSED),
        copied("unknown_source", UNREPORTED),
        ("unconfigured", OPEN),
        ("script", OPEN, "Python", "refresh()"),
        ("no_loader", OPEN, "Notebook", "/jobs/absent"),
        ("two_statements", OPEN, "SQL", "SELECT 1; SELECT 2"),
    )
    with pytest.raises(LoadFailed) as exc_info:
        workflow.run()

    outcomes = exc_info.value.outcomes
    assert rows(outcomes.drop("error_message")) == [
        ("by_create", 1, "loaded", "Completed", 3),
        ("by_query", 1, "loaded", "Completed", 2),
        ("held", 1, "blocked", "Failed", None),
        ("no_loader", 1, "error", "Failed", None),
        ("script", 1, "error", "Failed", None),
        ("twice", 1, "loaded", "Completed", 3),
        ("twice", 2, "loaded", "Completed", 3),
        ("two_statements", 1, "error", "Failed", None),
        ("unconfigured", 1, "no_config", None, None),
        ("unknown_source", 1, "no_status", None, None),
    ]
    for name, outcome, message in rows(
        outcomes, "silver_table_name", "outcome", "error_message"
    ):
        assert (
            (f"  {name}:" in str(exc_info.value))
            == bool(message)
            == (outcome != "loaded")
        )
        assert (message == DEPENDENCIES_INCOMPLETE_MESSAGE) == (outcome == "blocked")
    assert site.calls == ["twice"]
    assert not site.silver.exists("held")
    assert site.audited() == rows(
        outcomes.select("silver_table_name", "load_status").dropna()
    )
    for start, end, last_updated in rows(
        site.audit.read(), "start_time", "end_time", "last_updated"
    ):
        assert start <= end <= last_updated


def test_successful_run_returns_outcomes_and_rerun_appends_to_audit(monkeypatch, site):
    monkeypatch.setattr(workflow_module, "RESULTS_PER_WRITE", 2)
    workflow = site.workflow(*map(copied, "abc"))
    for _ in range(2):
        assert rows(workflow.run(), "silver_table_name", "row_count") == [
            (t, 3) for t in "abc"
        ]
    assert site.audited() == [(target, "Completed") for target in "aabbcc"]


def test_transformations_run_concurrently(site):
    both_started = threading.Barrier(2, timeout=60)
    site.loaders["meet"] = lambda request: both_started.wait()
    site.workflow(
        *((name, OPEN, "Notebook", "/meet") for name in "ab"), concurrency=2
    ).run()


def test_query_runtime_failure_preserves_existing_table(site):
    site.workflow(("t", OPEN, "SQL", "SELECT change_id AS n FROM meters")).run()
    with pytest.raises(LoadFailed, match="DIVIDE_BY_ZERO"):
        site.workflow(
            ("t", OPEN, "SQL", "SELECT 1 div meter_id AS n FROM meters")
        ).run()
    assert rows(site.silver.read("t")) == [(0,), (1,), (2,)]


def test_query_reads_latest_version_of_another_silver_table(spark, site):
    workflow = site.workflow(("total", OPEN, "SQL", "SELECT count(*) AS n FROM base"))
    for row_count in (2, 5):
        site.silver.replace("base", spark.range(row_count))
        workflow.run()
        assert rows(site.silver.read("total")) == [(row_count,)]


def test_statement_inherits_caller_session_config_and_cannot_modify_it(spark, site):
    timezone_key = "spark.sql.session.timeZone"
    workflow = site.workflow(
        ("meddler", OPEN, "SQL", "SET TIME ZONE 'Europe/Oslo'"),
        ("zone", OPEN, "SQL", "SELECT current_timezone() AS name"),
    )
    with settings(spark, {timezone_key: "Asia/Tokyo"}):
        workflow.run_one("meddler")
        workflow.run_one("zone")
        assert spark.conf.get(timezone_key) == "Asia/Tokyo"
    assert rows(site.silver.read("zone")) == [("Asia/Tokyo",)]


def test_loader_is_cancelled_on_timeout(spark, site):
    site.loaders["endless"] = (
        lambda _: spark.range(10**14).select(F.max(F.hash("id"))).first()
    )
    workflow = site.workflow(
        ("slow", OPEN, "Notebook", "/endless"),
        ("quick", OPEN, "SQL", "SELECT 1 AS n"),
        timeout=1,
    )
    with pytest.raises(LoadFailed, match="slow: TimeoutError"):
        workflow.run()
    assert site.audited() == [("quick", "Completed"), ("slow", "Failed")]


def test_run_one_validates_and_loads_only_requested_target(site):
    workflow = site.workflow(
        copied("wanted"),
        copied("other"),
        copied("held", CLOSED),
        ("unconfigured", OPEN),
    )
    for name in ("", "  "):
        with pytest.raises(ValueError, match="empty"):
            workflow.run_one(name)
    for name, stage in [
        ("unlisted", "Dependency check"),
        ("unconfigured", "Config lookup"),
    ]:
        with pytest.raises(LoadFailed, match=stage):
            workflow.run_one(name)
    assert site.audited() == []

    with pytest.raises(LoadFailed, match=DEPENDENCIES_INCOMPLETE_MESSAGE):
        workflow.run_one("held")
    workflow.run_one("wanted")
    assert site.calls == ["wanted"]
    assert site.audited() == [("held", "Failed"), ("wanted", "Completed")]


def test_strict_dependency_check_applies_to_run_and_plan(site):
    site.reports.append(("broken", "Completed", at()))
    targets = [copied("repaired", CLOSED), copied("misspelt", '["fine", "fien"]')]
    standard = site.workflow(*targets)
    strict = site.workflow(*targets, strict=True)
    plan_columns = ("silver_table_name", "planned_action")
    assert rows(standard.plan(), *plan_columns) == [
        ("misspelt", "run_notebook"),
        ("repaired", "blocked"),
    ]
    assert rows(strict.plan(), *plan_columns) == [
        ("misspelt", "blocked"),
        ("repaired", "run_notebook"),
    ]
    assert site.audited() == site.calls == []

    strict.run_one("repaired")
    with pytest.raises(LoadFailed, match="misspelt"):
        strict.run()
    assert site.calls == ["repaired", "repaired"]


def test_run_can_filter_targets_by_selection_criterion(spark, site):
    site.reports.append(("fine", "Completed", at(days=1), at(days=2)))
    history = [
        ("changed", "Completed", at(days=1), at(days=1)),
        ("failed", "Completed", at(days=3), at(days=3)),
        ("failed", "Failed", at(days=4), at(days=4)),
        ("due", "Completed", at(days=3), at(days=3)),
    ]
    site.audit.append(create_df(spark, STATUS_LOG, history))
    workflow = site.workflow(
        copied("changed"), copied("failed"), (*copied("due"), "daily")
    )
    for criterion in SELECTION_CRITERIA:
        workflow.run(workflow.targets_in_need(criterion))
    assert site.calls == list(SELECTION_CRITERIA)
    assert all(
        workflow.targets_in_need(criterion).isEmpty()
        for criterion in SELECTION_CRITERIA
    )
    with pytest.raises(ValueError, match="changed, failed, due"):
        workflow.targets_in_need("late")


def test_audit_rejects_null_table_name_and_writes_nothing(spark, site):
    with pytest.raises(SchemaViolation, match="table_name"):
        site.audit.append(
            create_df(spark, STATUS_LOG, [("a", "Completed"), (None, "Completed")])
        )
    assert site.audited() == []


def test_interrupted_run_resumes_from_persisted_state(monkeypatch, spark, site):
    monkeypatch.setattr(workflow_module, "SECONDS_BETWEEN_WRITES", 0.2)
    targets = [
        copied("a"),
        ("b", OPEN, "Notebook", "/unsteady"),
        copied("held", CLOSED),
    ]
    site.audit.append(
        create_df(spark, STATUS_LOG, [("b", "Completed", at(), at(hours=1))])
    )

    def interrupt_run(_):
        while ("a", "Completed") not in site.audited():
            threading.Event().wait(0.1)
        raise KeyboardInterrupt

    site.loaders["unsteady"] = interrupt_run
    with pytest.raises(KeyboardInterrupt):
        RestartableRun(site.workflow(*targets), "tonight").attempt()
    audit_before_restart = rows(site.audit.read())

    site.reopen()
    site.loaders["unsteady"] = site.loaders["copy_meters"]
    restarted_run = RestartableRun(site.workflow(*targets), "tonight")
    with pytest.raises(LoadFailed, match="held"):
        restarted_run.attempt()

    assert site.calls == ["a", "b"]
    assert site.silver.read("a").count() == site.silver.read("b").count() == 3
    assert set(audit_before_restart) < set(rows(site.audit.read()))
    assert rows(restarted_run.audit(), "table_name", "attempt", "load_status") == [
        ("a", 1, "Completed"),
        ("b", 2, "Completed"),
        ("held", 1, "Failed"),
        ("held", 2, "Failed"),
    ]


@pytest.fixture(scope="module")
def core_outcomes(data_dir):
    """Compute the expected (outcome, row_count) per core target by running its logic in DuckDB."""
    loader_queries = {
        "load_readings": "SELECT DISTINCT reading_id FROM bronze_readings WHERE reading_id NOTNULL",
        "load_meters": "SELECT DISTINCT meter_id FROM bronze_meters WHERE meter_id NOTNULL",
    }
    plan_query = f"""
        WITH {build_elements_cte("core_dependencies")}, {DEPENDENCY_CHECK_CTE}, {build_current_config_cte("core_config")}
        SELECT DISTINCT silver_table_name, all_dependent_tables_loaded,
               transformation_logic_type, transformation_logic
        FROM core_dependencies LEFT JOIN gate USING (silver_table_name)
        LEFT JOIN current_config USING (silver_table_name)"""

    def compute_outcome(target, dependencies_loaded, logic_type, logic):
        if not dependencies_loaded:
            return ("no_status" if dependencies_loaded is None else "blocked"), None
        if logic is None:
            return "no_config", None
        query = {
            "SQL": logic,
            "Notebook": loader_queries.get(logic.split("/")[-1]),
        }.get(logic_type)
        count_query = f"SELECT count(*) FROM ({query})"
        if query and query.startswith("CREATE"):
            count_query = f"{query}; SELECT count(*) FROM {target}"
        try:
            return "loaded", fetch_sql_rows(data_dir, count_query)[0][0]
        except duckdb.Error:
            return "error", None

    return {
        row[0]: compute_outcome(*row) for row in fetch_sql_rows(data_dir, plan_query)
    }


def test_core_run_and_restart_match_duckdb(spark, data_dir, tmp_path, core_outcomes):
    target_names = [
        name for (name,) in fetch_sql_rows(data_dir, "SELECT #1 FROM core_dependencies")
    ]
    full_run_df = jobs.silver_load_run(spark, data_dir, f"{tmp_path}/whole")
    assert rows(full_run_df, "silver_table_name", "outcome", "row_count") == [
        (name, *core_outcomes[name]) for name in target_names
    ]

    status_by_outcome = {"loaded": "Completed", "blocked": "Failed", "error": "Failed"}
    statuses = {
        name: status_by_outcome.get(outcome)
        for name, (outcome, _) in core_outcomes.items()
    }
    first_attempt = [
        (name, 1, statuses[name]) for name in sorted(statuses)[: len(statuses) // 2]
    ]
    second_attempt = [
        (name, 2, statuses[name])
        for name in statuses
        if (name, 1, "Completed") not in first_attempt
    ]
    restarted_df = jobs.silver_load_restart(spark, data_dir, f"{tmp_path}/restarted")
    assert rows(restarted_df) == sorted(
        row for row in first_attempt + second_attempt if row[2]
    )

    silver_databases = [
        Database(spark, f"{tmp_path}/{run}/silver") for run in ("whole", "restarted")
    ]
    for name in (name for name in statuses if statuses[name] == "Completed"):
        assert rows(silver_databases[0].read(name)) == rows(
            silver_databases[1].read(name)
        )


def test_single_core_target_matches_duckdb(spark, data_dir, core_outcomes):
    [record] = rows(jobs.silver_load_one_target(spark, data_dir))
    name, status, start, end, message, last_updated, row_count = record
    assert (name, status, message) == ("silver_stray_readings", "Completed", None)
    assert core_outcomes[name] == ("loaded", row_count)
    assert start <= end <= last_updated
