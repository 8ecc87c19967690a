"""Tests that all run outcomes are persisted in few files and survive interruption at any point."""

import pytest
from pyspark.sql import functions as F

from sluice.loading.audit import AuditLog
from sluice.loading.journal import OUTCOMES_TABLE, RunJournal
from sluice.loading.outcomes import LoadFailed, run_and_report
from sluice.loading.restart import RestartableRun
from sluice.loading.transformations import Transformer
from tests.installation import OPEN, UNREPORTED, copied
from tests.support import rows

ATTEMPT_COLUMNS = ("table_name", "attempt", "load_status")


def test_persists_outcomes_for_all_targets_without_audit_rows(site):
    names = [f"t{n:03d}" for n in range(600)]
    with pytest.raises(LoadFailed, match=f"(?s)550 more.*{OUTCOMES_TABLE}") as exc_info:
        site.workflow(*((name, UNREPORTED) for name in names)).run()
    site.reopen()
    outcomes_df = site.audit.database.read(OUTCOMES_TABLE)
    run_outcomes_df = outcomes_df.filter(
        F.lit(str(exc_info.value)).contains(F.col("run_id"))
    )
    assert rows(run_outcomes_df, "silver_table_name", "outcome") == [
        (name, "no_status") for name in names
    ]


def test_audit_log_stores_full_error_messages_without_query_plans(site):
    def failing_loader(_):
        raise ValueError("Two files are missing:\nnorth.csv and south.csv")

    site.loaders["refuse"] = failing_loader
    workflow = site.workflow(
        ("a", OPEN, "Notebook", "/refuse"),
        ("b", OPEN, "SQL", "SELECT absent FROM meters"),
        ("c", OPEN, "Notebook", "copy_meters"),
    )
    run_and_report(workflow.run)
    messages = dict(rows(site.audit.read(), "table_name", "error_message"))
    assert (
        messages["a"] == "ValueError: Two files are missing:\nnorth.csv and south.csv"
    )
    assert "`absent`" in messages["b"] and "Project" not in messages["b"]
    assert "is no path" in messages["c"]


def test_many_fast_targets_write_few_files_and_clean_up_staging(site, tmp_path):
    site.loaders["idle"] = lambda _: None
    targets = [(f"t{n}", OPEN, "Notebook", "/idle") for n in range(200)]
    RestartableRun(site.workflow(*targets, concurrency=4), "tonight").attempt()
    assert len(site.audited()) == 200
    assert len(list(tmp_path.glob("control/silver_load_status/*.parquet"))) <= 3
    assert [
        *tmp_path.glob("control/*/_temporary/*"),
        *tmp_path.glob("control/.progress/*"),
    ] == []


@pytest.mark.parametrize(
    ("owner", "method", "completes"),
    [
        (Transformer, "run_sql", True),
        (RunJournal, "record", False),
        (AuditLog, "append", False),
    ],
)
def test_restart_does_not_rerun_committed_statement(
    monkeypatch, site, owner, method, completes
):
    original_method = getattr(owner, method)

    def simulate_interrupt(*args):
        if completes:
            original_method(*args)
        raise KeyboardInterrupt

    statements = [
        "CREATE TABLE c AS SELECT * FROM meters",
        "INSERT INTO c SELECT * FROM meters",
    ]
    for run_number, statement in enumerate(statements, start=1):
        target = ("c", OPEN, "SQL", statement)
        with monkeypatch.context() as patches, pytest.raises(KeyboardInterrupt):
            patches.setattr(owner, method, simulate_interrupt)
            RestartableRun(site.workflow(target), f"night {run_number}").attempt()
        site.reopen()
        restarted_run = RestartableRun(site.workflow(target), f"night {run_number}")
        restarted_run.attempt()
        assert site.silver.read("c").count() == 3 * run_number
        assert site.audited() == [("c", "Completed")] * run_number
        assert restarted_run.audit().count() == 1


def test_audit_rows_are_isolated_between_runs(spark, site):
    workflow = site.workflow(copied("a"), copied("b"))
    monday_run = RestartableRun(workflow, "mon")
    tuesday_run = RestartableRun(workflow, "tue")
    monday_run.attempt(workflow.control.dependencies.filter("silver_table_name = 'a'"))
    tuesday_run.attempt()
    assert rows(monday_run.audit(), *ATTEMPT_COLUMNS) == [("a", 1, "Completed")]
    monday_run.attempt()
    assert rows(monday_run.audit(), *ATTEMPT_COLUMNS) == [
        ("a", 1, "Completed"),
        ("b", 2, "Completed"),
    ]
    assert rows(tuesday_run.audit(), *ATTEMPT_COLUMNS) == [
        ("a", 1, "Completed"),
        ("b", 1, "Completed"),
    ]
