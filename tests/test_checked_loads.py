"""Tests for pre-publish data quality checks and dry runs of transformation edits."""

from datetime import date

import pytest

from sluice.loading import edit_trial, jobs
from sluice.loading.audit import AuditLog
from sluice.loading.outcomes import LoadFailed
from sluice.loading.publishing import publish_days
from sluice.sources.database import Database
from tests.support import at, create_df, rows, write_inputs

NOON = "2025-04-01 12:00:00"


def test_publishes_day_at_failure_threshold_and_quarantines_day_above_it(
    spark, tmp_path
):
    day1_rows = [(n, 7, NOON, " 1.5 ", at()) for n in range(19)] + [
        (19, 8, "soon", "x", at())
    ]
    day2_rows = [(n, 7, NOON, "2", at(days=1)) for n in range(18)] + [
        (18, 7, NOON, "1,5", at(days=1))
    ]
    data_dir = write_inputs(
        tmp_path / "in",
        bronze_readings=day1_rows * 2 + day2_rows,
        bronze_meters=[(1, 7, "insert")],
    )
    for _ in range(2):
        assert rows(jobs.checked_silver_publish(spark, data_dir, str(tmp_path))) == [
            (date(2025, 4, 1), "Completed", 20, 0, 1, 0, 0, 19, 1),
            (date(2025, 4, 2), "Failed", 19, 0, 0, 0, 1, 0, 19),
        ]
    quarantine_df = Database(spark, f"{tmp_path}/silver").read(
        "silver_checked_readings_quarantine"
    )
    assert rows(quarantine_df.groupBy("kwh", "reason").count()) == [
        ("1,5", "bad_value", 1),
        ("2", "day_held_back", 18),
        ("x", "unknown_meter", 1),
    ]
    assert AuditLog(Database(spark, f"{tmp_path}/control")).read().count() == 4


def test_publish_writes_audit_log_before_raising(spark, site):
    records = [(1, date(2025, 4, 1), "odd"), (2, date(2025, 4, 2), None)]
    checked_df = create_df(spark, "n int, load_day date, failed_check string", records)
    with pytest.raises(LoadFailed, match="2025-04-01: 1 of 1 rows failed"):
        publish_days(checked_df, ["odd"], site.silver, "Numbers", site.audit, 5)
    assert site.audited() == [("Numbers", "Completed"), ("Numbers", "Failed")]
    assert rows(site.silver.read("Numbers")) == [(2, date(2025, 4, 2))]


def test_diff_reports_added_removed_and_changed_rows_and_columns(spark):
    old_rows = [(None, 0), (1, 1), (2, None), (3, None), (4, 4)]
    new_rows = [(None, 0), (1, 1.5), (2, None), (3, 3), (5, 5)]
    old_df = create_df(spark, "k int, n int, gone string", old_rows)
    new_df = create_df(spark, "k int, N double, fresh date", new_rows)
    assert edit_trial.describe_schema_changes(old_df, new_df) == [
        "adds fresh date",
        "drops gone string",
        "turns n from int into double",
    ]
    assert rows(edit_trial.diff_rows(old_df, new_df, ["k"])) == [
        (None, "same", 0, 0),
        (1, "changed", 1, 1.5),
        (2, "same", None, None),
        (3, "changed", None, 3),
        (4, "removed", 4, None),
        (5, "added", None, 5),
    ]
    with pytest.raises(Exception, match="new result has several rows for one k"):
        edit_trial.diff_rows(old_df, new_df.union(new_df), ["k"]).collect()


def test_dry_run_requires_two_versions_and_never_writes(spark, tmp_path):
    def make_config_row(target, statement, day):
        return (
            target,
            None,
            "SQL",
            statement,
            None,
            None,
            None,
            None,
            None,
            at(days=day),
        )

    config = [
        make_config_row("t", "SELECT 1 AS k", 0),
        make_config_row("t", "CREATE TABLE t AS SELECT 2 AS k", 1),
    ]
    config += [make_config_row("unedited", "SELECT 1 AS k", day) for day in range(2)]
    data_dir = write_inputs(tmp_path / "in", core_config=config)
    for target, error in [
        ("t", ValueError),
        ("unedited", LookupError),
        ("absent", LookupError),
    ]:
        with pytest.raises(error):
            jobs.transformation_edit_diff(
                spark, data_dir, target, ("k",), str(tmp_path)
            )
    assert not Database(spark, f"{tmp_path}/silver").exists("t")
