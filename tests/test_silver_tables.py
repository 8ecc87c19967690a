"""Tests for silver table naming, preservation of table definitions and chained loads."""

import pytest

from sluice.functions.status import DEPENDENCIES_INCOMPLETE_MESSAGE
from sluice.loading.outcomes import LoadFailed, run_and_report
from tests.installation import CLOSED, OPEN, UNREPORTED, copied
from tests.support import rows

COUNT_COLUMNS = ("silver_table_name", "outcome", "row_count")


def make_derived_table_config(name, upstream_tables, sources="[]"):
    first_upstream = upstream_tables.split(",")[0]
    return (
        name,
        sources,
        "SQL",
        f"SELECT * FROM {first_upstream}",
        None,
        None,
        upstream_tables,
    )


def test_camel_case_targets_are_loaded_and_read_by_original_name(site):
    site.reports = [
        (f"BronzeTable{n}", "Failed" if n == 3 else "Completed") for n in range(1, 5)
    ]
    workflow = site.workflow(
        copied("SilverTable1", '["BronzeTable1", "BronzeTable2"]'),
        copied("SilverTable2", '["BronzeTable1", "BronzeTable2", "BronzeTable3"]'),
        ("SilverTable3", '["BronzeTable3", "BronzeTable4"]'),
    )
    with pytest.raises(LoadFailed, match="2 blocked"):
        workflow.run()
    assert rows(site.audit.read(), "table_name", "load_status", "error_message") == [
        ("SilverTable1", "Completed", None),
        ("SilverTable2", "Failed", DEPENDENCIES_INCOMPLETE_MESSAGE),
        ("SilverTable3", "Failed", DEPENDENCIES_INCOMPLETE_MESSAGE),
    ]

    site.reopen()
    for statement, row_count in [
        ("CREATE TABLE MeterIds AS SELECT meter_id FROM SilverTable1", 3),
        ("INSERT OVERWRITE MeterIds SELECT DISTINCT meter_id FROM SilverTable1", 2),
        ("INSERT INTO MeterIds SELECT meter_id FROM meters", 5),
    ]:
        outcomes = site.workflow(
            ("MeterIds", '["BronzeTable4"]', "SQL", statement)
        ).run()
        assert rows(outcomes, *COUNT_COLUMNS) == [("MeterIds", "loaded", row_count)]


def test_table_names_are_case_sensitive(site):
    names = ["Orders", "orders", "ORDERS"]
    targets = [(name, OPEN, "SQL", f"SELECT '{name}' AS own") for name in names]
    for ordered_targets in (targets, targets[::-1]):
        site.workflow(*ordered_targets, concurrency=3).run()
        site.reopen()
        assert [rows(site.silver.read(name)) for name in names] == [
            [(name,)] for name in names
        ]


def test_existing_table_keeps_definition_and_data_after_incompatible_load(spark, site):
    spark.sql(
        f"CREATE TABLE {site.silver.qualified('Parts')} USING orc PARTITIONED BY (meter_id) "
        "AS SELECT 1Y AS change_id, 9 AS meter_id"
    )
    definition = site.silver.definition("Parts")
    dtypes = site.silver.read("Parts").dtypes
    assert (definition.storage_format, definition.partition_columns) == (
        "orc",
        ["meter_id"],
    )

    site.workflow(
        ("Parts", OPEN, "SQL", "SELECT meter_id, change_id FROM meters")
    ).run()
    expected_errors = {
        "change_id": "has the columns",
        "999 AS change_id, meter_id": "OVERFLOW",
    }
    for columns, error in expected_errors.items():
        with pytest.raises(LoadFailed, match=error):
            site.workflow(("Parts", OPEN, "SQL", f"SELECT {columns} FROM Parts")).run()
    site.reopen()
    assert site.silver.definition("Parts") == definition
    assert site.silver.read("Parts").dtypes == dtypes
    assert rows(site.silver.read("Parts")) == [(0, 0), (1, 1), (2, 0)]


def test_chained_run_follows_dependency_order_and_blocks_on_unloaded_upstream(site):
    workflow = site.workflow(
        make_derived_table_config("Top", "Middle, Base"),
        make_derived_table_config("Middle", "Base"),
        copied("Base"),
        copied("Held", CLOSED),
        make_derived_table_config("BehindHeld", "Base, Held", OPEN),
        make_derived_table_config("FurtherBehind", "BehindHeld"),
        make_derived_table_config("Unheard", "Held", UNREPORTED),
        make_derived_table_config("Unreadable", "Base", "fine, broken"),
        make_derived_table_config("Hen", "Egg"),
        make_derived_table_config("Egg", "Hen"),
        chained=True,
    )
    assert rows(run_and_report(workflow.run), *COUNT_COLUMNS) == [
        ("Base", "loaded", 3),
        ("BehindHeld", "blocked", None),
        ("Egg", "blocked", None),
        ("FurtherBehind", "blocked", None),
        ("Held", "blocked", None),
        ("Hen", "blocked", None),
        ("Middle", "loaded", 3),
        ("Top", "loaded", 3),
        ("Unheard", "no_status", None),
        ("Unreadable", "no_status", None),
    ]
    assert len(site.audited()) == 8 and not site.silver.exists("BehindHeld")


def test_run_one_can_skip_dependency_check(site):
    site.workflow(copied("held", CLOSED)).run_one("held", gated=False)
    assert site.audited() == [("held", "Completed")]
