"""Tests comparing reports with hand-computed results."""

from datetime import date
from decimal import Decimal

from sluice.loading.jobs import sql_transformation
from sluice.monitoring.service_levels import availability, compute_freshness
from sluice.quality.config_faults import find_config_faults
from sluice.schemas import CONFIG, DEPENDENCIES, STATUS_LOG
from tests.support import at, create_df, rows, write_inputs


def test_usage_is_attributed_to_meter_site_as_of_reading_time(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        core_config=[("Usage", None, "Notebook", "/loaders/load_site_usage")],
        bronze_meters=[
            (1, 7, "insert", " North", "Day", at(hours=1)),
            (2, 7, "update", "south", "day", at(hours=12)),
        ],
        bronze_readings=[
            (1, 7, "2025-04-01 00:30:00", "1", at(days=1)),
            (2, 7, "2025-04-01 02:00:00", "900", at(days=1)),
            (2, 7, "2025-04-01 02:00:00", "2.5", at(days=2)),
            (3, 7, "2025-04-01 11:59:59", "4", at(days=1)),
            (4, 7, "2025-04-01 12:00:00", "8", at(days=1)),
        ],
    )
    assert rows(sql_transformation(spark, data_dir, "Usage")) == [
        (date(2025, 4, 1), None, None, 1, Decimal(1)),
        (date(2025, 4, 1), "north", "day", 2, Decimal("6.5")),
        (date(2025, 4, 1), "south", "day", 1, Decimal(8)),
    ]


def test_only_faults_in_latest_config_version_are_reported(spark):
    def make_row(
        target, day, logic_type="SQL", logic="SELECT 1", frequency=" Daily", owner="ops"
    ):
        return (
            target,
            None,
            logic_type,
            logic,
            frequency,
            None,
            None,
            owner,
            None,
            at(days=day),
        )

    config = [
        *(
            make_row("mended", 0, "Python", owner=None),
            make_row("mended", 1),
            make_row("mended", 1),
        ),
        *(make_row("spoilt", 0), make_row("spoilt", 1, "sql ", " ", "often", "")),
        *(make_row("tied", 0), make_row("tied", 0, logic="SELECT 2")),
        make_row("script", 0, "Python"),
    ]
    assert rows(find_config_faults(create_df(spark, CONFIG, config))) == [
        ("script", "unsupported_type", "Python"),
        ("spoilt", "blank_logic", " "),
        ("spoilt", "misspelt_type", "sql "),
        ("spoilt", "no_owner", ""),
        ("spoilt", "unknown_frequency", "often"),
        ("tied", "tied_edits", None),
    ]


def test_outage_lasts_from_first_failure_to_next_success(spark):
    status_by_hour = {
        0: "Completed",
        2: "Failed",
        3: "Failed",
        5: "Completed",
        9: "Failed",
    }
    status_by_hour[11] = "Completed"
    status_df = create_df(
        spark,
        STATUS_LOG,
        [("b", status, None, at(hours=h)) for h, status in status_by_hour.items()],
    )
    assert rows(availability(status_df, at(hours=10))) == [
        ("b", at(), 2, 4 * 3600, 0.6, True)
    ]


def test_loads_ending_after_last_successful_run_started_are_pending(spark):
    dependencies = [
        ("behind", '["a", "b"]'),
        ("current", '["b"]'),
        ("never_run", '["b"]'),
    ]
    bronze_loads = [
        ("a", "Completed", 1),
        ("a", "Completed", 6),
        ("a", "Completed", 8),
        ("a", "Failed", 5),
    ]
    bronze_loads += [("b", "Completed", 4)]
    bronze_reports = [
        (name, status, None, at(hours=end_hour))
        for name, status, end_hour in bronze_loads
    ]
    silver_runs = [(name, "Completed", at(hours=4)) for name in ("behind", "current")]
    freshness_df = compute_freshness(
        create_df(spark, DEPENDENCIES, dependencies),
        create_df(spark, STATUS_LOG, bronze_reports),
        create_df(spark, STATUS_LOG, [*silver_runs, ("behind", "Failed", at(hours=9))]),
        at(hours=10),
    )
    assert rows(freshness_df) == [
        ("behind", at(hours=4), 1, 2, 4 * 3600),
        ("current", at(hours=4), 0, 0, 0),
        ("never_run", None, 1, 1, 6 * 3600),
    ]
