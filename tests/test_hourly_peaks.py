"""Tests for hourly peak load concurrency, covering edge cases and simultaneous scheduled starts."""

from random import Random

import pytest

from sluice.monitoring import jobs, sql, timeline
from tests.support import assert_matches_sql, at, create_df, rows, write_inputs

pytestmark = pytest.mark.usefixtures("many_partitions")

LOGS_SCHEMA = (
    "layer string, table_name string, start_time timestamp, end_time timestamp"
)


@pytest.fixture(params=[False, True], ids=["one by one", "added up"])
def either_way(request, monkeypatch):
    monkeypatch.setattr(timeline, "_times_coincide", lambda _: request.param)


@pytest.mark.parametrize("repeats", [1, 30])
def test_counts_each_load_once_and_only_while_running(spark, either_way, repeats):
    log_rows = [
        ("bronze", "a", at(minutes=10), at(minutes=20)),
        ("bronze", None, at(minutes=10), at(minutes=20)),
        ("bronze", "takes over", at(minutes=20), at(hours=5)),
        ("bronze", "brief", at(hours=2), at(hours=2, microseconds=1)),
        ("bronze", "no end", at(minutes=10), None),
        ("bronze", "no start", None, at(minutes=20)),
        ("bronze", "no length", at(minutes=10), at(minutes=10)),
        ("bronze", "backwards", at(hours=3), at(minutes=10)),
        ("silver", "a", at(minutes=10), at(minutes=20)),
    ]
    assert rows(
        timeline.hourly_peaks(create_df(spark, LOGS_SCHEMA, log_rows * repeats))
    ) == [
        ("bronze", at(hours=0), 3, 2, at(minutes=10)),
        ("bronze", at(hours=2), 1, 2, at(hours=2)),
        ("silver", at(hours=0), 1, 1, at(minutes=10)),
    ]


def test_peaks_match_sql_with_simultaneous_starts_and_ends(spark, either_way, tmp_path):
    rng = Random(1)
    intervals = [(60, 60 + rng.randint(1, 90)) for _ in range(200)]
    intervals += [(rng.randrange(60), 60) for _ in range(300)]
    intervals += [(start, start + rng.randint(1, 30)) for start in range(61, 200)]
    status_rows = [
        (f"bz_{n}", "Completed", at(minutes=start), at(minutes=end))
        for n, (start, end) in enumerate(intervals)
    ]
    input_dir = write_inputs(
        tmp_path, bronze_load_status=status_rows, silver_load_status=status_rows[::50]
    )
    peaks_df = jobs.load_concurrency_peaks(spark, input_dir)
    assert assert_matches_sql(peaks_df, input_dir, sql.LOAD_CONCURRENCY_PEAKS) > 0
