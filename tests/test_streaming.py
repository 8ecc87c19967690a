"""Tests that streaming results are independent of arrival order, batch boundaries and restarts."""

from random import Random

import pyarrow.parquet as pq
import pytest

from sluice.registry import get_area_jobs
from sluice.sources.change_table import ChangeTable
from sluice.sources.inputs import Inputs
from sluice.sources.keyed_table import KeyedTable
from sluice.sources.parquet import ParquetTable
from sluice.streaming.alerts import FailureBursts
from sluice.streaming.status import LatestStatusTable
from tests.support import at, rows, write_input_file

STREAMING_JOBS = get_area_jobs("streaming")
STREAMED_TABLES = ("bronze_load_status", "status_feed", "bronze_readings")


def write_batch_file(data_dir, batch_id, table, records):
    write_input_file(
        data_dir / f"{table}.parquet" / f"{batch_id}.parquet", table, records
    )


def inject_failure_after_next_write(monkeypatch):
    """Fail a micro-batch after it writes to a table but before it commits to the checkpoint."""

    def wrap_with_failure(write):
        def write_and_fail(*args):
            write(*args)
            raise OSError("stopped by the test")

        return write_and_fail

    write_methods = [
        (KeyedTable, "upsert"),
        (KeyedTable, "merge"),
        (ParquetTable, "append"),
    ]
    for table_class, method in [*write_methods, (ChangeTable, "add")]:
        monkeypatch.setattr(
            table_class, method, wrap_with_failure(getattr(table_class, method))
        )


@pytest.mark.parametrize(
    "name", ["stream_readiness", "stream_latest_status", "stream_load_readings"]
)
def test_small_batch_writes_only_changed_keys(spark, tmp_path, name):
    write_batch_file(
        tmp_path,
        0,
        "silver_dependencies",
        [(f"t{n}", f'["b{n}"]') for n in range(5_000)],
    )

    def run_batch_and_list_files(batch_id, keys):
        write_batch_file(
            tmp_path,
            batch_id,
            "bronze_load_status",
            [(f"b{n}", "Completed") for n in keys],
        )
        write_batch_file(
            tmp_path,
            batch_id,
            "bronze_readings",
            [(n, 1, None, "1", at()) for n in keys],
        )
        assert (
            STREAMING_JOBS[name](spark, str(tmp_path), f"{tmp_path}/work").count()
            == 5_000
        )
        return set(tmp_path.glob("work/**/*.parquet"))

    before = run_batch_and_list_files(0, range(5_000))
    after = run_batch_and_list_files(1, range(0, 5_000, 100))
    assert before < after
    assert sum(pq.read_metadata(path).num_rows for path in after - before) == 50


def test_late_arriving_failure_merges_two_bursts(spark, tmp_path):
    def process_failures(batch_id, *minutes):
        records = [("b", "Failed", None, at(minutes=minute)) for minute in minutes]
        write_batch_file(tmp_path, batch_id, "bronze_load_status", records)
        status_stream = Inputs(spark, str(tmp_path)).stream("bronze_load_status")
        return rows(FailureBursts(spark, f"{tmp_path}/work").catch_up(status_stream))

    assert process_failures(0, -40, -30, 30, 60, 90.001, 90.001) == [
        ("b", at(minutes=-40), at(minutes=-30), 2),
        ("b", at(minutes=30), at(minutes=60), 2),
    ]
    assert process_failures(1, 0) == [("b", at(minutes=-40), at(minutes=60), 5)]


def test_running_stream_updates_latest_status_table(spark, tmp_path):
    write_batch_file(tmp_path, 0, "bronze_load_status", [("b", "Running", at(days=1))])
    status_table = LatestStatusTable(spark, f"{tmp_path}/work")
    query = status_table.start(
        Inputs(spark, str(tmp_path)).stream("bronze_load_status"), "1 second"
    )
    try:
        query.processAllAvailable()
        assert rows(status_table.read()) == [
            ("b", "Running", at(days=1), None, None, 1)
        ]
        write_batch_file(
            tmp_path, 1, "bronze_load_status", [("b", "Completed", at(), at(hours=1))]
        )
        query.processAllAvailable()
        assert rows(status_table.read()) == [
            ("b", "Running", at(days=1), None, at(hours=1), 2)
        ]
    finally:
        query.stop()
