"""Tests that the approximate jobs stay within their error bounds of the exact results."""

import json
import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest

from sluice.control.sql import ELEMENTS_CTE, TIMED_LOADS_CTE, utc_date
from sluice.lineage import jobs as lineage
from sluice.lineage.sql import UPSTREAM_LINEAGE
from sluice.monitoring import jobs as monitoring
from tests.odd_tables import generate_edge_case_tables
from tests.support import at, rows, fetch_sql_rows, write_inputs


def generate_high_cardinality_tables():
    """Generate enough distinct names and durations to force every sketch to approximate."""
    rng = Random(7)
    end_times = (
        at(days=n % 3, seconds=rng.lognormvariate(4, 1)) for n in range(90_000)
    )
    source_lists = (
        [f"bz_{int(rng.paretovariate(0.6))}", f"bz_once_{n}"] for n in range(40_000)
    )
    return generate_edge_case_tables(4) | {
        "bronze_load_status": [
            (f"bz_{n}", "Completed", at(), end) for n, end in enumerate(end_times)
        ],
        "silver_dependencies": [("sv", json.dumps(names)) for names in source_lists],
    }


@pytest.fixture(scope="module", params=["sample", "odd", "wide"])
def tables(request, tmp_path_factory, data_dir):
    if request.param == "sample":
        return data_dir
    table_data = (
        generate_edge_case_tables(3)
        if request.param == "odd"
        else generate_high_cardinality_tables()
    )
    return write_inputs(tmp_path_factory.mktemp(request.param), **table_data)


def test_approx_active_tables(spark, tables):
    names_by_day = defaultdict(list)
    completions_sql = f"""
        SELECT {utc_date("end_time")}, table_name FROM bronze_load_status
        WHERE load_status = 'Completed' AND end_time IS NOT NULL"""
    for day, name in fetch_sql_rows(tables, completions_sql):
        names_by_day[day].append(name)
    result = rows(monitoring.approx_active_tables(spark, tables))
    assert [row[:2] for row in result] == [
        (day, len(names_by_day[day])) for day in sorted(names_by_day)
    ]
    for day, _, daily_estimate, weekly_estimate in result:
        weekly_names = {
            name
            for offset in range(7)
            for name in names_by_day[day - timedelta(offset)]
        }
        assert daily_estimate == pytest.approx(
            len(set(names_by_day[day])), rel=0.05, abs=2
        )
        assert weekly_estimate == pytest.approx(len(weekly_names), rel=0.05, abs=2)


def test_approx_duration_quantiles(spark, tables):
    durations = defaultdict(list)
    loads_sql = f"WITH {TIMED_LOADS_CTE} SELECT layer, {utc_date('start_time')}, micros FROM timed"
    for layer, day, micros in fetch_sql_rows(tables, loads_sql):
        durations[layer, day].append(micros / 1e6)
    result = rows(monitoring.approx_duration_quantiles(spark, tables))
    assert [row[:3] for row in result] == [
        (*key, len(durations[key])) for key in sorted(durations)
    ]
    for layer, day, count, *estimates in result:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count))
            assert (
                durations[layer, day][min_rank - 1]
                <= estimate
                <= durations[layer, day][max_rank - 1]
            )


def test_approx_top_sources(spark, tables):
    sources_sql = f"WITH {ELEMENTS_CTE} SELECT bronze_table FROM elements WHERE bronze_table IS NOT NULL"
    exact_counts = Counter(name for (name,) in fetch_sql_rows(tables, sources_sql))
    total = exact_counts.total()
    result = rows(lineage.approx_top_sources(spark, tables))
    assert {row[0] for row in result} >= {
        name for name in exact_counts if exact_counts[name] >= 0.002 * total
    }
    for name, estimate, total_listings in result:
        assert total_listings == total
        assert exact_counts[name] >= 0.001 * total
        assert estimate == pytest.approx(exact_counts[name], abs=0.001 * total)


def test_approx_blast_radius(spark, tables):
    exact_sql = f"""
        SELECT upstream_table, count(*) FILTER (distance = 1), count(*)
        FROM ({UPSTREAM_LINEAGE}) GROUP BY upstream_table"""
    assert rows(lineage.approx_blast_radius(spark, tables)) == [
        (name, direct_count, pytest.approx(affected_count, rel=0.1, abs=1))
        for name, direct_count, affected_count in fetch_sql_rows(tables, exact_sql)
    ]
