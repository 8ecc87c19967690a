"""Tests for the models: holdout accuracy, data leakage, determinism and edge cases."""

import math
from collections import defaultdict
from itertools import pairwise
from random import Random
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from sluice.control.sql import TIMED_LOADS_CTE
from sluice.control.status_log import union_status_logs
from sluice.models import jobs
from sluice.models.error_causes import group_by_cause
from sluice.models.failure_risk import predict_failure_probabilities
from sluice.models.run_time import predict_run_times
from sluice.models.source_classes import classify_sources
from sluice.schemas import STATUS_LOG
from sluice.sources.inputs import Inputs
from tests.odd_tables import generate_edge_case_tables
from tests.support import at, create_df, rows, fetch_sql_rows, write_inputs

TRAIN_CUTOFF = jobs.TRAIN_BEFORE
LOAD_RESULTS_SQL = """
    SELECT table_name, start_time, bool_or(load_status = 'Failed') FROM bronze_load_status
    WHERE load_status IN ('Completed', 'Failed') AND start_time IS NOT NULL GROUP BY ALL"""
RUN_TIMES_SQL = f"""
    WITH {TIMED_LOADS_CTE} SELECT table_name, start_time, end_time, micros / 1e6
    FROM timed WHERE layer = 'bronze'"""


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(5))


@pytest.fixture
def status(spark, data_dir):
    return Inputs(spark, data_dir).bronze_status


def test_failure_model_outperforms_base_rate(spark, data_dir):
    loads = fetch_sql_rows(data_dir, LOAD_RESULTS_SQL)
    predictions = rows(jobs.load_failure_model(spark, data_dir))
    assert [row[:3] for row in predictions] == [
        load for load in loads if load[1] >= TRAIN_CUTOFF
    ]
    base_rate = fmean(failed for _, start, failed in loads if start < TRAIN_CUTOFF)
    brier_score = fmean(
        (probability - failed) ** 2 for *_, failed, probability in predictions
    )
    assert brier_score < 0.9 * fmean(
        (base_rate - failed) ** 2 for *_, failed, _ in predictions
    )


def test_failure_model_does_not_leak_current_or_future_labels(status):
    later_loads_df = status.filter("load_status = 'Completed'").filter(
        F.col("start_time") > at(days=20)
    )
    [(start,)] = rows(later_loads_df.select(F.min("start_time")))
    should_flip = (F.col("start_time") >= start) & (F.col("load_status") == "Completed")
    flipped_status = F.when(should_flip, "Failed").otherwise(status.load_status)
    flipped_df = status.withColumn("load_status", flipped_status)
    scores = [
        rows(
            predict_failure_probabilities(df, TRAIN_CUTOFF)
            .filter(F.col("start_time") <= start)
            .drop("failed")
        )
        for df in (status, flipped_df.repartition(5))
    ]
    assert scores[0] == scores[1]


def test_duration_model_halves_median_baseline_error(spark, data_dir):
    loads = fetch_sql_rows(data_dir, RUN_TIMES_SQL)
    predictions = rows(jobs.load_duration_model(spark, data_dir))
    assert [row[:4] for row in predictions] == [
        load for load in loads if load[1] >= TRAIN_CUTOFF
    ]
    baseline = median(load[3] for load in loads if load[1] < TRAIN_CUTOFF)
    error = fmean(
        abs(math.log1p(predicted) - math.log1p(actual))
        for *_, actual, predicted in predictions
    )
    assert error < 0.5 * fmean(
        abs(math.log1p(baseline) - math.log1p(row[3])) for row in predictions
    )


def test_duration_model_fits_only_on_training_data(status):
    is_holdout = (F.col("start_time") >= TRAIN_CUTOFF) & (
        F.col("end_time") >= F.col("start_time")
    )
    delay_hours = F.when(is_holdout, 5).otherwise(0)
    delayed_df = status.withColumn(
        "end_time", F.timestamp_add("HOUR", delay_hours, "end_time")
    )
    predictions = [
        rows(
            predict_run_times(df, TRAIN_CUTOFF),
            "table_name",
            "start_time",
            "predicted_seconds",
        )
        for df in (status, delayed_df.repartition(5))
    ]
    assert predictions[0] == predictions[1]


def test_duration_model_recovers_two_year_growth_trend(spark):
    loads = [
        (
            f"t{n}",
            "Completed",
            at(days=day),
            at(days=day, seconds=n * 1000 * 2 ** (day / 365)),
        )
        for n in range(1, 4)
        for day in range(-730, 200)
    ]
    predictions = rows(
        predict_run_times(create_df(spark, STATUS_LOG, loads), TRAIN_CUTOFF)
    )
    assert [row[4] for row in predictions] == pytest.approx(
        [row[3] for row in predictions], rel=0.01
    )


@pytest.mark.parametrize("training_days", [0, 1, 3])
def test_models_handle_insufficient_training_data(spark, training_days):
    load_days = [("old", day) for day in range(training_days)] + [
        ("old", 20),
        ("new", 40_000),
    ]
    status_df = create_df(
        spark,
        STATUS_LOG,
        [(t, "Completed", at(days=d), at(days=d)) for t, d in load_days],
    )
    assert [
        0 <= row[-1] <= 1
        for row in rows(predict_failure_probabilities(status_df, TRAIN_CUTOFF))
    ] == [True, True]
    assert [row[-1] for row in rows(predict_run_times(status_df, TRAIN_CUTOFF))] == [
        0,
        0,
    ]
    assert rows(classify_sources(status_df), "table_name") == [("new",), ("old",)]


def test_models_handle_edge_case_rows(spark, odd_dir):
    failure_rows = rows(jobs.load_failure_model(spark, odd_dir))
    assert [row[:3] for row in failure_rows] == [
        r for r in fetch_sql_rows(odd_dir, LOAD_RESULTS_SQL) if r[1] >= TRAIN_CUTOFF
    ]
    assert all(0 <= row[-1] <= 1 for row in failure_rows)

    duration_rows = rows(jobs.load_duration_model(spark, odd_dir))
    assert [row[:4] for row in duration_rows] == [
        r for r in fetch_sql_rows(odd_dir, RUN_TIMES_SQL) if r[1] >= TRAIN_CUTOFF
    ]
    assert all(0 <= row[-1] < math.inf for row in duration_rows)

    table_names = fetch_sql_rows(
        odd_dir, "SELECT DISTINCT table_name FROM bronze_load_status"
    )
    assert (
        rows(jobs.source_behaviour_clusters(spark, odd_dir), "table_name")
        == table_names
    )
    assert rows(jobs.error_cause_clusters(spark, odd_dir), "cause") == [
        ("(none)",),
        ("second line",),
        ("silver table dependencies are not completed",),
        ("timeout after # ms",),
        ("zeile # ist ungültig",),
    ]


def test_classify_sources_recovers_synthetic_clusters(spark):
    rng = Random(2)
    profiles = {
        "steady": (30, 12, 60, 0),
        "heavy": (20, 168, 3000, 0),
        "flaky": (10, 12, 60, 0.5),
    }
    status_rows = [
        (
            f"{profile}_{table_index}",
            "Failed" if rng.random() < failure_rate else "Completed",
            at(hours=load_index * interval_hours),
            at(
                hours=load_index * interval_hours,
                seconds=duration_seconds * rng.uniform(0.8, 1.25),
            ),
        )
        for profile, (
            num_tables,
            interval_hours,
            duration_seconds,
            failure_rate,
        ) in profiles.items()
        for table_index in range(num_tables)
        for load_index in range(30)
    ]
    classified_sources = classify_sources(
        create_df(spark, STATUS_LOG, status_rows), classes=3
    ).collect()
    assert len(classified_sources) == 60
    for source in classified_sources:
        profile = source.table_name.split("_")[0]
        num_tables, interval_hours, duration_seconds, _ = profiles[profile]
        assert (source.cluster_no, source.cluster_size) == (
            list(profiles).index(profile) + 1,
            num_tables,
        )
        assert source.alert_silent_hours == pytest.approx(2.5 * interval_hours)
        assert (
            1.25 * duration_seconds < source.alert_slow_seconds < 2 * duration_seconds
        )


def test_inactivity_threshold_exceeds_median_load_interval(status):
    start_hours = defaultdict(set)
    for name, start in rows(status.select("table_name", "start_time").dropna()):
        start_hours[name].add(start.timestamp() / 3600)
    for name, threshold in rows(
        classify_sources(status), "table_name", "alert_silent_hours"
    ):
        gaps = [
            later - earlier for earlier, later in pairwise(sorted(start_hours[name]))
        ]
        assert len(gaps) < 5 or median(gaps) < threshold < 7 * median(gaps)


def test_paused_daily_source_stays_in_daily_cluster(spark):
    load_days = {
        "daily": range(60),
        "paused": [*range(6), *range(70, 75)],
        "weekly": range(0, 70, 7),
    }
    loads = [
        (name, "Completed", at(days=d), at(days=d))
        for name in load_days
        for d in load_days[name]
    ]
    clusters_df = classify_sources(create_df(spark, STATUS_LOG, loads))
    assert rows(clusters_df, "table_name", "cluster_no", "alert_silent_hours") == [
        ("daily", 1, 60),
        ("paused", 1, 60),
        ("weekly", 2, 420),
    ]


def test_classify_sources_is_deterministic(status):
    assert rows(classify_sources(status)) == rows(
        classify_sources(status.repartition(5))
    )


def test_groups_error_message_variants_by_cause_across_both_logs(spark):
    # The error messages are synthetic test data.
    messages_by_cause = {
        "no answer from host db# within # ms": [
            *(f"No answer from host db{n} within {n}00 ms" for n in range(3)),
            "Host db7 sent no answer, gave up after 5 ms",
            "NO ANSWER FROM HOST CACHE WITHIN 1 MS\n\tat read_orders line 4\n\tat missing file 9",
        ],
        "input file orders.csv is missing": [
            *["Input file orders.csv is missing"] * 2,
            "Input file stock.csv is missing",
            "Load failed:\nmissing input file for stock",
        ],
        "ディスクの空きがありません": [
            *["ディスクの空きがありません"] * 2,
            "ディスクの空きが足りません",
        ],
        "(none)": [None, " "],
        "#": ["404"],
    }
    messages = [message for group in messages_by_cause.values() for message in group]
    status_rows = [
        ("t", "Failed", at(seconds=n), None, text) for n, text in enumerate(messages)
    ]
    logs_df = union_status_logs(
        *(create_df(spark, STATUS_LOG, status_rows[n::2] * 2) for n in range(2))
    )
    causes_df = group_by_cause(logs_df).select("cause", "cause_failures").distinct()
    assert dict(rows(causes_df)) == {
        cause: len(group) for cause, group in messages_by_cause.items()
    }
