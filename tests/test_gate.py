"""Tests for the readiness gate and worklists, using inputs small enough to verify by hand."""

import json
from random import Random

import pytest

from sluice.plans import gate, worklist
from sluice.plans.dated_gate import load_date_readiness, ready_days
from sluice.plans.replay import replay_completed_loads
from sluice.plans.strict_gate import find_gate_disagreements, strict_readiness
from sluice.schemas import DEPENDENCIES, STATUS_LOG
from tests.support import at, create_df, rows

REPORTS = [
    ("b1", "Completed"),
    ("b2", "Completed"),
    ("b3", "Failed"),
    ("b4", "Completed"),
]

# Dependency list -> expected (total, completed, ready), or None if the gate returns no row.
DEPENDENCY_CASES = {
    '["b1", "b2"]': (2, 2, True),
    '["b1", "b2","b3"]': (3, 2, False),
    '["b2", "b3"]': (2, 1, False),
    '["b1","zz"]': (1, 1, True),
    '["b1","b1"]': (2, 2, True),
    '["b1",null]': (1, 1, True),
    '["\\u00621"]': (1, 1, True),
    '["zz"]': None,
    '["B1", "b1 "]': None,
    "[1,2]": None,
    '[["b1"]]': None,
    "[]": None,
    "b1,b2": None,
    '{"a":1}': None,
    '"b1"': None,
    '["b1","b2"': None,
}


@pytest.fixture
def status(spark):
    return create_df(spark, STATUS_LOG, REPORTS)


@pytest.fixture
def dependencies(spark):
    return create_df(
        spark,
        DEPENDENCIES,
        [(text, text) for text in DEPENDENCY_CASES] + [("no list", None)],
    )


def test_readiness_counts_for_valid_and_malformed_lists(dependencies, status):
    actual = {row[0]: row[1:] for row in rows(gate.readiness(dependencies, status))}
    assert actual == {
        text: expected for text, expected in DEPENDENCY_CASES.items() if expected
    }


def test_readiness_counts_full_history_without_deduplicating(spark):
    status_df = create_df(spark, STATUS_LOG, [*REPORTS, ("b1", "Failed"), ("b2", None)])
    dependency_rows = [
        ("once", '["b1","b2","b3"]'),
        ("twice", '["b1","b2"]'),
        ("twice", '["b1","b2"]'),
    ]
    readiness_df = gate.readiness(
        create_df(spark, DEPENDENCIES, dependency_rows), status_df
    )
    assert rows(readiness_df) == [("once", 5, 2, False), ("twice", 8, 4, False)]


@pytest.mark.parametrize("max_pushed", [0, 1000])
def test_single_target_readiness_matches_full_result(
    monkeypatch, dependencies, status, max_pushed
):
    monkeypatch.setattr(gate, "MAX_PUSHED_SOURCES", max_pushed)
    target = '["b2", "b3"]'
    assert rows(gate.readiness(dependencies, status, targets=[target])) == [
        (target, 2, 1, False)
    ]


def test_quotes_in_parameters_are_treated_as_literals(spark):
    dependencies_df = create_df(
        spark, DEPENDENCIES, [("it's", '["b1"]'), ("other", '["b1"]')]
    )
    status_df = create_df(spark, STATUS_LOG, [("b1", "o'clock")])
    assert rows(gate.readiness(dependencies_df, status_df, "o'clock", ["it's"])) == [
        ("it's", 1, 1, True)
    ]
    assert (
        rows(gate.readiness(dependencies_df, status_df, targets=["x' OR '1'='1"])) == []
    )


def test_strict_gate_ignores_superseded_failures_and_blocks_on_unreported_sources(
    spark,
):
    status_df = create_df(
        spark,
        STATUS_LOG,
        [
            ("fixed", "Failed", at()),
            ("fixed", "Completed", at(hours=1)),
            ("fine", "Completed"),
        ],
    )
    dependencies_df = create_df(
        spark, DEPENDENCIES, [("a", '["fixed"]'), ("b", '["fine", "typo"]')]
    )
    assert rows(strict_readiness(dependencies_df, status_df)) == [
        ("a", 1, 1, 0, [], True),
        ("b", 2, 1, 1, ["typo"], False),
    ]
    assert rows(find_gate_disagreements(dependencies_df, status_df)) == [
        ("a", "false_block", ["fixed"]),
        ("b", "false_ready", ["typo"]),
    ]


def test_400_day_backfill_matches_per_day_evaluation(spark):
    rng, days = Random(3), range(400)
    history = {
        source: {
            day: rng.random() < 0.7 for day in rng.sample(range(-30, 430), num_reports)
        }
        for source, num_reports in {"a": 3, "b": 12, "c": 200, "unreported": 0}.items()
    } | {"always": {-400: True}}
    source_lists = [["a"], ["a", "b"], ["b", "c"], ["always"], ["always", "unreported"]]
    status_rows = [
        (source, "Completed" if completed else "Failed", None, at(days=day))
        for source in history
        for day, completed in history[source].items()
    ]

    def is_completed_as_of(source, day):
        return history[source].get(
            max((d for d in history[source] if d <= day), default=None)
        )

    expected = []
    for names in source_lists:
        ready_dates = [
            at(days=d).date()
            for d in days
            if all(is_completed_as_of(n, d) for n in names)
        ]
        date_bounds = (min(ready_dates, default=None), max(ready_dates, default=None))
        expected.append((str(names), len(ready_dates), *date_bounds))
    dependencies_df = create_df(
        spark, DEPENDENCIES, [(str(names), json.dumps(names)) for names in source_lists]
    )
    status_df = create_df(spark, STATUS_LOG, status_rows)
    start_date = at().date()
    end_date = at(days=399).date()
    assert rows(ready_days(dependencies_df, status_df, start_date, end_date)) == sorted(
        expected
    )
    with pytest.raises(ValueError, match="period"):
        ready_days(dependencies_df, status_df, end_date, start_date)


def test_replay_handles_target_and_source_skew_together(spark):
    """Joining loads to sources, or status changes to targets, would produce 400 million rows."""
    indices = range(20_000)
    dependency_rows = [("busy", json.dumps([f"b{n}" for n in indices]))]
    dependency_rows += [(f"t{n}", '["restless"]') for n in indices]
    status_rows = [(f"b{n}", "Completed", None, at(seconds=n)) for n in indices]
    status_rows += [
        ("restless", ("Completed", "Failed")[n % 2], None, at(seconds=n))
        for n in indices
    ]
    loads = [
        (name, "Completed", at(seconds=n))
        for n in indices
        for name in ("busy", f"t{n}")
    ]
    replayed_df = replay_completed_loads(
        create_df(spark, STATUS_LOG, loads),
        create_df(spark, DEPENDENCIES, dependency_rows),
        create_df(spark, STATUS_LOG, status_rows),
    )
    expected_busy = [
        ("busy", at(seconds=n), 20_000, n + 1, 19_999 - n, n == 19_999) for n in indices
    ]
    expected_others = [
        (f"t{n}", at(seconds=n), 1, 1 - n % 2, 0, n % 2 == 0) for n in indices
    ]
    assert rows(replayed_df) == sorted(expected_busy + expected_others)


def test_batching_preserves_duplicates_across_batch_boundaries(spark, many_partitions):
    names = sorted(["a", "Z", "é", "c", "d"] + ["b"] * 8)
    entries_df = create_df(
        spark, "silver_table_name string", [(name,) for name in reversed(names)]
    )
    batches_df = worklist.to_batches(entries_df, 3)
    expected = [names[start : start + 3] for start in range(0, len(names), 3)]
    assert rows(batches_df) == [
        (n, len(batch), batch) for n, batch in enumerate(expected, start=1)
    ]
    for worklist_df in (batches_df, worklist.to_single_list(entries_df)):
        assert rows(worklist.extract_worklist_entries(worklist_df)) == rows(entries_df)


@pytest.mark.parametrize("days", [1, 3])
def test_load_date_readiness_uses_earliest_same_day_completions(
    spark, many_partitions, days
):
    start_date = at(days=0).date()
    end_date = at(days=days - 1).date()
    dated_dependencies = [
        ("twice", '["b1", "b1", null]', start_date),
        ("twice", '["b1", "b2"]', start_date),
        (None, '["b1"]', start_date),
        ("waiting", '["b2", "b3", "zz"]', end_date),
        ("empty", "[]", start_date),
        ("no list", None, end_date),
        ("no date", '["b1"]', None),
    ]
    status_rows = [
        ("b1", "Completed", None, at(hours=1)),
        ("b1", "Completed", None, at(hours=5)),
        ("b1", "Completed", None, at(days=1)),
        ("b2", "Completed", None, at(hours=2)),
        ("b2", "Completed", None, at(days=2)),
        ("b2", "Failed", None, at(hours=3)),
        ("b3", "Completed", None, at(days=1)),
        ("b3", "Completed", None, None),
        (None, "Completed", None, at(hours=9)),
    ]
    dependency_rows = [
        (name, text, None, None, day) for name, text, day in dated_dependencies
    ]
    readiness_df = load_date_readiness(
        create_df(spark, DEPENDENCIES, dependency_rows * 2),
        create_df(spark, STATUS_LOG, status_rows * 2),
    )
    assert rows(readiness_df) == [
        (None, start_date, 1, 1, True, at(hours=1)),
        ("empty", start_date, 0, 0, False, None),
        ("no list", end_date, 0, 0, False, None),
        ("twice", start_date, 2, 2, True, at(hours=2)),
        ("waiting", end_date, 3, 1, False, None),
    ]
