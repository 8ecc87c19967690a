"""Property-based tests for the readiness gates on generated dependencies and status logs."""

import json
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.plans.gate import readiness, source_effects
from sluice.plans.strict_gate import strict_verdicts
from sluice.schemas import DEPENDENCIES, STATUS_LOG
from tests.support import create_df, rows

SOURCES = ["a", "A", "a ", "b", "é"]

property_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)
sources = st.sampled_from(SOURCES)
statuses = st.sampled_from(
    ["Completed", "Completed", "Completed", "Failed", "completed", None]
)
entries = st.tuples(st.sampled_from("tuvwx"), st.lists(sources, min_size=1, max_size=3))
worklists = st.lists(entries, min_size=4)


def create_dependency_df(spark, worklist):
    return create_df(
        spark, DEPENDENCIES, [(target, json.dumps(names)) for target, names in worklist]
    )


@property_settings
@given(worklists, st.lists(st.tuples(sources, statuses), min_size=3))
def test_gate_counts_every_dependency_status_pair(spark, worklist, status_rows):
    completion_flags = defaultdict(list)
    for target, names in worklist:
        completion_flags[target] += [
            s == "Completed" for name in names for n, s in status_rows if n == name
        ]
    expected = sorted(
        (t, len(flags), sum(flags), all(flags))
        for t, flags in completion_flags.items()
        if flags
    )

    input_dfs = create_dependency_df(spark, worklist), create_df(
        spark, STATUS_LOG, status_rows
    )
    assert rows(readiness(*input_dfs)) == expected
    assert rows(readiness(*input_dfs, targets=["t"])) == [
        row for row in expected if row[0] == "t"
    ]
    blocked_df = (
        source_effects(*input_dfs)
        .filter("effect = 'blocks'")
        .select("silver_table_name")
    )
    assert rows(blocked_df.distinct()) == [row[:1] for row in expected if not row[3]]


@property_settings
@given(worklists, st.fixed_dictionaries(dict.fromkeys(SOURCES, statuses)))
def test_gates_agree_when_each_source_has_one_status_row(
    spark, worklist, status_by_source
):
    input_dfs = create_dependency_df(spark, worklist), create_df(
        spark, STATUS_LOG, status_by_source.items()
    )
    strict_df = strict_verdicts(*input_dfs)
    assert rows(readiness(*input_dfs), *strict_df.columns) == rows(strict_df)
