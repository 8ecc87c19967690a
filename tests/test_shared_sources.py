"""Tests for association rule mining on small, hand-checked dependency lists."""

import pytest

from sluice.lineage.shared_sources import mine_association_rules
from sluice.schemas import DEPENDENCIES
from tests.support import create_df, rows

pytestmark = pytest.mark.usefixtures("many_partitions")

EDGE_CASE_DEPENDENCIES = [
    ("twice", '["a", "b"]'),
    ("twice", '["a", "b"]'),
    ("in parts", '["a", null, "a"]'),
    ("in parts", '["b"]'),
    (None, '["b", "a"]'),
    ("alone", '["b", ""]'),
    ("empty", "[]"),
    ("only null", "[null]"),
    ("commas", "a,b"),
    ("no list", None),
]


def test_rules_ignore_duplicates_and_targets_without_sources(spark):
    assert rows(
        mine_association_rules(create_df(spark, DEPENDENCIES, EDGE_CASE_DEPENDENCIES))
    ) == [
        ("a", "b", 3, 1.0, 1.0),
        ("b", "a", 3, 0.75, 1.0),
    ]


def test_identical_lists_each_count_once_when_targets_are_sampled(spark):
    # Five of the eight targets of "a" are sampled: both short lists and three of the other six.
    source_lists = ['["a"]'] * 2 + ['["a", "b"]'] * 6
    dependencies_df = create_df(
        spark,
        DEPENDENCIES,
        [(f"sv_{n}", sources) for n, sources in enumerate(source_lists)],
    )
    assert rows(mine_association_rules(dependencies_df)) == [
        ("a", "b", 6, 0.75, 1.0),
        ("b", "a", 6, 1.0, 1.0),
    ]
