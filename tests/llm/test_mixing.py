"""Test source mixing: weighted targets, min-cost flow and sampling documents to meet quotas."""

import random
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.llm import jobs, mixing
from sluice.llm.mixing import mix_sources
from sluice.llm.quotas import (
    STEPS_PER_PASS,
    compute_capped_targets,
    solve_min_cost_flow,
)
from tests.llm.support import read_table_rows
from tests.support import create_df, rows

MEMBERS_SCHEMA = "doc_id long, lists array<string>, words long"
PATTERNS = st.sampled_from([("a",), ("b",), ("a", "b"), ("b", "c"), ("a", "c")])


def allocate_with_caps(caps, weights, total):
    capped = set()
    while True:
        remaining = total - sum(caps[s] for s in capped)
        uncapped_weight = sum(weights[s] for s in caps if s not in capped)
        targets = {
            s: caps[s] if s in capped else remaining * weights[s] / uncapped_weight
            for s in caps
        }
        if not (over_cap := {s for s in caps if targets[s] > caps[s]}):
            return targets
        capped |= over_cap


@given(st.lists(st.tuples(st.integers(0, 99), st.integers(1, 9))), st.integers(0, 500))
def test_capped_targets_match_iterative_redistribution(sources, total):
    caps, weights = (
        {n: source[field] for n, source in enumerate(sources)} for field in (0, 1)
    )
    assert compute_capped_targets(caps, weights, total) == pytest.approx(
        allocate_with_caps(caps, weights, total)
    )


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(PATTERNS, st.integers(1, 2), min_size=1, max_size=3),
    st.fixed_dictionaries({source: st.integers(0, 5) for source in "abc"}),
)
def test_solver_finds_min_cost_max_flow(sizes, quotas):
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flow(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), words in zip(arcs, amounts):
            outflow[pattern] += words
            inflow[source] += words
        if any(outflow[p] > 2 * sizes[p] or inflow[s] > quotas[s] for p, s in arcs):
            return -1, 0
        words = [(p, n) for p in sizes for n in range(1, outflow[p] + 1)]
        return len(words), sum(-n * STEPS_PER_PASS // sizes[p] for p, n in words)

    flow = solve_min_cost_flow(sizes, quotas, 2)
    best_score = max(map(score_flow, product(range(5), repeat=len(arcs))))
    assert (
        score_flow([flow[pattern].get(source, 0) for pattern, source in arcs])
        == best_score
    )


def test_assigns_shared_documents_to_avoid_oversampling():
    sizes = {("web", "wiki"): 1_000, ("web",): 1_000, ("wiki",): 200}
    assert solve_min_cost_flow(sizes, {"web": 1_000, "wiki": 1_200}, 2) == {
        ("web", "wiki"): {"wiki": 1_000},
        ("web",): {"web": 1_000},
        ("wiki",): {"wiki": 200},
    }


def test_overlapping_sources_meet_quotas_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LOT_DOCUMENTS", 60)
    monkeypatch.setattr(mixing, "LOTS_PER_BAND", 3)
    rng = random.Random(5)
    memberships = [["web"]] * 3 + [["wiki", "web"], ["web", "wiki", "web"]]
    memberships += [["books", "wiki"], ["books"]]
    documents = [
        (n, rng.choice(memberships), rng.randint(1, 200)) for n in range(3_000)
    ]

    def build_mix(df, seed):
        weights = {"web": 2, "wiki": 2, "books": 1}
        return mix_sources(
            df, F.col("lists"), F.col("words"), weights, scale=1.3, seed=seed
        )

    df = create_df(spark, MEMBERS_SCHEMA, documents)
    mix, sampled_words = build_mix(df, 0), Counter()
    sampled_rows = rows(mix.documents)
    for _, sources, words, copies, assigned_sources in sampled_rows:
        assert 1 <= copies == len(assigned_sources) <= 2 and set(
            assigned_sources
        ) <= set(sources)
        for source in assigned_sources:
            sampled_words[source] += words
    for source, _, target, allocated_words in rows(mix.sources):
        assert (
            allocated_words == round(target)
            and abs(sampled_words[source] - target) < 200
        )
    assert rows(build_mix(df.repartition(5), 0).documents) == sampled_rows
    assert rows(build_mix(df, 1).documents) != sampled_rows


def test_handles_edge_case_rows(spark):
    documents = [
        (None, ["a"], 10),
        (1, ["a"], 10),
        (1, ["a"], 10),
        (2, [None], 30),
        (3, None, 10),
        (4, [], 10),
        (5, ["a"], None),
        (6, ["a"], -4),
        (7, ["unweighted"], 60),
    ]
    df = create_df(spark, MEMBERS_SCHEMA, documents).withColumns(
        {"draw": F.lit(7), "Copies": F.lit("x")}
    )
    mix = mix_sources(df, F.col("lists"), F.col("words"), {"a": 1, None: 1})
    assert rows(mix.documents, "doc_id", "draw", "copies") == [
        (row[0], 7, copies)
        for row, copies in zip(documents, [2, 2, 2, 2, 0, 0, 0, 0, 0])
    ]
    empty_mix = mix_sources(df.limit(0), F.col("lists"), F.col("words"), {})
    assert rows(empty_mix.repeated()) == rows(empty_mix.sources) == []


def test_job_meets_weighted_source_targets(spark, data_dir, tmp_path):
    documents = [(-3, None, "é"), (-2, "a\x0bb\xa0c \n", None), (-1, "", "Z")]
    documents += read_table_rows(data_dir, "documents", "doc_id", "text", "source")
    df = create_df(spark, "doc_id long, text string, source string", documents)
    df.write.parquet(f"{tmp_path}/documents")
    doc_sizes = {
        doc_id: len((text or "").encode().split()) for doc_id, text, _ in documents
    }
    source_sizes, sampled_words = Counter(), Counter()
    for doc_id, _, source in documents:
        source_sizes[source] += doc_sizes[doc_id]
    names = [*sorted(source_sizes.keys() - {None}), None]
    weights = {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}
    targets = allocate_with_caps(
        {s: 2 * source_sizes[s] for s in names}, weights, 1.5 * source_sizes.total()
    )

    actual = rows(jobs.source_mix(spark, str(tmp_path)))
    assert [row[:2] for row in actual] == list(doc_sizes.items())
    for _, doc_size, source_size, target, words, source, _ in actual:
        assert (source_size, target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert words in (0, doc_size, 2 * doc_size)
        sampled_words[source] += words
    assert sampled_words == pytest.approx(targets, rel=0.01)
