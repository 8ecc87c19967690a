"""Tests comparing graph traversals with brute force on topologies absent from the sample tables."""

from random import Random

import pytest

from sluice.lineage.table_graph import TableGraph
from sluice.operators import traversal
from sluice.operators.paths import longest_paths
from sluice.schemas import CONFIG
from tests.support import create_df, rows


def build_graph(spark, links):
    config = [
        (target, None, "SQL", "SELECT 1", None, None, ", ".join(deps))
        for target, deps in links.items()
    ]
    return TableGraph(create_df(spark, CONFIG, config))


def compute_distances(links, start):
    distances, frontier = {}, {start}
    for distance in range(1, len(links) + 2):
        frontier = {
            name for node in frontier for name in links.get(node, [])
        } - distances.keys()
        distances |= dict.fromkeys(frontier, distance)
    return distances


def generate_random_edges(seed):
    """Generate random edges between targets, sparse enough for many separate cycles and components."""
    rng = Random(seed)
    names = [f"t{n}" for n in rng.sample(range(1000), 90)]
    return {
        name: rng.sample(
            names[max(0, n - 4) : n + 3] + ["bz"], rng.choice([0, 1, 1, 2, 2])
        )
        for n, name in enumerate(names)
    }


def generate_chained_cycles():
    """Generate a chain of cycles, each connected to the next by a target outside any cycle."""
    links = {"self": ["self", "a0"]}
    for n in range(5):
        links |= {
            f"a{n}": [f"b{n}"],
            f"b{n}": [f"a{n}", f"m{n}"],
            f"m{n}": [f"a{n + 1}"],
        }
    return links | {"a5": ["r0"]} | {f"r{n}": [f"r{(n + 1) % 12}"] for n in range(12)}


@pytest.mark.parametrize(
    ("links", "plain_steps"),
    [
        (generate_random_edges(1), traversal.PLAIN_STEPS),
        (generate_random_edges(2), traversal.PLAIN_STEPS),
        (generate_chained_cycles(), traversal.PLAIN_STEPS),
        (generate_random_edges(3) | generate_chained_cycles(), 1),
    ],
)
def test_lineage_cycles_and_components_match_brute_force(
    monkeypatch, spark, links, plain_steps
):
    monkeypatch.setattr(traversal, "PLAIN_STEPS", plain_steps)
    graph = build_graph(spark, links)
    reachable = {target: compute_distances(links, target) for target in links}
    assert rows(graph.upstream_tables()) == sorted(
        (target, name, distance, name in links)
        for target in links
        for name, distance in reachable[target].items()
        if name != target
    )

    cycle_members = {
        t: [name for name in reachable[t] if t in reachable.get(name, {})]
        for t in links
    }
    assert rows(graph.cycles()) == sorted(
        (t, min(m), len(m)) for t, m in cycle_members.items() if m
    )

    neighbours = {
        t: [
            other
            for other in links
            if other == t or other in links[t] or t in links[other]
        ]
        for t in links
    }
    components = {target: compute_distances(neighbours, target) for target in links}
    assert rows(graph.independent_groups()) == sorted(
        (target, min(component), len(component))
        for target, component in components.items()
    )

    referenced_tables = {
        name for target in links for name in links[target] if name != target
    }
    assert rows(graph.blast_radius()) == sorted(
        (
            name,
            *(
                sum(name in upstreams[t] for t in links if t != name)
                for upstreams in (links, reachable)
            ),
        )
        for name in referenced_tables
    )


def test_chain_can_exceed_sql_recursion_limit(spark):
    names = [f"t{n}" for n in Random(1).sample(range(1000), 120)]
    graph = build_graph(spark, {name: names[n - 1 : n] for n, name in enumerate(names)})
    assert rows(graph.waves()) == sorted(
        (name, wave) for wave, name in enumerate(names)
    )
    assert rows(graph.independent_groups()) == [
        (name, min(names), 120) for name in sorted(names)
    ]
    assert rows(graph.cycles()) == []


def test_long_cycle_is_traversed_in_few_iterations(spark, walk_steps):
    node_count = 1_000
    cycle_df = create_df(
        spark,
        "node int, upstream int",
        [(n, (n - 1) % node_count) for n in range(node_count)],
    )
    reachable_df = traversal.traverse_downstream(
        cycle_df, create_df(spark, "node int, origin string", [(0, "bz")])
    )
    assert rows(reachable_df) == [(n, "bz", n + 1) for n in range(node_count)]
    assert len(walk_steps) < 2 * traversal.PLAIN_STEPS


@pytest.mark.parametrize("max_listed", [0, 1_000])
def test_traversal_materializes_each_pair_once(
    monkeypatch, spark, walk_steps, max_listed
):
    monkeypatch.setattr(traversal, "MIN_NARROWED_BYTES", 0)
    monkeypatch.setattr(traversal, "MAX_LISTED_RECEIVERS", max_listed)
    layered_edges = [
        (n, n // 10 * 10 - 10 + (n + offset) % 10)
        for n in range(10, 130)
        for offset in (0, 1)
    ]
    edges_df = create_df(spark, "node int, upstream int", layered_edges)
    reachable_df = traversal.traverse_downstream(
        edges_df, edges_df.toDF("node", "origin")
    )
    upstreams = {
        node: [upstream for other, upstream in layered_edges if other == node]
        for node, _ in layered_edges
    }
    assert rows(reachable_df) == sorted(
        (node, *origin_distance)
        for node in upstreams
        for origin_distance in compute_distances(upstreams, node).items()
    )
    assert sum(step_df.count() for _, step_df in walk_steps) == reachable_df.count()


def test_longest_paths_handles_branches_and_excludes_cycles(spark):
    rng = Random(6)
    weights = {n: rng.choice([0, 1, 7, 10**15]) for n in range(300)}
    edges = {
        (n, rng.randrange(max(0, n - 40), n))
        for n in range(1, 300)
        for _ in range(n % 3)
    }
    expected = {}
    for n, weight in weights.items():
        expected[n] = weight + max(
            (expected[upstream] for node, upstream in edges if node == n), default=0
        )

    cyclic_edges = {
        (300, 301),
        (301, 302),
        (302, 300),
        (302, 7),
        (303, 300),
        (304, 304),
    }
    weights |= dict.fromkeys(range(300, 305), 2**62)
    result_df = longest_paths(
        create_df(spark, "node int, upstream int", edges | cyclic_edges),
        create_df(spark, "node int, weight bigint", weights.items()),
    )
    assert dict(rows(result_df)) == expected


def test_blast_radius_is_estimated_for_hub_exceeding_sketch_size(spark):
    links = {f"t{n}": [f"t{n // 30}", f"t{n // 40}"] for n in range(1, 20_000)}
    links["t0"] = ["t5", "bz"]
    estimates = dict(
        rows(build_graph(spark, links).blast_radius(), "table_name", "affected_targets")
    )
    assert estimates["bz"] == pytest.approx(20_000, rel=0.1)
    assert estimates["t5"] == pytest.approx(19_999, rel=0.1)
    assert estimates["t600"] == 30
