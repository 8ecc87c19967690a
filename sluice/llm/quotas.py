"""Compute per-source word quotas and allocate them across patterns.

A *pattern* is the set of sources that a document belongs to. This module operates only on
per-source and per-pattern aggregates.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping
from itertools import pairwise

Source = str | None
Pattern = tuple[Source, ...]

# Number of increments in the per-word cost during one pass over a pattern.
STEPS_PER_PASS = 16


def compute_capped_targets(
    caps: Mapping[Source, float], weights: Mapping[Source, float], total: float
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess over a source's cap to the others."""
    targets = dict.fromkeys(caps, 0.0)
    weighted_sources = sorted(
        (s for s in caps if weights[s] > 0), key=lambda s: caps[s] / weights[s]
    )
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in weighted_sources:
        share = total * weights[source] / max(remaining_weight, weights[source])
        targets[source] = float(min(caps[source], share))
        total -= targets[source]
        remaining_weight -= weights[source]
    return targets


def solve_min_cost_flow(
    pattern_sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_passes: int
) -> dict[Pattern, dict[Source, int]]:
    """Return the word count each pattern allocates to each of its sources, minimizing repetition.

    This is a minimum-cost maximum flow problem. Flow enters a pattern through parallel arcs, one
    per step of a pass. The n-th arc costs n per word, so the total cost is convex and quadratic in
    the number of passes. Flow exits through the source quotas. All other arcs have zero cost, so
    any augmenting path that starts with the cheapest arc that can still reach an unfilled quota is
    a shortest path.
    """
    graph = _ResidualGraph(quotas)
    for step in range(STEPS_PER_PASS * max_passes):
        for pattern, size in pattern_sizes.items():
            capacity = (
                size * (step + 1) // STEPS_PER_PASS - size * step // STEPS_PER_PASS
            )
            while capacity and (path := graph.path_from(pattern)):
                capacity -= graph.augment(path, capacity)
    return {
        pattern: {s: flow for s in pattern if (flow := graph.inflow[s].get(pattern))}
        for pattern in pattern_sizes
    }


class _ResidualGraph:
    """Tracks the current flow. A saturated source accepts more if existing flow can be rerouted."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.room = dict(quotas)
        self.inflow: dict[Source, dict[Pattern, int]] = defaultdict(dict)
        self._dead_ends: set[Source] = set()

    def path_from(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Find the shortest path to a source with remaining capacity by breadth-first search.

        Return the path as (pattern, source) arcs, or an empty list if there is none.
        """
        visited: set[Source] = set()
        queue = deque([(start, [])])
        while queue:
            pattern, path_prefix = queue.popleft()
            for source in pattern:
                if source in visited or source in self._dead_ends:
                    continue
                path = [*path_prefix, (pattern, source)]
                if self.room[source]:
                    return path
                visited.add(source)
                queue.extend(
                    (upstream_pattern, path) for upstream_pattern in self.inflow[source]
                )
        self._dead_ends |= visited
        return []

    def augment(self, path: list[tuple[Pattern, Source]], max_flow: int) -> int:
        """Push up to ``max_flow`` words along ``path`` and return the amount pushed."""
        reverse_arcs = [
            (pattern, source) for (_, source), (pattern, _) in pairwise(path)
        ]
        last_source = path[-1][1]
        flow = min(
            max_flow,
            self.room[last_source],
            *(self.inflow[s][p] for p, s in reverse_arcs),
        )
        self.room[last_source] -= flow
        for pattern, source in path:
            self.inflow[source][pattern] = self.inflow[source].get(pattern, 0) + flow
        for pattern, source in reverse_arcs:
            self.inflow[source][pattern] -= flow
            if not self.inflow[source][pattern]:
                del self.inflow[source][pattern]
        return flow
