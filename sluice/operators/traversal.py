"""Directed graph traversal using iterative joins, with no depth limit.

A graph is a DataFrame of distinct (node, upstream) edges, where ``node`` depends on ``upstream``.
The edges are read on every iteration, so callers should materialize them first.

Pointer jumping redirects an edge past a node that has a single upstream. This never adds an edge
and halves every chain, so a long chain needs far fewer iterations than it has edges.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.joins import lookup_join, union_all
from sluice.scratch import AppendOnlyTable, materialize_to_parquet

# Pointer jumping costs as much as an iteration, so it only starts beyond this depth.
PLAIN_STEPS = 16
# Below this size, merging the full state is cheaper than filtering it to the message receivers.
MIN_NARROWED_BYTES = 1 << 20
# Use an IN filter for up to this many receivers to avoid shuffling the full state.
MAX_LISTED_RECEIVERS = 1_000


def propagate(
    edges: DataFrame,
    state: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Propagate the ``state`` of each ``node`` to its dependants until convergence.

    ``merge_fn`` takes the receivers' state and the messages: state rows addressed to a ``node``
    that is ``hops`` edges downstream. It merges them and flags changed rows as ``fresh``. Changed
    rows are appended to the state, so both DataFrames can contain duplicate and stale rows.
    """
    edges = edges.withColumn("hops", F.lit(1))
    state_log = AppendOnlyTable()
    updates = state_log.add(state)
    for iteration in count():
        state = state_log.read()
        messages = _send_messages(edges, updates)
        if updates.isEmpty():
            return merge_fn(state, messages.limit(0)).drop("fresh")
        if iteration >= PLAIN_STEPS:
            edges = materialize_to_parquet(_shortcut_links(edges))
            messages = _send_messages(edges, updates).union(
                _send_messages(edges.filter("has_moved"), state)
            )
        if state_log.stored_bytes >= MIN_NARROWED_BYTES:
            state = _filter_to_receivers(state, messages)
        updates = state_log.add(merge_fn(state, messages).filter("fresh").drop("fresh"))


def _filter_to_receivers(state: DataFrame, messages: DataFrame) -> DataFrame:
    """Filter ``state`` to the nodes that receive a message."""
    receivers = messages.select(F.xxhash64("node").alias("receiver")).distinct()
    receiver_hashes = [
        str(row.receiver) for row in receivers.take(MAX_LISTED_RECEIVERS + 1)
    ]
    state = state.withColumn("receiver", F.xxhash64("node"))
    if len(receiver_hashes) > MAX_LISTED_RECEIVERS:
        return lookup_join(state, receivers, "receiver", "left_semi")
    return state.filter(f"receiver IN ({', '.join(receiver_hashes) or 'NULL'})")


def _send_messages(edges: DataFrame, senders: DataFrame) -> DataFrame:
    """Send each row of ``senders`` to every node that depends on the row's ``node``."""
    return lookup_join(edges, senders.withColumnRenamed("node", "upstream"), "upstream")


def _shortcut_links(edges: DataFrame) -> DataFrame:
    """Bypass nodes with one upstream and drop edges to roots, which have no more updates."""
    next_hops = edges.groupBy("node").agg(
        (F.count("*") == 1).alias("has_moved"),
        F.min("upstream").alias("next"),
        F.min("hops").alias("more_hops"),
    )
    can_shortcut = F.col("has_moved")
    upstream = F.when(can_shortcut, F.col("next")).otherwise(F.col("upstream"))
    # Only an edge that repeatedly loops around a cycle can overflow, and it carries no new state.
    hops = F.when(can_shortcut, F.try_add("hops", "more_hops")).otherwise(F.col("hops"))
    return (
        _send_messages(edges.select("node", "upstream", "hops"), next_hops)
        .groupBy("node", upstream.alias("upstream"))
        .agg(F.min(hops).alias("hops"), F.bool_or(can_shortcut).alias("has_moved"))
        .filter((F.col("node") != F.col("upstream")) & F.isnotnull("hops"))
    )


def traverse_downstream(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Propagate each seed's ``origin`` to all nodes downstream of its ``node``.

    Returns (node, origin, distance) with the shortest distance, which is 1 for the seeds.
    Cycles are allowed.
    """

    def merge_min_distances(state: DataFrame, messages: DataFrame) -> DataFrame:
        candidates = messages.withColumn("distance", F.try_add("distance", "hops"))
        min_distance = F.min("distance")
        return (
            union_all([state.withColumn("before", F.col("distance")), candidates])
            .groupBy("node", "origin")
            .agg(
                min_distance.alias("distance"),
                (~min_distance.eqNullSafe(F.min("before"))).alias("fresh"),
            )
        )

    initial_state = seeds.select("node", "origin", F.lit(1).alias("distance"))
    return propagate(edges, initial_state, merge_min_distances)


def propagate_min_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the minimum label over each node in ``labels`` (node, label) and its ancestors."""

    def merge_min_labels(state: DataFrame, messages: DataFrame) -> DataFrame:
        return (
            union_all([state.withColumn("before", F.col("label")), messages])
            .groupBy("node")
            .agg(
                F.min("label").alias("label"),
                (F.min("label") < F.min("before")).alias("fresh"),
            )
        )

    return propagate(edges, labels, merge_min_labels)


def downstream_sketches(
    edges: DataFrame, nodes: DataFrame, lg_entries: int
) -> DataFrame:
    """Build a theta ``sketch`` for each of ``nodes``, covering the node and all its descendants.

    A sketch keeps at most ``2 ** lg_entries`` hashes, so the state scales with the number of
    nodes rather than the number of reachable pairs.
    """

    def merge_sketches(state: DataFrame, messages: DataFrame) -> DataFrame:
        estimated_new_nodes = F.theta_sketch_estimate(
            F.theta_difference("sketch", "before")
        )
        return (
            union_all([state.withColumn("before", F.col("sketch")), messages])
            .groupBy("node")
            .agg(
                F.theta_union_agg("sketch", lg_entries).alias("sketch"),
                F.theta_union_agg("before", lg_entries).alias("before"),
            )
            .select("node", "sketch", (estimated_new_nodes > 0).alias("fresh"))
        )

    reversed_edges = edges.select(
        F.col("upstream").alias("node"), F.col("node").alias("upstream")
    )
    initial_sketch = F.theta_sketch_agg(F.xxhash64("node"), lg_entries).alias("sketch")
    return propagate(
        reversed_edges, nodes.groupBy("node").agg(initial_sketch), merge_sketches
    )
