"""Compute the longest weighted path ending at each node of a graph of (node, upstream) edges.

Each node's path length is the maximum of several terms: a constant (``known``) and, for each edge,
an ``added`` weight plus the length of the ``next`` node. A node with at most one unresolved edge
is substituted into the terms of its dependants. This contraction never adds an edge, and each
iteration resolves at least one level of the graph and halves every chain (Miller and Reif, 1985).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.joins import lookup_join, union_all
from sluice.scratch import materialize_to_parquet


def longest_paths(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return (node, length) for the longest path ending at each of ``nodes`` (node, weight).

    ``length`` includes the node's own weight. Weights must be non-negative. Nodes on or
    downstream of a cycle are excluded.
    """
    weighted_edges = lookup_join(edges, nodes, "node").toDF("node", "next", "added")
    terms = union_all([nodes.withColumnRenamed("weight", "known"), weighted_edges])
    previous_unresolved_count = None
    while True:
        max_terms = materialize_to_parquet(_aggregate_max_terms(terms))
        node_terms = max_terms.filter(F.isnull("upstream"))
        unresolved_count = node_terms.filter(F.isnotnull("next")).count()
        if unresolved_count in (0, previous_unresolved_count):
            return node_terms.filter(F.isnull("next")).select(
                "node", F.col("known").alias("length")
            )
        previous_unresolved_count = unresolved_count
        unresolved_edges = max_terms.filter(F.isnotnull("upstream"))
        terms = union_all(
            [
                node_terms.select("node", "known"),
                _contract_paths(unresolved_edges, node_terms),
            ]
        )


def _aggregate_max_terms(terms: DataFrame) -> DataFrame:
    """Return the maximum terms per (node, upstream), plus a per-node rollup with null upstream."""
    upstream_key = F.explode(F.array_distinct(F.array("next", F.lit(None))))
    return (
        terms.withColumn("upstream", upstream_key)
        .groupBy("node", "upstream")
        .agg(
            F.max("known").alias("known"),
            F.max("added").alias("added"),
            F.min("next").alias("next"),
            (F.min("next") != F.max("next")).alias("forks"),
        )
    )


def _contract_paths(unresolved_edges: DataFrame, node_terms: DataFrame) -> DataFrame:
    """Return the edge terms after contracting upstream nodes with at most one unresolved edge."""
    upstream_term = F.col("theirs")
    edge_weight = F.col("added")
    upstream_nodes = node_terms.select(
        F.col("node").alias("upstream"), F.struct("*").alias("theirs")
    )
    is_branching = upstream_term["forks"]
    # Sums grow without bound only on cycles, where the result is never used.
    return lookup_join(unresolved_edges, upstream_nodes, "upstream").select(
        "node",
        F.try_add(edge_weight, upstream_term["known"]).alias("known"),
        F.when(is_branching, edge_weight)
        .otherwise(F.try_add(edge_weight, upstream_term["added"]))
        .alias("added"),
        F.when(is_branching, F.col("upstream"))
        .otherwise(upstream_term["next"])
        .alias("next"),
    )
