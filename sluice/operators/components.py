"""Connected and strongly connected components of a graph of (node, upstream) edges.

Neighbours are only aggregated to a minimum or a count, never collected, so map-side aggregation
handles nodes of any degree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.joins import lookup_join, union_all
from sluice.operators.traversal import propagate_min_labels
from sluice.scratch import materialize, materialize_to_parquet


def connected_components(directed_edges: DataFrame) -> DataFrame:
    """Return (node, component) rows for the connected components, ignoring edge direction.

    Each component is identified by its smallest node, which has no row of its own. Alternates the
    large-star and small-star steps of Kiveris et al. (2014), so a long chain converges in far
    fewer iterations than it has edges.
    """
    edges = directed_edges.filter(F.col("node") != F.col("upstream")).select(
        F.greatest("node", "upstream").alias("node"),
        F.least("node", "upstream").alias("upstream"),
    )
    while not is_star_forest(edges):
        edges = materialize_to_parquet(_small_star(large_star(edges)))
    return edges.withColumnRenamed("upstream", "component")


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("upstream").alias("smallest"))


def large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if smaller."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "upstream")
    return lookup_join(edges, min_neighbours, "upstream", "left").select(
        "node", F.coalesce("smallest", "upstream").alias("upstream")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest among them."""
    min_edge_node = F.when(F.col("upstream") == F.col("smallest"), F.col("node"))
    return (
        lookup_join(edges, _smallest_neighbours(edges), "node")
        .select(
            F.coalesce(min_edge_node, "upstream").alias("node"),
            F.col("smallest").alias("upstream"),
        )
        .distinct()
    )


def _count_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        F.posexplode(F.array("node", "upstream")).alias("side", "name")
    )
    return endpoints.groupBy("name").agg(
        F.count_if(F.col("side") == 0).alias("upstreams"),
        F.count_if(F.col("side") == 1).alias("dependants"),
    )


def is_star_forest(edges: DataFrame) -> bool:
    """Check whether every edge points from a leaf node to the centre of its component."""
    is_centre = F.col("upstreams") == 0
    is_leaf = (F.col("upstreams") == 1) & (F.col("dependants") == 0)
    return _count_degrees(edges).filter(~is_centre & ~is_leaf).isEmpty()


def find_cyclic_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for nodes on a cycle, identifying each component by one member.

    Each node is labelled with the lowest-ranked node it reaches and the lowest-ranked node that
    reaches it. If the labels match, they identify its strongly connected component. Edges whose
    endpoints have different labels cannot be on a cycle and are dropped before the next iteration.
    """
    is_self_loop = F.col("node") == F.col("upstream")
    results = [
        edges.filter(is_self_loop).select(
            "node", F.lit(None).cast("string").alias("component")
        )
    ]
    remaining = _trim_acyclic_links(edges.filter(~is_self_loop))
    while not remaining.isEmpty():
        labels = _find_min_reachable_nodes(remaining)
        upstream_labels = labels.toDF("upstream", "upstream_ahead", "upstream_behind")
        candidates = materialize(
            lookup_join(
                lookup_join(remaining, labels, "node"), upstream_labels, "upstream"
            ).filter(
                (F.col("ahead") == F.col("upstream_ahead"))
                & (F.col("behind") == F.col("upstream_behind"))
            )
        )
        is_resolved = F.col("ahead") == F.col("behind")
        results.append(
            candidates.filter(is_resolved).select(
                "node", F.col("ahead").alias("component")
            )
        )
        remaining = _trim_acyclic_links(
            candidates.filter(~is_resolved).select("node", "upstream")
        )
    members = union_all(results).groupBy("node")
    return members.agg(F.coalesce(F.max("component"), F.col("node")).alias("component"))


def _trim_acyclic_links(edges: DataFrame) -> DataFrame:
    """Prune edges at source and sink nodes until a pass removes less than 25% of the edges."""
    edge_count = edges.count()
    while edge_count:
        internal = _count_degrees(edges).filter(
            (F.col("upstreams") > 0) & (F.col("dependants") > 0)
        )
        for key in ("node", "upstream"):
            edges = lookup_join(
                edges, internal.select(F.col("name").alias(key)), key, "left_semi"
            )
        edges = materialize(edges)
        previous_count = edge_count
        edge_count = edges.count()
        if edge_count > 0.75 * previous_count:
            break
    return edges


def _rank(node_col: str) -> Column:
    """Build a hash-based sort key, since node name order often correlates with graph structure."""
    return F.struct(F.xxhash64(node_col).alias("hash"), F.col(node_col).alias("name"))


def _find_min_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Return (node, ahead, behind): the lowest-ranked nodes reachable forwards and backwards."""

    def tag_direction(is_forward: bool, node_col: str) -> Column:
        return F.struct(F.lit(is_forward).alias("along"), F.col(node_col).alias("name"))

    # Union the graph with a reversed copy so that one traversal covers both directions.
    forward_edges = edges.select(
        tag_direction(True, "node"), tag_direction(True, "upstream")
    )
    reverse_edges = edges.select(
        tag_direction(False, "upstream"), tag_direction(False, "node")
    )
    all_edges = materialize_to_parquet(
        forward_edges.union(reverse_edges).toDF("node", "upstream")
    )
    nodes = all_edges.select(
        F.explode(F.array("node", "upstream")).alias("node")
    ).distinct()
    is_forward = F.col("node.along")
    label = F.col("label.name")
    return (
        propagate_min_labels(all_edges, nodes.withColumn("label", _rank("node.name")))
        .groupBy(F.col("node.name").alias("node"))
        .agg(
            F.max(F.when(is_forward, label)).alias("ahead"),
            F.max(F.when(~is_forward, label)).alias("behind"),
        )
    )
