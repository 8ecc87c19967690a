"""Connected components over integer node ids, each identified by its minimum id."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sluice.llm.support.tasks import Batches, map_batches
from sluice.operators.components import is_star_forest, large_star
from sluice.scratch import release_scratch_files, materialize_to_parquet

EDGE_SCHEMA = "node long, upstream long"
LINKS_PER_TASK = 1_000_000


def build_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to one per non-root node, pointing to the minimum id in its component."""
    ids, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(ids))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = parent != np.arange(len(ids))
    return ids[is_non_root], ids[parent[is_non_root]]


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (node, component) for every node except the root (minimum id) of each component.

    ``edges_df`` must have ``EDGE_SCHEMA`` and consist of :func:`build_spanning_edges` output, so
    that ``node`` is not skewed. Each iteration contracts edges within bounded-size partitions,
    then shortens cross-partition paths with a join. A root may have any number of incoming edges,
    so those are never collected into a single task.
    """
    previous_df = edges_df
    while True:
        num_partitions = max(1, math.ceil(previous_df.count() / LINKS_PER_TASK))
        forest_df = materialize_to_parquet(
            map_batches(
                edges_df.repartition(num_partitions, "node"),
                _contract_edges,
                EDGE_SCHEMA,
            )
        )
        if previous_df is not edges_df:
            release_scratch_files(previous_df)
        if is_star_forest(forest_df):
            return forest_df.withColumnRenamed("upstream", "component")
        previous_df = forest_df
        edges_df = large_star(forest_df)


def _contract_edges(batches: Batches) -> Batches:
    if partition_batches := list(batches):
        edges = pa.Table.from_batches(partition_batches)
        node, upstream = build_spanning_edges(
            edges["node"].to_numpy(), edges["upstream"].to_numpy()
        )
        yield pa.record_batch({"node": node, "upstream": upstream})
