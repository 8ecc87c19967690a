"""Near-duplicate embedding detection using an IVF-PQ index and exact reranking.

Each distinct vector is assigned to one inverted list and probes the lists whose boundaries are
nearby, where it is compared with the members' product quantization (PQ) codes. Each code's
quantization error is known, so the triangle inequality prunes members that cannot match. Exact
cosine similarity is computed only for the remaining candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.llm.quantizer import (
    CODEWORDS,
    DISTANCE_BATCH_SIZE,
    ProductQuantizer,
    pad_or_truncate,
)
from sluice.llm.support import arrays
from sluice.llm.support.clusters import find_connected_components, build_spanning_edges
from sluice.llm.support.tasks import Batches, map_batches
from sluice.llm.support.tiles import compare_in_tiles
from sluice.operators.joins import lookup_join
from sluice.scratch import materialize_to_parquet
from sluice.sources.parquet import create_empty_df

TILE_ROWS = 4_096
SAMPLE_ROWS_PER_CENTROID = 32
# Allows for rounding error in single-precision distances.
ROUNDING_TOLERANCE = 1e-3

_INDEX_SCHEMA = "node long, copies long, vector {vector}, home int, code binary, error float, lists array<int>"
_MATCHES_SCHEMA = "node long, partners long, upstream long"


def find_near_duplicate_vectors(
    rows: DataFrame,
    threshold: float = 0.95,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    probe_sigmas: float = 4.0,
    sample_rows: int = 500_000,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate vectors and return (id, n_links, component_id, kept) for every row.

    Two rows match if their double-precision cosine similarity is at least ``threshold``.
    ``n_links`` counts a row's direct matches, ``component_id`` is the smallest id in its connected
    component, and ``kept`` is true if that is the row's own id. Duplicate rows match each other.
    A row has no matches if its id is null or its vector is null, empty, all zeros or contains a
    null or non-finite value. Vectors of different dimensions never match. Other columns are
    ignored, and empty input returns no rows.

    If two nearby vectors are in different lists, one is within half their distance of the boundary.
    Their separation across a given boundary is typically that distance divided by sqrt(dimension),
    and the probe margin allows for ``probe_sigmas`` times that. ``math.inf`` guarantees full
    recall. The quantizer is fitted on at most ``sample_rows`` vectors, which also caps the number
    of lists at ``sample_rows // 32``; indexing is not limited to the sample.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("The threshold must be a cosine")
    embeddings = rows.select(F.col(id_column).cast("long"), vector_column).toDF(
        "id", "vector"
    )
    distinct_vectors = materialize_to_parquet(
        embeddings.filter(_is_valid_embedding())
        .groupBy("vector")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    )
    matches = create_empty_df(rows.sparkSession, StructType.fromDDL(_MATCHES_SCHEMA))
    if quantizer := _fit_quantizer(distinct_vectors, sample_rows, seed):
        matches = materialize_to_parquet(
            _find_similarity_edges(distinct_vectors, quantizer, threshold, probe_sigmas)
        )
    clusters = (
        distinct_vectors.select("node", "copies", _hash_vector().alias("digest"))
        .join(
            matches.groupBy("node").agg(F.sum("partners").alias("partners")),
            "node",
            "left",
        )
        .join(
            find_connected_components(matches.select("node", "upstream").dropna()),
            "node",
            "left",
        )
    )
    # Salt the join key for invalid rows, since a shared null key would skew them into one task.
    salted_key = F.array(F.xxhash64("id"))
    keyed_rows = embeddings.select(
        "id",
        F.when(_is_valid_embedding(), _hash_vector())
        .otherwise(salted_key)
        .alias("digest"),
    )
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce(
        "partners", F.lit(0)
    )
    component = F.coalesce("component", "node", "id")
    return lookup_join(keyed_rows, clusters, "digest", "left").select(
        F.col("id").alias(id_column),
        n_links.alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    all_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.col("id").isNotNull() & all_finite & F.exists("vector", lambda x: x != 0)


def _hash_vector() -> Column:
    """Return a 128-bit hash of the vector for use as a join key."""
    return F.array(F.xxhash64("vector"), F.xxhash64(F.size("vector"), "vector"))


def _cosine_to_distance(threshold: float) -> float:
    """Convert a cosine similarity threshold to a maximum Euclidean distance for unit vectors."""
    return math.sqrt(2 - 2 * threshold) + ROUNDING_TOLERANCE


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize valid vectors of the same dimension in double precision."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _fit_quantizer(
    distinct_vectors: DataFrame, sample_rows: int, seed: int
) -> ProductQuantizer | None:
    """Fit a quantizer for the most common vector dimension, or return None for empty input."""
    dimension_counts = distinct_vectors.groupBy(
        F.size("vector").alias("length")
    ).count()
    most_common = dimension_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return None
    dimension, num_vectors = most_common
    num_lists = max(
        1, min(math.isqrt(num_vectors), sample_rows // SAMPLE_ROWS_PER_CENTROID)
    )
    sample_size = min(sample_rows, SAMPLE_ROWS_PER_CENTROID * max(num_lists, CODEWORDS))
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "node"), F.lit(num_vectors))
    candidates = distinct_vectors.filter(
        (F.size("vector") == dimension) & (sample_key < 2 * sample_size + 100)
    )
    sample = (
        candidates.orderBy(sample_key, "node")
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    return ProductQuantizer.fit(
        _normalize_vectors(sample["vector"].combine_chunks()), num_lists, seed
    )


def _find_similarity_edges(
    distinct_vectors: DataFrame,
    quantizer: ProductQuantizer,
    threshold: float,
    probe_sigmas: float,
) -> DataFrame:
    """Return ``_MATCHES_SCHEMA`` rows: partial match counts and each cluster's spanning edges."""
    margin = (
        _cosine_to_distance(threshold)
        / 2
        * min(1, probe_sigmas / math.sqrt(quantizer.width))
    )
    quantizer_bc = distinct_vectors.sparkSession.sparkContext.broadcast(quantizer)
    index = materialize_to_parquet(
        map_batches(
            distinct_vectors.select("node", "copies", "vector"),
            partial(_index_vectors, quantizer_bc, margin),
            _INDEX_SCHEMA.format(
                vector=distinct_vectors.schema["vector"].dataType.simpleString()
            ),
        )
    )
    # Offset the cell ids so that vectors of different dimensions use separate inverted lists.
    cell_offset = F.size("vector").cast("long") * len(quantizer.centres)
    probes = index.select(
        "node", "copies", "vector", "home", F.explode("lists").alias("cell")
    )
    return compare_in_tiles(
        index.withColumn("cell", cell_offset + F.col("home")),
        probes.withColumn("cell", cell_offset + F.col("cell")),
        partial(_compare_tile, quantizer_bc, threshold),
        _MATCHES_SCHEMA,
        TILE_ROWS,
    )


def _index_vectors(
    shared: Broadcast[ProductQuantizer], margin: float, batches: Batches
) -> Batches:
    """Add each vector's assigned list, PQ code, quantization error and lists to probe."""
    quantizer = shared.value
    for batch in batches:
        dimensions = batch["vector"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            dimension_batch = batch.filter(dimensions == dimension)
            weights = np.full(dimension_batch.num_rows, len(quantizer.centres))
            for row_slice in arrays.slice_by_weight(weights, DISTANCE_BATCH_SIZE):
                rows = dimension_batch[row_slice]
                vectors = pad_or_truncate(
                    _normalize_vectors(rows["vector"]), quantizer.width
                )
                assigned_lists, codes, errors = quantizer.encode(vectors)
                probe_mask = quantizer.lists_within(vectors, assigned_lists, margin)
                probed_lists = probe_mask.nonzero()[1].astype(np.int32)
                yield pa.record_batch(
                    {
                        **dict(zip(rows.column_names, rows.columns)),
                        "home": assigned_lists.astype(np.int32),
                        "code": pa.array(
                            [code.tobytes() for code in codes], pa.binary()
                        ),
                        "error": errors,
                        "lists": arrays.list_array(
                            probed_lists,
                            arrays.lengths_to_offsets(probe_mask.sum(axis=1)),
                        ),
                    }
                )


def _compare_tile(
    shared: Broadcast[ProductQuantizer],
    threshold: float,
    members: pa.RecordBatch,
    probes: pa.RecordBatch,
) -> Batches:
    """Reduce a tile's matches to counts and spanning edges, at most two rows per vector."""
    nodes, copies = (
        np.concatenate([members[name], probes[name]]) for name in ("node", "copies")
    )
    match_counts = np.zeros_like(copies)
    spanning_forest = np.zeros((2, 0), np.int64)
    for member_idx, probe_idx in _links(shared.value, threshold, members, probes):
        endpoints = np.stack([member_idx, members.num_rows + probe_idx])
        np.add.at(match_counts, endpoints, copies[endpoints[::-1]])
        spanning_forest = np.stack(
            build_spanning_edges(*np.hstack([spanning_forest, nodes[endpoints]]))
        )
    counts = pa.table({"node": nodes, "partners": match_counts}).filter(
        match_counts > 0
    )
    edges = pa.table({"node": spanning_forest[0], "upstream": spanning_forest[1]})
    yield from pa.concat_tables([counts, edges], promote_options="default").to_batches()


def _links(
    quantizer: ProductQuantizer,
    threshold: float,
    members: pa.RecordBatch,
    probes: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Filter pairs by PQ distance and rerank by exact cosine similarity, in bounded batches."""
    list_id = members["home"][0].as_py()
    codes = arrays.flatten_bytes(members["code"])[0].reshape(members.num_rows, -1)
    max_squared_distances = np.square(
        _cosine_to_distance(threshold) + members["error"].to_numpy()
    )[:, None]
    vectors = _normalize_vectors(members["vector"])
    queries = _normalize_vectors(probes["vector"])
    cost_per_query = max(members.num_rows, CODEWORDS * codes.shape[1])
    for query_slice in arrays.slice_by_weight(
        np.full(probes.num_rows, cost_per_query), DISTANCE_BATCH_SIZE // 4
    ):
        distances = quantizer.code_distances(
            pad_or_truncate(queries[query_slice], quantizer.width), list_id, codes
        )
        pairs = np.argwhere(distances <= max_squared_distances) + [0, query_slice.start]
        pairs = pairs[
            _is_canonical_pair(members, probes, pairs, len(quantizer.centres))
        ]
        for pair_slice in arrays.slice_by_weight(
            np.full(len(pairs), vectors.shape[1]), DISTANCE_BATCH_SIZE
        ):
            member_idx, probe_idx = pairs[pair_slice].T
            is_match = (
                np.einsum("ij,ij->i", vectors[member_idx], queries[probe_idx])
                >= threshold
            )
            yield member_idx[is_match], probe_idx[is_match]


def _is_canonical_pair(
    members: pa.RecordBatch, probes: pa.RecordBatch, pairs: np.ndarray, lists: int
) -> np.ndarray:
    """Return a mask that deduplicates symmetric pairs.

    Two vectors that probe each other's lists are paired twice. Keep the pair in which the probe
    has the smaller id.
    """
    member_idx, probe_idx = pairs.T
    probed_lists, offsets = arrays.flatten_values(members["lists"])
    member_list_keys = arrays.parent_indices(np.diff(offsets)) * lists + probed_lists
    is_mutual = np.isin(
        member_idx * lists + probes["home"].to_numpy()[probe_idx], member_list_keys
    )
    return ~is_mutual | (
        probes["node"].to_numpy()[probe_idx] < members["node"].to_numpy()[member_idx]
    )
