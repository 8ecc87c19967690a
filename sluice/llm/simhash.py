"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking (Manku et al., 2007).

When fingerprints are split into b blocks, any two within Hamming distance d match on at least
b - d blocks. Joining on every combination of b - d blocks therefore finds all near-duplicate pairs.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.support import arrays
from sluice.llm.support.clusters import (
    EDGE_SCHEMA,
    find_connected_components,
    build_spanning_edges,
)
from sluice.llm.support.tasks import Batches, apply_arrow_udf, map_batches
from sluice.operators.joins import lookup_join
from sluice.scratch import materialize_to_parquet

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_BATCH_SIZE = 1 << 15
PAIR_BATCH_SIZE = 1 << 20
# Buckets are salted into parts of about this many rows. Each pair of parts is compared separately.
PART_ROWS = 1_000
# The block count grows while the expected bucket size for random fingerprints exceeds this value.
BUCKET_ROWS = 32
MAX_TABLES = 256


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    The text is lowercased (ASCII only) and split on ASCII whitespace. A bit is set if it is set
    in the XXH64 hash of more than half of the shingles. A text with fewer than ``shingle_words``
    words is treated as a single shingle. Null or blank text hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def compute(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array([_simhash(text, shingle_words) for text in encoded], pa.int64())

    return apply_arrow_udf(compute, "long", text)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Group near-duplicate documents and return (id, fingerprint, component_id) for every row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the minimum id in the connected component. Null and empty texts have
    fingerprint zero and are matched like any other. Duplicate rows are preserved.

    A row with a null id is assigned to its fingerprint's component but never determines the
    ``component_id``, which is null if no row with that fingerprint has an id. Different texts that
    share an id are grouped by their own fingerprints, except that fingerprints with the same
    minimum id are merged into one component.

    Texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    fingerprints_df = documents.select(
        id_column, fingerprint(text_column, shingle_words)
    )
    groups_df = group_fingerprints(
        materialize_to_parquet(fingerprints_df.toDF("id", "fingerprint")), max_distance
    )
    return groups_df.withColumnRenamed("id", id_column)


def group_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Add ``component_id`` to (id, fingerprint) rows, comparing only distinct fingerprints."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    distinct_df = materialize_to_parquet(
        fingerprints_df.groupBy("fingerprint")
        .agg(F.min("id").cast("long").alias("node"))
        .dropna()
    )
    candidates_df = _bucket_candidates(
        distinct_df, build_block_masks(max_distance, distinct_df.count())
    )
    edges_df = materialize_to_parquet(
        map_batches(
            candidates_df, partial(_verify_candidates, max_distance), EDGE_SCHEMA
        )
    )
    groups_df = distinct_df.join(
        find_connected_components(edges_df), "node", "left"
    ).select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return lookup_join(fingerprints_df, groups_df, "fingerprint", "left").select(
        "id", "fingerprint", "component_id"
    )


def build_block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Build bit masks such that fingerprints within ``max_distance`` match under at least one.

    Using more blocks produces more masks, but each is more selective. At distance 3 there are
    4 masks of 16 bits for a million fingerprints, and 20 masks of 32 bits for ten billion.
    """
    num_blocks = max_distance + 1
    while (
        num_fingerprints
        > BUCKET_ROWS
        * 2 ** (FINGERPRINT_BITS * (num_blocks - max_distance) / num_blocks)
        and math.comb(num_blocks + 1, max_distance) <= MAX_TABLES
        and num_blocks < FINGERPRINT_BITS
    ):
        num_blocks += 1
    bounds = [FINGERPRINT_BITS * block // num_blocks for block in range(num_blocks + 1)]
    block_masks = [(1 << end) - (1 << start) for start, end in pairwise(bounds)]
    masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _bucket_candidates(distinct_df: DataFrame, masks: list[int]) -> DataFrame:
    """Return bounded-size (left, right) candidate lists whose fingerprints match under one mask."""
    bucket_keys = ["mask", "block"]
    blocks = F.array(*(F.col("fingerprint").bitwiseAND(mask) for mask in masks))
    entries_df = distinct_df.select(
        F.struct("*").alias("entry"), F.posexplode(blocks).alias(*bucket_keys)
    )
    candidate_buckets_df = (
        entries_df.groupBy(*bucket_keys)
        .count()
        .filter(F.col("count") > 1)
        .select(*bucket_keys, F.ceil(F.col("count") / PART_ROWS).alias("parts"))
    )
    parts_df = (
        lookup_join(entries_df, candidate_buckets_df, bucket_keys)
        .groupBy(
            *bucket_keys,
            "parts",
            F.pmod(F.xxhash64("entry"), F.col("parts")).alias("part"),
        )
        .agg(F.collect_list("entry").alias("entries"))
    )

    def build_join_side(side: str, other_side: str, other_parts: Column) -> DataFrame:
        return parts_df.select(
            *bucket_keys,
            F.col("entries").alias(side),
            F.col("part").alias(f"{side}_part"),
            F.explode(other_parts).alias(f"{other_side}_part"),
        )

    left_df = build_join_side(
        "left", "right", F.sequence(F.col("part"), F.col("parts") - 1)
    )
    right_df = build_join_side("right", "left", F.sequence(F.lit(0), F.col("part")))
    return left_df.join(right_df, [*bucket_keys, "left_part", "right_part"]).select(
        "left", "right"
    )


def _verify_candidates(max_distance: int, batches: Batches) -> Batches:
    """Filter candidate pairs by Hamming distance and yield spanning edges for the matches."""
    for batch in batches:
        left_fingerprints, left_nodes, left_sizes = _flatten_entries(batch["left"])
        right_fingerprints, right_nodes, right_sizes = _flatten_entries(batch["right"])
        pair_counts = np.repeat(right_sizes, left_sizes)
        right_starts = np.repeat(
            arrays.lengths_to_offsets(right_sizes)[:-1], left_sizes
        )
        for chunk in arrays.slice_by_weight(pair_counts, PAIR_BATCH_SIZE):
            left_idx = chunk.start + arrays.parent_indices(pair_counts[chunk])
            right_idx = arrays.concat_ranges(right_starts[chunk], pair_counts[chunk])
            is_match = (
                np.bitwise_count(
                    left_fingerprints[left_idx] ^ right_fingerprints[right_idx]
                )
                <= max_distance
            )
            node, upstream = build_spanning_edges(
                left_nodes[left_idx[is_match]], right_nodes[right_idx[is_match]]
            )
            yield pa.record_batch({"node": node, "upstream": upstream})


def _flatten_entries(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    entries = lists.flatten()
    fingerprints = entries.field("fingerprint").to_numpy().view(np.uint64)
    return (
        fingerprints,
        entries.field("node").to_numpy(),
        lists.value_lengths().to_numpy(),
    )
