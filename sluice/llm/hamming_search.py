"""Exact k-nearest-neighbour search on binary codes with multi-index hashing (Norouzi et al., 2012).

Each code is split into m separately indexed segments. Two codes that differ in more than r bits in
every segment differ in at least m * (r + 1) bits overall, so searching all segments to radius r
finds every code below that Hamming distance. Each Spark job increases the radius, and a query is
complete as soon as its k-th verified distance is below that bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.support import arrays
from sluice.llm.support.tasks import Batches, apply_arrow_udf
from sluice.llm.support.tiles import compare_in_tiles
from sluice.operators.joins import lookup_join, union_all
from sluice.scratch import materialize_to_parquet

# The low bits of a segment value index a per-task lookup table; the high bits select the task.
SLOT_BITS = 14
MAX_SEGMENT_BITS = 32
TILE_ROWS = 1 << 16
CANDIDATE_BATCH_SIZE = 1 << 19

_NEIGHBOURS_SCHEMA = "array<struct<distance:int,id:long>>"


def binarize_vector(vector: Column | str) -> Column:
    """Encode a vector as one bit per component (1 if positive), padded to whole bytes.

    Null and NaN components become zero bits. A null vector becomes an empty code.
    """

    def pack_sign_bits(vectors: pa.Array) -> pa.Array:
        values, offsets = arrays.flatten_values(vectors)
        lengths = np.diff(offsets)
        byte_offsets = arrays.lengths_to_offsets((lengths + 7) // 8)
        bits = np.zeros(8 * byte_offsets[-1], bool)
        bits[arrays.concat_ranges(8 * byte_offsets[:-1], lengths)] = values > 0
        return arrays.binary_array(np.packbits(bits), byte_offsets)

    return apply_arrow_udf(pack_sign_bits, "binary", vector)


def find_nearest_codes(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    id_column: str = "vec_id",
    code_column: str = "code",
    exclude_self: bool = True,
) -> DataFrame:
    """Return each query's exact ``k`` nearest rows as (query_id, rank, neighbour_id, distance).

    Both inputs need an integer id and a binary code; other columns are ignored. Ties are broken by
    ascending id. ``exclude_self`` excludes the row with the same id and code as the query.
    Both inputs are deduplicated, and records with a null id or a null or empty code are dropped.
    Only codes of equal length are compared, and a query returns fewer than ``k`` rows only if there
    are too few such codes. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    search_k = k + exclude_self

    def select_valid_codes(df: DataFrame) -> DataFrame:
        selected_df = df.select(F.col(id_column).cast("long"), code_column).toDF(
            "id", "code"
        )
        return selected_df.filter(
            F.col("id").isNotNull() & (F.length("code") > 0)
        ).distinct()

    # Ties are broken by id, so only the smallest ids for each code need to be indexed.
    id_rank = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    index_df = materialize_to_parquet(
        select_valid_codes(rows)
        .withColumn("place", id_rank)
        .filter(F.col("place") <= search_k)
        .drop("place")
    )
    valid_queries_df = materialize_to_parquet(select_valid_codes(queries))
    result_dfs = [
        valid_queries_df.select(
            "code", F.array().cast(_NEIGHBOURS_SCHEMA).alias("nearest")
        ).limit(0)
    ]
    for code_bytes, row_count in index_df.groupBy(F.length("code")).count().collect():
        matches_length = F.length("code") == code_bytes
        codes_df = valid_queries_df.filter(matches_length).select("code").distinct()
        segments = SegmentLayout.for_index(8 * code_bytes, row_count)
        result_dfs += _search_by_radius(
            index_df.filter(matches_length),
            codes_df,
            segments,
            min(search_k, row_count),
        )

    def is_not_self(neighbour: Column) -> Column:
        return (neighbour["id"] != F.col("id")) | (neighbour["distance"] > 0)

    neighbours = F.filter("nearest", is_not_self) if exclude_self else F.col("nearest")
    return (
        lookup_join(valid_queries_df, union_all(result_dfs), "code")
        .select("id", F.posexplode(F.slice(neighbours, 1, k)).alias("place", "found"))
        .select(
            F.col("id").alias("query_id"),
            (F.col("place") + 1).alias("rank"),
            F.col("found.id").alias("neighbour_id"),
            "found.distance",
        )
    )


@dataclass(frozen=True)
class SegmentLayout:
    """Bit widths of a code's segments, aligned to hexadecimal digit boundaries."""

    widths: tuple[int, ...]

    @classmethod
    def for_index(cls, bits: int, rows: int) -> SegmentLayout:
        """Size segments to have about one possible value per row, which keeps buckets small."""
        target_width = min(max(math.log2(rows), 4), MAX_SEGMENT_BITS)
        num_segments = max(
            round(bits / target_width), math.ceil(bits / MAX_SEGMENT_BITS)
        )
        boundaries = [bits // 4 * i // num_segments for i in range(num_segments + 1)]
        return cls(tuple(4 * (end - start) for start, end in pairwise(boundaries)))

    def split(self, codes_df: DataFrame) -> DataFrame:
        """Explode each code into one row per ``segment`` with its ``cell`` and ``slot``."""
        bit_offsets = arrays.lengths_to_offsets(np.array(self.widths)).tolist()
        values = (
            F.conv(F.substring(F.hex("code"), start // 4 + 1, width // 4), 16, 10).cast(
                "long"
            )
            for start, width in zip(bit_offsets, self.widths)
        )
        cell_offset = F.shiftleft(F.col("segment").cast("long"), MAX_SEGMENT_BITS)
        return codes_df.select(
            "*", F.posexplode(F.array(*values)).alias("segment", "value")
        ).select(
            *codes_df.columns,
            "segment",
            (cell_offset + F.shiftright("value", SLOT_BITS)).alias("cell"),
            (F.col("value") % (1 << SLOT_BITS)).cast("int").alias("slot"),
        )

    def probes(self, queries: DataFrame, radius: int) -> DataFrame:
        """Emit a probe per query and cell within ``radius``; ``spent`` counts flipped cell bits."""
        width = F.lit(list(self.widths))[F.col("segment")]
        flip_masks = F.coalesce(
            *(
                F.when(
                    width == bits,
                    _long_array_literal(
                        _generate_flip_masks(bits - SLOT_BITS, 0, radius)
                    ),
                )
                for bits in set(self.widths)
            )
        )
        return (
            self.split(queries)
            .withColumn("move", F.explode(flip_masks))
            .select(
                *queries.columns,
                "slot",
                F.col("cell").bitwiseXOR(F.col("move")).alias("cell"),
                F.bit_count("move").alias("spent"),
            )
        )


def _generate_flip_masks(bits: int, min_flips: int, max_flips: int) -> list[int]:
    """Return all masks below ``2 ** bits`` with ``min_flips`` to ``max_flips`` bits set."""
    bit_masks = [1 << bit for bit in range(bits)]
    flip_counts = range(max(min_flips, 0), max_flips + 1)
    return [sum(subset) for n in flip_counts for subset in combinations(bit_masks, n)]


def _long_array_literal(values: list[int]) -> Column:
    """Build an array literal that is a single query plan node regardless of its length."""
    return F.from_json(F.lit(str(values)), "array<long>")


def _search_by_radius(
    index_df: DataFrame, codes_df: DataFrame, segments: SegmentLayout, k: int
) -> list[DataFrame]:
    """Return (code, nearest) for all codes, one DataFrame per radius. Requires >= k index rows."""
    members = segments.split(index_df)
    pending_df = codes_df.withColumn("nearest", F.array().cast(_NEIGHBOURS_SCHEMA))
    kth_distance = F.coalesce(
        F.get("nearest", k - 1)["distance"], F.lit(sum(segments.widths))
    )
    distance_window = Window.partitionBy("code").orderBy("distance", "id")
    result_dfs = []
    for radius in count(1):
        searched_radius = radius - 1 if result_dfs else -1
        candidates_df = compare_in_tiles(
            members,
            segments.probes(
                pending_df.select("code", kth_distance.alias("bound")), radius
            ),
            partial(
                _verify_candidates, segments, range(searched_radius + 1, radius + 1), k
            ),
            "code binary, distance int, id long",
            TILE_ROWS,
        )
        previous_top_k_df = pending_df.select("code", F.inline("nearest"))
        top_k_df = (
            union_all([candidates_df, previous_top_k_df])
            .withColumn("place", F.dense_rank().over(distance_window))
            .filter(F.col("place") <= k)
            .groupBy("code")
            .agg(
                F.array_sort(F.collect_set(F.struct("distance", "id"))).alias("nearest")
            )
        )
        state_df = materialize_to_parquet(
            pending_df.select("code").join(top_k_df, "code", "left")
        )
        is_complete = kth_distance < len(segments.widths) * (radius + 1)
        result_dfs.append(state_df.filter(is_complete))
        pending_df = state_df.filter(~is_complete)
        if pending_df.isEmpty():
            return result_dfs


def _verify_candidates(
    segments: SegmentLayout,
    radii: range,
    k: int,
    members: pa.RecordBatch,
    probes: pa.RecordBatch,
) -> Batches:
    """Scan the slots at ``radii`` from each probe and yield its top ``k`` candidates per batch."""
    slot_bits = min(segments.widths[members["segment"][0].as_py()], SLOT_BITS)
    members = members.sort_by("slot")
    slot_sizes = np.bincount(members["slot"].to_numpy(), minlength=1 << slot_bits)
    slot_offsets = arrays.lengths_to_offsets(slot_sizes)
    ids = members["id"].to_numpy()
    bounds = probes["bound"].to_numpy()
    member_words = _words(members["code"])
    probe_words = _words(probes["code"])
    for probe_indices, slots in _iter_probe_slots(probes, slot_bits, radii):
        for batch in arrays.slice_by_weight(slot_sizes[slots], CANDIDATE_BATCH_SIZE):
            bucket_sizes = slot_sizes[slots[batch]]
            probe_idx = np.repeat(probe_indices[batch], bucket_sizes)
            member_idx = arrays.concat_ranges(slot_offsets[slots[batch]], bucket_sizes)
            distances = np.zeros(len(probe_idx), np.int32)
            for member_word, probe_word in zip(member_words, probe_words):
                distances += np.bitwise_count(
                    member_word[member_idx] ^ probe_word[probe_idx]
                )
            hits = np.flatnonzero(distances <= bounds[probe_idx])
            hits = hits[
                np.lexsort((ids[member_idx[hits]], distances[hits], probe_idx[hits]))
            ]
            top_k = hits[arrays.concat_ranges(0, np.bincount(probe_idx[hits])) < k]
            yield pa.record_batch(
                {
                    "code": probes["code"].take(probe_idx[top_k]),
                    "distance": distances[top_k],
                    "id": ids[member_idx[top_k]],
                }
            )


def _iter_probe_slots(
    probes: pa.RecordBatch, slot_bits: int, radii: range
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (probe indices, slots to scan) as parallel arrays in batches of bounded size."""
    base_slots = probes["slot"].to_numpy()
    cell_distances = probes["spent"].to_numpy()
    for distance in np.unique(cell_distances).tolist():
        masks = np.array(
            _generate_flip_masks(slot_bits, radii[0] - distance, radii[-1] - distance),
            np.int32,
        )
        probe_indices = np.flatnonzero(cell_distances == distance)
        for batch in arrays.slice_by_weight(
            np.full(len(probe_indices), len(masks)), CANDIDATE_BATCH_SIZE
        ):
            slots = base_slots[probe_indices[batch], None] ^ masks
            yield np.repeat(probe_indices[batch], len(masks)), slots.ravel()


def _words(codes: pa.Array) -> np.ndarray:
    """Convert equal-length codes to a uint64 matrix with a row per word and a column per code."""
    data = arrays.flatten_bytes(codes)[0].reshape(len(codes), -1)
    return np.pad(data, [(0, 0), (0, -data.shape[1] % 8)]).view(np.uint64).T.copy()
