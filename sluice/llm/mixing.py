"""Mix possibly overlapping sources to target weights by sampling and repeating whole documents.

Spark aggregates document sizes by pattern, the set of sources a document belongs to. A min-cost
flow over this small aggregate determines how many words each pattern allocates to each source.
A pattern's documents are then put in a seeded order that is reused on every pass, and its sources
are assigned consecutive ranges of that order.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, cycle

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.quotas import (
    Pattern,
    Source,
    compute_capped_targets,
    solve_min_cost_flow,
)
from sluice.llm.support.columns import unnest_columns, nest_columns
from sluice.llm.support.prefix_sums import with_offset
from sluice.llm.support.tasks import Batches, map_batches
from sluice.operators.joins import lookup_join
from sluice.scratch import materialize_to_parquet

MAX_PATTERNS = 200_000
# Approximate number of a pattern's documents in each allocation chunk (the "lot" column).
LOT_DOCUMENTS = 1_024
LOTS_PER_BAND = 4_096
# When a quota ends inside a chunk, sizes are quantized to leave about this many subset sums.
MAX_SUBSET_SUMS = 1 << 19

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class MixResult:
    """The result of :func:`mix_sources`.

    ``documents`` holds the input rows plus ``copies`` and ``counted_for``, the source whose quota
    each copy counts toward. ``sources`` has the columns source, source_size, target and routed.
    ``routed`` falls short of the target only when sources compete for the same documents.
    """

    documents: DataFrame
    sources: DataFrame

    def repeated(self) -> DataFrame:
        """Return the mixed corpus, exploded to one row per copy with its assigned source."""
        return self.documents.withColumn("counted_for", F.explode("counted_for")).drop(
            "copies"
        )


def word_count(text: Column | str) -> Column:
    """Count tokens separated by ASCII whitespace, returning zero for null."""
    num_words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(num_words, F.lit(0)).cast("long")


def round_robin_weights(*weights: float) -> Weights:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def mix_sources(
    documents: DataFrame,
    sources: Column,
    size: Column,
    weights: Weights,
    *,
    id_column: str = "doc_id",
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> MixResult:
    """Sample ``scale`` times the total size, drawing from each source in proportion to its weight.

    ``sources`` is the array of source names for a document, where null is a valid name. Each target
    is capped at ``max_copies`` times the source's size and the excess is redistributed to the other
    sources. Sources without a weight get no allocation. No document is sampled more than
    ``max_copies`` times, and copy counts within a pattern differ by at most one.

    Sampling depends only on ids and ``seed``, not on row order or partitioning. Rows with the same
    id (including null) and sources are all counted and are sampled together. Rows with no sources,
    or with a null or non-positive size, get zero copies. Existing ``copies`` and ``counted_for``
    columns are overwritten. More than ``MAX_PATTERNS`` distinct source sets raise ``ValueError``.
    Empty input produces an empty mix. Documents are never split, regardless of size.
    """
    spark = documents.sparkSession
    source_names = F.coalesce(sources.cast("array<string>"), F.array())
    join_keys = {
        "pattern": F.to_json(F.array_sort(F.array_distinct(source_names))),
        "draw": F.xxhash64(F.lit(seed), id_column),
    }
    doc_sizes_df = materialize_to_parquet(
        nest_columns(
            documents, **join_keys, size=F.greatest(size.cast("long"), F.lit(0))
        )
        .groupBy(*join_keys)
        .agg(F.sum("size").alias("size"))
    )
    totals = _collect_pattern_totals(doc_sizes_df)
    patterns = {key: tuple(json.loads(key)) for key in totals["pattern"].to_pylist()}
    pattern_sizes = dict(zip(patterns.values(), totals["size"].to_pylist()))
    flow, summary = _plan_allocation(pattern_sizes, weights, scale, max_copies)
    plan = {
        key: (pattern_sizes[pattern], flow[pattern])
        for key, pattern in patterns.items()
    }

    chunks_df = (
        doc_sizes_df.filter(F.col("size") > 0)
        .join(
            F.broadcast(spark.createDataFrame(totals.drop_columns("size"))), "pattern"
        )
        .groupBy("pattern", F.pmod("draw", F.col("lots")).alias("lot"))
        .agg(
            F.sum("size").alias("size"),
            F.sort_array(F.collect_list(F.struct("draw", "size"))).alias("units"),
        )
    )
    band = F.call_function("div", F.col("lot"), F.lit(LOTS_PER_BAND))
    offsets_df = with_offset(chunks_df.drop("units"), ["pattern"], band, "lot", "size")
    assignments_df = map_batches(
        chunks_df.drop("size").join(offsets_df, ["pattern", "lot"]),
        partial(_allocate_chunks, spark.sparkContext.broadcast(plan)),
        "pattern string, draw long, counted_for array<string>",
    )
    assigned_sources = F.coalesce("counted_for", F.array())
    joined_df = lookup_join(
        nest_columns(documents, **join_keys), assignments_df, list(join_keys), "left"
    )
    return MixResult(
        unnest_columns(
            joined_df, copies=F.size(assigned_sources), counted_for=assigned_sources
        ),
        spark.createDataFrame(summary),
    )


def _collect_pattern_totals(doc_sizes_df: DataFrame) -> pa.Table:
    totals_df = doc_sizes_df.groupBy("pattern").agg(
        F.sum("size").alias("size"), F.ceil(F.count("*") / LOT_DOCUMENTS).alias("lots")
    )
    totals = totals_df.limit(MAX_PATTERNS + 1).toArrow()
    if totals.num_rows > MAX_PATTERNS:
        raise ValueError(
            f"The documents have over {MAX_PATTERNS} different sets of sources"
        )
    return totals.sort_by("pattern")


def _plan_allocation(
    pattern_sizes: Mapping[Pattern, int],
    weights: Weights,
    scale: float,
    max_copies: int,
) -> tuple[dict[Pattern, dict[Source, int]], pa.Table]:
    """Return the flow from patterns to sources and the summary table for ``MixResult.sources``."""
    source_sizes, allocated = Counter(), Counter()
    for pattern, size in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    source_weights = weights(names) if callable(weights) else weights
    if scale < 0 or max_copies < 1 or min(source_weights.values(), default=0) < 0:
        raise ValueError(
            "Weights and scale must not be negative, and max_copies at least 1"
        )
    targets = compute_capped_targets(
        {name: max_copies * source_sizes[name] for name in names},
        {name: source_weights.get(name, 0) for name in names},
        scale * sum(size for pattern, size in pattern_sizes.items() if pattern),
    )
    flow = solve_min_cost_flow(
        pattern_sizes, {name: round(targets[name]) for name in names}, max_copies
    )
    for quotas in flow.values():
        allocated.update(quotas)
    return flow, pa.table(
        {
            "source": pa.array(names, pa.string()),
            "source_size": pa.array([source_sizes[name] for name in names], pa.int64()),
            "target": pa.array([targets[name] for name in names], pa.float64()),
            "routed": pa.array([allocated[name] for name in names], pa.int64()),
        }
    )


def _allocate_chunks(plan: Broadcast[dict], batches: Batches) -> Batches:
    for batch in batches:
        for pattern, offset, docs in zip(
            batch["pattern"], batch["offset"], batch["units"]
        ):
            pattern_size, quotas = plan.value[pattern.as_py()]
            sizes = docs.values.field("size").to_pylist()
            assigned_sources = [[] for _ in sizes]
            for start in range(offset.as_py(), sum(quotas.values()), pattern_size):
                for doc_index, source in _assign_documents(
                    sizes, _get_quotas_in_range(quotas, start, start + sum(sizes))
                ).items():
                    assigned_sources[doc_index].append(source)
            yield pa.record_batch(
                {
                    "pattern": pa.repeat(pattern, len(sizes)),
                    "draw": docs.values.field("draw"),
                    "counted_for": pa.array(assigned_sources, pa.list_(pa.string())),
                }
            )


def _get_quotas_in_range(
    quotas: Mapping[Source, int], start: int, end: int
) -> dict[Source, int]:
    """Return each quota's overlap with ``[start, end)``, treating quotas as consecutive ranges."""
    overlaps = {
        source: min(end, quota_end) - max(start, quota_end - num_words)
        for (source, num_words), quota_end in zip(
            quotas.items(), accumulate(quotas.values())
        )
    }
    return {
        source: num_words for source, num_words in overlaps.items() if num_words > 0
    }


def _assign_documents(
    sizes: Sequence[int], quotas: Mapping[Source, int]
) -> dict[int, Source]:
    """Assign a chunk's documents to sources.

    If this pass consumes the whole chunk, the last source gets all remaining documents.
    """
    unassigned = dict(enumerate(sizes))
    assignments = {}
    uses_full_chunk = sum(quotas.values()) == sum(sizes)
    for position, (source, quota) in enumerate(quotas.items(), start=1):
        takes_remainder = uses_full_chunk and position == len(quotas)
        for doc_index in (
            list(unassigned)
            if takes_remainder
            else _find_closest_subset(unassigned, quota)
        ):
            assignments[doc_index] = source
            del unassigned[doc_index]
    return assignments


def _find_closest_subset(sizes: Mapping[int, int], target: int) -> list[int]:
    """Return the subset whose sum is closest to ``target``, preferring earlier documents."""
    granularity = 1 + sum(sizes.values()) // MAX_SUBSET_SUMS
    weights = [max(1, round(size / granularity)) for size in sizes.values()]
    # Bit n of entry i is set if some subset of the documents from position i on has weight n.
    subset_sums = [
        *accumulate(reversed(weights), lambda bits, w: bits | bits << w, initial=1)
    ][::-1]
    reachable_sums = (
        n for n, bit in enumerate(reversed(f"{subset_sums[0]:b}")) if bit == "1"
    )
    remaining = min(reachable_sums, key=lambda n: abs(n * granularity - target))
    selected = []
    for doc_index, weight, suffix_bitset in zip(sizes, weights, subset_sums[1:]):
        if weight <= remaining and suffix_bitset >> (remaining - weight) & 1:
            selected.append(doc_index)
            remaining -= weight
    return selected
