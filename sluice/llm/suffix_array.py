"""Distributed suffix array construction and repeat detection over multiple symbol sequences.

The input has one row per symbol, with columns ``position`` (consecutive within a sequence),
``symbol`` and ``left`` (the number of symbols remaining in the sequence, including this one). Each
row represents the suffix starting at that position. Each sequence must fit in a single task, but
symbol frequencies may be arbitrarily skewed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sluice.llm.support.prefix_sums import with_offset
from sluice.llm.support.tasks import configure_session
from sluice.operators.joins import lookup_join, union_all
from sluice.scratch import release_scratch_files, materialize_to_parquet
from sluice.session import get_shuffle_partitions

# Bounds on the target number of suffixes per task.
MIN_TASK_ROWS = 256
MAX_TASK_ROWS = 500_000

_END_OF_SEQUENCE = -1
_MATCHES_SCHEMA = (
    "rank long, head long, position long, lcp int, length int, unsettled boolean"
)


def find_maximal_repeats(symbols_df: DataFrame) -> DataFrame:
    """Return (position, length) for each span that also occurs at an earlier position.

    Spans contained in a longer repeat are excluded. A span may overlap its earlier occurrence.
    """
    num_symbols = symbols_df.count()
    rows_per_partition = num_symbols // get_shuffle_partitions(symbols_df.sparkSession)
    task_rows = min(max(rows_per_partition, MIN_TASK_ROWS), MAX_TASK_ROWS)
    suffixes_df = sort_suffixes(symbols_df, num_symbols, task_rows)
    # Deduplicate identical suffixes into one suffix array entry, keeping the earliest position.
    entries_df = materialize_to_parquet(
        suffixes_df.groupBy("rank", "size", "head", "left", "depth").agg(
            F.min("position").alias("position")
        )
    )
    duplicates_df = suffixes_df.join(entries_df, "position", "left_anti")
    entry_matches_df = _find_longest_earlier_matches(
        compute_lcp_array(entries_df, suffixes_df), task_rows
    )
    matches_df = entry_matches_df.filter(F.col("length") > 0).union(
        duplicates_df.select("position", "left")
    )
    return (
        matches_df.groupBy((F.col("position") + F.col("length")).alias("end"))
        .agg(F.min("position").alias("position"), F.max("length").alias("length"))
        .drop("end")
    )


def _integer_divide(column: str, divisor: int) -> Column:
    return F.call_function("div", F.col(column), F.lit(divisor))


def _sequence_window() -> WindowSpec:
    return Window.partitionBy(F.col("position") + F.col("left"))


def sort_suffixes(symbols_df: DataFrame, num_symbols: int, task_rows: int) -> DataFrame:
    """Rank suffixes by prefix doubling (Manber and Myers, 1993).

    Returns (position, left, head, rank, size, depth). ``rank`` is the number of smaller suffixes
    and ``size`` the number of equal ones. ``head`` is the first symbol's rank in an arbitrary
    symbol order, and ``depth`` is the prefix length at which the rank became final.

    Each iteration breaks ties using the rank of the suffix that follows the sorted prefix, which
    doubles the prefix length. Sequences with no remaining ties are skipped in later iterations.
    """
    band_rows = math.isqrt(num_symbols) + 1
    symbol_ranks_df = with_offset(
        symbols_df.groupBy("symbol").agg(
            F.count("*").alias("size"), F.max("left").alias("longest")
        ),
        [],
        F.pmod(F.xxhash64("symbol"), F.lit(band_rows)),
        "symbol",
        "size",
    )
    ranked_df = lookup_join(symbols_df, symbol_ranks_df, "symbol").withColumns(
        {
            "head": F.col("offset"),
            "rank": F.col("offset"),
            "depth": F.lit(1),
            "busy": F.lit(True),
        }
    )
    columns = ["position", "left", "head", "rank", "size", "depth"]
    is_tied = (F.col("size") > 1) & (F.col("longest") > F.col("depth"))
    iteration_dfs, depth = [], 1
    while True:
        iteration_dfs.append(
            materialize_to_parquet(ranked_df.select(*columns, "longest", "busy"))
        )
        max_tie_size = iteration_dfs[-1].filter(is_tied).agg(F.max("size")).first()[0]
        if max_tie_size is None:
            break
        position_window = _sequence_window().orderBy("position")
        full_window = position_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        rank_pairs_df = (
            iteration_dfs[-1]
            .filter("busy")
            .withColumns(
                {
                    "next": F.lead("rank", depth, _END_OF_SEQUENCE).over(
                        position_window
                    ),
                    "busy": F.max(is_tied).over(full_window),
                }
            )
        )
        if max_tie_size > task_rows:
            is_large_tie = is_tied & (F.col("size") > task_rows)
            ranked_df = _split_small_ties(
                rank_pairs_df.filter(~is_large_tie), is_tied
            ).unionByName(
                _split_large_ties(rank_pairs_df.filter(is_large_tie), band_rows)
            )
        else:
            ranked_df = _split_small_ties(rank_pairs_df, is_tied)
        depth *= 2
    resolved_dfs = [df.filter(~F.col("busy")) for df in iteration_dfs[:-1]]
    suffixes_df = materialize_to_parquet(
        union_all([*resolved_dfs, iteration_dfs[-1]]).select(*columns)
    )
    release_scratch_files(*iteration_dfs)
    return suffixes_df


def _split_small_ties(rank_pairs_df: DataFrame, is_tied: Column) -> DataFrame:
    """Re-rank each group of tied suffixes within a single task.

    Resolved suffixes pass through unchanged and are partitioned by position to avoid skew.
    """
    partition_key = F.when(is_tied, F.col("rank")).otherwise(-1 - F.col("position"))
    tie_window = Window.partitionBy("group").orderBy("next")
    peer_window = tie_window.rangeBetween(Window.currentRow, Window.currentRow)
    refined_columns = {
        "rank": F.col("rank") + F.rank().over(tie_window) - 1,
        "size": F.count("*").over(peer_window),
        "longest": F.max("left").over(peer_window),
        "depth": 2 * F.col("depth"),
    }
    updates = {
        name: F.when(is_tied, expr).otherwise(F.col(name))
        for name, expr in refined_columns.items()
    }
    return (
        rank_pairs_df.withColumn("group", partition_key)
        .withColumns(updates)
        .drop("group")
    )


def _split_large_ties(rank_pairs_df: DataFrame, band_rows: int) -> DataFrame:
    """Re-rank tie groups of any size using a prefix sum over the counts per (rank, next) pair."""
    counts_df = rank_pairs_df.groupBy("rank", "next").agg(
        F.count("*").alias("size"), F.max("left").alias("longest")
    )
    offsets_df = with_offset(
        counts_df, ["rank"], _integer_divide("next", band_rows), "next", "size"
    )
    return (
        lookup_join(rank_pairs_df.drop("size", "longest"), offsets_df, ["rank", "next"])
        .withColumns(
            {"rank": F.col("rank") + F.col("offset"), "depth": 2 * F.col("depth")}
        )
        .drop("offset")
    )


def compute_lcp_array(entries: DataFrame, suffixes_df: DataFrame) -> DataFrame:
    """Compute the longest common prefix (LCP) length of each entry and its predecessor.

    Returns (rank, head, position, lcp). An adjacent pair is reducible if it results from dropping
    the shared first symbol of another adjacent pair, in which case its LCP is one less than that
    pair's. Only irreducible pairs are compared symbol by symbol, for O(n log n) comparisons in
    total (Kärkkäinen et al., 2009).
    """
    bounded_df = entries.withColumn("bound", F.least("left", "depth"))
    predecessors_df = bounded_df.select(
        (F.col("rank") + F.col("size")).alias("rank"),
        "head",
        F.col("position").alias("other"),
        F.col("bound").alias("other_bound"),
    )
    lcp_bound = F.least("bound", F.coalesce("other_bound", F.lit(0)))
    pairs_df = bounded_df.join(predecessors_df, ["rank", "head"], "left").withColumn(
        "bound", lcp_bound
    )
    position_window = _sequence_window().orderBy("position")
    is_reducible = (
        (F.lag("position").over(position_window) == F.col("position") - 1)
        & (F.lag("other").over(position_window) == F.col("other") - 1)
        & (F.lag("bound").over(position_window) > 1)
    )
    anchor = F.when(F.col("is_tail"), None).otherwise(F.struct("position", "bound"))
    pairs_df = materialize_to_parquet(
        pairs_df.withColumn("is_tail", is_reducible).withColumn(
            "anchor", F.max(anchor).over(position_window)
        )
    )

    anchors_df = pairs_df.filter(
        (F.col("anchor.position") == F.col("position")) & (F.col("bound") > 1)
    )
    comparisons_df = anchors_df.select(
        "anchor",
        "other",
        F.explode(F.sequence(F.lit(1), F.col("bound") - 1)).alias("step"),
    )
    for start_column, symbol_column in (
        ("anchor.position", "ours"),
        ("other", "theirs"),
    ):
        symbols_df = suffixes_df.select("position", F.col("head").alias(symbol_column))
        comparisons_df = comparisons_df.withColumn(
            "position", F.col(start_column) + F.col("step")
        )
        comparisons_df = comparisons_df.join(symbols_df, "position")
    mismatches_df = (
        comparisons_df.filter(F.col("ours") != F.col("theirs"))
        .groupBy("anchor")
        .agg(F.min("step").alias("difference"))
    )
    prefix_end = F.col("anchor.position") + F.coalesce("difference", "anchor.bound")
    return pairs_df.join(mismatches_df, "anchor", "left").select(
        "rank",
        "head",
        "position",
        (prefix_end - F.col("position")).cast("int").alias("lcp"),
    )


def _find_longest_earlier_matches(lcp_df: DataFrame, task_rows: int) -> DataFrame:
    """Return (position, length) of each entry's longest prefix match with an earlier suffix.

    ``length`` is the depth of the deepest LCP interval that also contains an earlier suffix. The
    first pass scans the array in slices. An entry is marked ``unsettled`` if it has the earliest
    position in an interval that reaches a slice boundary. A second pass resolves these few
    entries across slices, grouped by first symbol.
    """
    configure_session(lcp_df.sparkSession)
    sliced_df = lcp_df.withColumns(
        {"length": F.lit(0), "slice": _integer_divide("rank", task_rows)}
    )
    per_slice_df = materialize_to_parquet(
        sliced_df.groupBy("slice").applyInArrow(_walk_intervals, _MATCHES_SCHEMA)
    )
    cross_slice_df = (
        per_slice_df.filter("unsettled")
        .groupBy("head")
        .applyInArrow(_walk_intervals, _MATCHES_SCHEMA)
    )
    return (
        per_slice_df.filter(~F.col("unsettled"))
        .union(cross_slice_df)
        .select("position", "length")
    )


def _walk_intervals(entries: pa.Table) -> pa.Table:
    entries = entries.sort_by("rank")
    positions = entries["position"].to_numpy()
    lcp = entries["lcp"].to_numpy().copy()
    lcp_with_next = np.append(lcp[1:], np.iinfo(np.int32).max)
    prev_depth, prev_found = _find_nearest_earlier_suffix(positions, lcp)
    next_depth, next_found = _find_nearest_earlier_suffix(
        positions[::-1], lcp_with_next[::-1]
    )[:, ::-1]
    match_length = np.max(
        [entries["length"], prev_depth * prev_found, next_depth * next_found], axis=0
    )
    is_unresolved = (prev_depth > 0) & (prev_found == 0) | (next_depth > 0) & (
        next_found == 0
    )
    unresolved_idx = np.flatnonzero(is_unresolved)
    lcp[unresolved_idx] = np.minimum.reduceat(
        lcp, np.append(0, unresolved_idx[:-1] + 1)
    )
    return pa.table(
        {
            "rank": entries["rank"],
            "head": entries["head"],
            "position": positions,
            "lcp": lcp,
            "length": match_length.astype(np.int32),
            "unsettled": is_unresolved,
        }
    )


def _find_nearest_earlier_suffix(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """For each entry, find the nearest preceding entry with a smaller position.

    Returns a two-row array: the depth of the LCP interval back to that entry, and whether one was
    found. If none was found, the interval extends past the start of the input.
    """
    stack, results = [], []
    for position, depth in zip(positions.tolist(), lcp.tolist()):
        while stack and stack[-1][0] > position:
            depth = min(depth, stack.pop()[1])
        results.append((depth, bool(stack)))
        stack.append((position, depth))
    return np.array(results).T
