"""Skew-resistant window computations.

A standard window sorts all rows of a key in one task, and one busy table can account for a third
of a status log. :func:`apply_per_key` detects skewed keys by sampling and range-partitions their
rows into slices. All other keys use standard windows and share one shuffle across all steps.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.measures import (
    CarryOverMeasure,
    Measure,
    TrailingMeasure,
    row_number,
)
from sluice.scratch import materialize
from sluice.session import get_shuffle_partitions

# Keys with fewer rows than this are not worth splitting.
MIN_LARGE_KEY_ROWS = 50_000
# Expected number of sampled rows for a key with MIN_LARGE_KEY_ROWS rows.
SAMPLED_ROWS_PER_SKEWED_KEY = 100

TRAILING_BLOCK_ROWS = 10_000


class Windows:
    """Windows partitioned by ``keys``, where each key's rows fit in a single task."""

    def __init__(self, *keys: str):
        self.keys = list(keys)

    def scan(
        self, rows: DataFrame, order_by: Sequence[str], **measures: Measure
    ) -> DataFrame:
        """Add one column per measure, computed per key in ascending ``order_by`` order.

        Keys must not be null. Tied rows are processed in arbitrary order, but always in one task.
        """
        return _apply_measures(rows, self.keys, order_by, measures)

    def tally(self, rows: DataFrame) -> DataFrame:
        """Prepare possibly duplicated rows for a scan, weighting each by a ``frequency`` count."""
        return rows.withColumn("frequency", F.lit(1))


class SlicedWindows(Windows):
    """Windows partitioned by ``keys`` of any size, or a global window if no keys are given.

    Rows are range-partitioned by key and sort order into equal-sized slices. Windows run within
    each slice, and one summary row per key and slice carries results across slice boundaries.
    """

    def scan(
        self, rows: DataFrame, order_by: Sequence[str], **measures: Measure
    ) -> DataFrame:
        carry_over = {
            name: m for name, m in measures.items() if isinstance(m, CarryOverMeasure)
        }
        trailing = {
            name: m for name, m in measures.items() if isinstance(m, TrailingMeasure)
        }
        if not trailing:
            return self._in_slices(rows, order_by, carry_over)
        numbered = self._in_slices(
            rows, order_by, {**carry_over, "_position": row_number()}
        )
        return self._in_blocks(numbered, trailing).select(*rows.columns, *measures)

    def tally(self, rows: DataFrame) -> DataFrame:
        # Range partitioning cannot split identical rows, so collapse them into one.
        return rows.groupBy(*rows.columns).agg(F.count("*").alias("frequency"))

    def _in_slices(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        measures: Mapping[str, CarryOverMeasure],
    ) -> DataFrame:
        # Spark picks range boundaries by random sampling. Checkpoint so that windows and summaries
        # use the same slices, even after executor loss.
        sliced = materialize(
            rows.repartitionByRange(*self.keys, *order_by).withColumn(
                "_slice", F.spark_partition_id()
            )
        )
        slice_keys = ["_slice", *self.keys]
        summaries = sliced.groupBy(*slice_keys).agg(
            *(
                m.summary(F.struct(*order_by)).alias(name)
                for name, m in measures.items()
            )
        )
        window = Window.partitionBy(*self.keys).orderBy("_slice")
        carries = summaries.select(
            *slice_keys,
            *(
                m.carry(F.col(name), window).alias(f"_carry_{name}")
                for name, m in measures.items()
            ),
            F.count("*").over(Window.partitionBy(*self.keys)).alias("_pieces"),
        )
        # Only a slice's first and last keys can span a boundary, so the broadcast holds at most
        # two rows per partition.
        boundary_carries = F.broadcast(carries.filter(F.col("_pieces") > 1))
        combined = (
            m.combine(F.col(name), F.col(f"_carry_{name}")).alias(name)
            for name, m in measures.items()
        )
        # Repartition explicitly, or Spark would coalesce highly compressible slices into one task.
        repartitioned = sliced.repartitionById(
            get_shuffle_partitions(rows.sparkSession), "_slice"
        )
        partials = _apply_measures(repartitioned, slice_keys, order_by, measures)
        return partials.join(boundary_carries, slice_keys, "left").select(
            *rows.columns, *combined
        )

    def _in_blocks(
        self, numbered: DataFrame, measures: Mapping[str, TrailingMeasure]
    ) -> DataFrame:
        """Compute trailing measures in row blocks that each overlap the previous block's tail."""
        depth = max(measure.depth for measure in measures.values())
        block_size = F.lit(max(TRAILING_BLOCK_ROWS, depth))
        primary_block = F.call_function("div", F.col("_position"), block_size)
        last_block = F.call_function("div", F.col("_position") + depth, block_size)
        blocks = numbered.withColumn(
            "_block", F.explode(F.sequence(primary_block, last_block))
        )
        block_results = _apply_measures(
            blocks, ["_block", *self.keys], ["_position"], measures
        )
        return block_results.filter(F.col("_block") == primary_block)


def _apply_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return rows.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )


def apply_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[DataFrame, Windows], DataFrame],
) -> DataFrame:
    """Apply a per-key transformation, using sliced windows for skewed keys.

    ``func`` is called with the non-skewed rows, already partitioned by key, and again with the
    skewed rows, if any. Sampling only selects the execution strategy and does not affect the
    result. It requires a scan of the key columns of ``rows``, so these should be cheap to read.
    """
    key_hash = F.xxhash64(*keys)
    skewed_keys = _find_skewed_keys(rows, key_hash)
    unskewed = func(
        rows.filter(~key_hash.isin(skewed_keys)).repartition(*keys), Windows(*keys)
    )
    if not skewed_keys:
        return unskewed
    return unskewed.unionByName(
        func(rows.filter(key_hash.isin(skewed_keys)), SlicedWindows(*keys))
    )


def _find_skewed_keys(rows: DataFrame, key: Column) -> list[int]:
    """Find keys estimated to fill at least half a shuffle partition (at most two per partition)."""
    fraction = min(1.0, SAMPLED_ROWS_PER_SKEWED_KEY / MIN_LARGE_KEY_ROWS)
    max_keys = 2 * get_shuffle_partitions(rows.sparkSession)
    key_counts = dict(
        rows.select(key.alias("key"))
        .sample(fraction, seed=0)
        .rollup("key")
        .count()
        .filter(F.col("count") >= fraction * MIN_LARGE_KEY_ROWS)
        .orderBy(F.desc("count"))
        .take(max_keys + 1)
    )
    sample_size = key_counts.pop(None, 0)
    return [key for key, count in key_counts.items() if count * max_keys >= sample_size]
