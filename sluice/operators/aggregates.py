"""Per-key aggregations that never collect all rows of a skewed key in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.measures import running_sum, total
from sluice.operators.ordered import Windows


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the ``order_by`` columns of each key's highest-sorting row, with nulls sorting lowest.

    Unlike a ranking window, this reduces to one row per key and task before the shuffle.
    """
    max_rows = df.groupBy(*keys).agg(F.max(F.struct(*order_by)).alias("_row"))
    return max_rows.select(*keys, "_row.*")


def exact_percentiles(
    df: DataFrame,
    windows: Windows,
    value_col: str,
    percentiles: Mapping[str, int],
    others: Sequence[Column] = (),
) -> DataFrame:
    """Compute nearest-rank percentiles of ``value_col`` for each key of ``windows``.

    Ranks values by sorting, whereas Spark's exact percentile holds all of a key's values in one
    buffer. ``percentiles`` maps output column names to percentages. ``others`` are additional
    aggregates over ``value_col`` and the ``frequency`` column.
    """
    histogram = windows.tally(df.select(*windows.keys, value_col))
    frequency = F.col("frequency")
    ranked = windows.scan(
        histogram, [value_col], _rank=running_sum(frequency), _count=total(frequency)
    )
    percentile_exprs = [
        F.min(
            F.when(F.col("_rank") * 100 >= F.col("_count") * pct, F.col(value_col))
        ).alias(name)
        for name, pct in percentiles.items()
    ]
    return ranked.groupBy(*windows.keys).agg(*percentile_exprs, *others)
