"""Distributed prefix sums that scale to any number of rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_offset(
    df: DataFrame,
    keys: Sequence[str],
    band: Column,
    order_column: str,
    weight_column: str,
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``weight_column`` within each key.

    Rows are ordered by (``band``, ``order_column``). One window sums within each band and another
    sums the band totals. For a key with n rows and about sqrt(n) rows per band, no window
    partition exceeds about sqrt(n) rows.
    """

    def exclusive_prefix_sum(partition_by: Sequence[str], order_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        return F.sum(weight_column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(weight_column)

    banded_df = df.withColumn("_band", band)
    band_keys = [*keys, "_band"]
    band_totals_df = banded_df.groupBy(*band_keys).agg(
        F.sum(weight_column).alias(weight_column)
    )
    band_offsets_df = band_totals_df.select(
        *band_keys, exclusive_prefix_sum(keys, "_band").alias("offset")
    )
    return (
        banded_df.join(band_offsets_df, band_keys)
        .withColumn(
            "offset", F.col("offset") + exclusive_prefix_sum(band_keys, order_column)
        )
        .drop("_band")
    )
