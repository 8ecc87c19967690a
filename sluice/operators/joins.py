"""Skew-resistant joins that spread hot keys across tasks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` table with few rows per key.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits skewed partitions.
    AQE only splits them when the join has its own shuffle on both sides and no downstream operator
    reuses its partitioning, which excludes the common case of a table just aggregated by the join
    key. Wrapping the key in an identity expression hides the partitioning from the planner, at the
    cost of one extra shuffle of the aggregated rows.
    """
    keys = [on] if isinstance(on, str) else list(on)
    opaque_key = F.greatest(keys[0], keys[0])
    return df.join(lookup.withColumn(keys[0], opaque_key), keys, how).withColumn(
        keys[0], opaque_key
    )


def block_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    block_rows: int = BLOCK_ROWS,
    partitions: int | None = None,
) -> DataFrame:
    """Run a salted inner join for keys that are hot on both sides, where output exceeds input.

    Each side of a key is salted into blocks of about ``block_rows`` rows, and each pair of blocks
    gets its own join key. Keys that fit in one block are not replicated. If ``partitions`` is set,
    the join runs in that many tasks, however small the input.
    """
    tagged_keys = union_all(
        [
            left.select(on, F.lit(1).alias("_left")),
            right.select(on, F.lit(1).alias("_right")),
        ]
    )
    block_counts = (
        tagged_keys.groupBy(on)
        .agg(
            *(
                F.ceil(F.count(s) / block_rows).alias(f"{s}_blocks")
                for s in ("_left", "_right")
            )
        )
        .filter((F.col("_left_blocks") > 0) & (F.col("_right_blocks") > 0))
    )

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return lookup_join(df, block_counts, on).select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), F.col(f"{side}_blocks")).alias(side),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)).alias(
                other_side
            ),
        )

    join_keys = [on, "_left", "_right"]
    salted_left = add_salt(left, "_left", "_right")
    if partitions:
        salted_left = salted_left.repartition(partitions, *join_keys)
    return salted_left.join(add_salt(right, "_right", "_left"), join_keys).drop(
        "_left", "_right"
    )
