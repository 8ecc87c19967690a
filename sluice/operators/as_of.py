"""Sort-based as-of (point-in-time) joins.

Left rows are unioned with their key's history and receive the running aggregates at their
timestamp. This avoids a pairwise range join, so a key can have any number of rows on either side.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.joins import union_all
from sluice.operators.measures import Measure
from sluice.operators.ordered import Windows, apply_per_key
from sluice.scratch import materialize


def as_of_join(
    left: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time: str,
    **running: Callable[[Column], Measure],
) -> DataFrame:
    """Add running aggregates of ``history`` to each ``left`` row, up to and including its ``time``.

    ``running`` maps history columns to aggregates, such as ``running_sum`` for deltas or
    ``running_max`` for versions. History rows with a null time sort first, and history keys must
    not be null. Left rows with no matching history get nulls.
    """
    join_cols = [*keys, time]
    left_cols = [name for name in left.columns if name not in join_cols]
    events = union_all(
        [
            history.select(
                *join_cols, *(F.col(name).alias(f"_{name}") for name in running)
            ),
            left.withColumn("_asks", F.lit(True)),
        ]
    )
    measures = {
        name: accumulate(F.col(f"_{name}")) for name, accumulate in running.items()
    }

    def scan_events(df: DataFrame, windows: Windows) -> DataFrame:
        # Nulls sort first, so history rows (null _asks) precede left rows with the same timestamp.
        return windows.scan(df, [time, "_asks", *left_cols], **measures).filter("_asks")

    return apply_per_key(materialize(events), keys, scan_events).select(
        *left.columns, *running
    )
