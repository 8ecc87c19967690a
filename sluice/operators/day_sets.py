"""Sets of days, encoded as one integer bitmap per 64-day period.

Most tables load daily. Storing one row per table and period instead of one per table and day
shrinks a log before the shuffle and lets a join compare two months at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.times import to_whole_units

PERIOD_DAYS = 64


def pack_days(df: DataFrame, day_col: str, *keys: str) -> DataFrame:
    """Pack ``day_col`` into (``keys``, period, days) bitmaps. A null day gets a null period."""
    epoch_day = F.unix_date(day_col)
    position = F.coalesce(F.pmod(epoch_day, F.lit(PERIOD_DAYS)), F.lit(0))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), position)
    period = to_whole_units(epoch_day, PERIOD_DAYS).cast("int")
    return df.groupBy(*keys, period.alias("period")).agg(F.bit_or(bit).alias("days"))


def pack_spans(spans: DataFrame, start_col: str, end_col: str, *keys: str) -> DataFrame:
    """Pack day-number ranges ``[start_col, end_col)`` into (``keys``, period, days) bitmaps."""
    first, last = F.col(start_col), F.col(end_col) - 1
    periods = F.sequence(
        *(to_whole_units(day, PERIOD_DAYS).cast("int") for day in (first, last))
    )
    period_start = F.col("period") * PERIOD_DAYS
    full_mask = F.lit(-1).cast("long")
    days_before = F.greatest(first - period_start, F.lit(0))
    days_after = F.greatest(period_start + (PERIOD_DAYS - 1) - last, F.lit(0))
    span_mask = F.call_function("shiftleft", full_mask, days_before).bitwiseAND(
        F.call_function("shiftrightunsigned", full_mask, days_after)
    )
    by_period = spans.withColumn("period", F.explode(periods)).groupBy(*keys, "period")
    return by_period.agg(F.bit_or(span_mask).alias("days"))


def unpack_days(packed: DataFrame, day_col: str) -> DataFrame:
    """Explode each bitmap into one row per day, stored in ``day_col``; see :func:`pack_days`."""
    positions = F.explode(F.sequence(F.lit(0), F.lit(PERIOD_DAYS - 1)))
    return (
        packed.withColumn("_position", positions)
        .filter(F.bit_get("days", "_position") == 1)
        .withColumn(
            day_col,
            F.date_from_unix_date(F.col("period") * PERIOD_DAYS + F.col("_position")),
        )
        .drop("period", "days", "_position")
    )
