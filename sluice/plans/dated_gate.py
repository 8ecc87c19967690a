"""Point-in-time readiness checks, for a requested load date or each day of a past date range."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.control.dependencies import get_target_sources_outer, get_target_sources
from sluice.control.status_log import first_completions
from sluice.functions.status import status_rank
from sluice.functions.times import utc_day, utc_midnight
from sluice.operators.day_sets import PERIOD_DAYS, pack_spans
from sluice.operators.joins import lookup_join


def load_date_readiness(dependencies: DataFrame, status: DataFrame) -> DataFrame:
    """Check whether all sources of each target completed on its requested ``load_date`` (UTC).

    ``ready_at`` is the latest of the sources' first completion times. A failure on the same day
    does not invalidate a completion.
    """
    requests = get_target_sources_outer(
        dependencies.filter(F.isnotnull("load_date")), "load_date"
    )
    first_day, last_day = dependencies.select(
        F.min("load_date"), F.max("load_date")
    ).first()
    status_in_range = status.filter(_ends_in_requested_period(first_day, last_day))
    completions = first_completions(status_in_range).withColumnRenamed(
        "load_day", "load_date"
    )
    join_keys = ["bronze_table", "load_date"]
    if first_day != last_day:
        # The range filter also keeps days not requested for a source. Drop them within the
        # aggregate's partitions, before the lookup shuffles them again. Keys are unique on both
        # sides, so the join has no skew, and a shuffle hash join avoids sorting the completions.
        requested_keys = requests.select(*join_keys).distinct()
        completions = completions.join(
            requested_keys.hint("shuffle_hash"), join_keys, "left_semi"
        )
    source_count = F.count("bronze_table")
    loaded_count = F.count("completed_at")
    is_ready = (source_count > 0) & (source_count == loaded_count)
    return (
        lookup_join(requests, completions, join_keys, "left")
        .groupBy("silver_table_name", "load_date")
        .agg(
            source_count.alias("sources"),
            loaded_count.alias("loaded_sources"),
            is_ready.alias("is_ready"),
            F.when(is_ready, F.max("completed_at")).alias("ready_at"),
        )
    )


def _ends_in_requested_period(first_day: date | None, last_day: date | None) -> Column:
    if first_day is None:
        return F.lit(False)
    end_time = F.col("end_time")
    return (end_time >= utc_midnight(first_day)) & (
        end_time < utc_midnight(last_day, days_later=1)
    )


def _pack_completed_days(
    status: DataFrame, first_day: date, num_days: int
) -> DataFrame:
    """Return (bronze_table, period, days), where ``days`` is a bitmask of the days from
    ``first_day`` on which the source's end-of-day status was 'Completed'.
    """
    day_offset = F.date_diff(utc_day("end_time"), F.lit(first_day))
    # Encode end time and status rank as one sort key, with the rank breaking ties.
    latest_sort_key = F.max(F.unix_micros("end_time") * 3 + status_rank())
    end_of_day_status = (
        status.filter(F.col("end_time") < utc_midnight(first_day, days_later=num_days))
        .withColumnRenamed("table_name", "bronze_table")
        .groupBy("bronze_table", F.greatest(day_offset, F.lit(0)).alias("day"))
        .agg((F.pmod(latest_sort_key, F.lit(3)) == 1).alias("is_completed"))
    )
    # Each window partition has at most one row per day of the date range.
    span_end = F.lead("day", default=num_days).over(
        Window.partitionBy("bronze_table").orderBy("day")
    )
    spans = end_of_day_status.withColumn("until", span_end).filter("is_completed")
    return pack_spans(spans, "day", "until", "bronze_table")


def ready_days(
    dependencies: DataFrame, status: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count the days in a date range on which all sources of each target were 'Completed'.

    A source's status is forward-filled until its next status row, with no expiry. Days are packed
    into integer bitmasks, so the join costs the same for two months as for a single day.
    """
    num_days = (last_day - first_day).days + 1
    if num_days < 1:
        raise ValueError(f"A period cannot end on {last_day}, before its first day")
    periods = F.sequence(F.lit(0), F.lit((num_days - 1) // PERIOD_DAYS))
    dependency_periods = get_target_sources(dependencies).withColumn(
        "period", F.explode(periods)
    )
    set_bits = F.filter(
        F.lit(list(range(PERIOD_DAYS))), lambda bit: F.bit_get("days", bit) == 1
    )
    period_start = F.date_add(F.lit(first_day), F.col("period") * PERIOD_DAYS)
    return (
        lookup_join(
            dependency_periods,
            _pack_completed_days(status, first_day, num_days),
            ["bronze_table", "period"],
            "left",
        )
        .groupBy("silver_table_name", "period")
        .agg(F.bit_and(F.coalesce("days", F.lit(0))).alias("days"))
        .withColumn("bits", set_bits)
        .groupBy("silver_table_name")
        .agg(
            F.sum(F.size("bits")).cast("int").alias("ready_days"),
            F.min(F.date_add(period_start, F.array_min("bits"))).alias(
                "first_ready_day"
            ),
            F.max(F.date_add(period_start, F.array_max("bits"))).alias(
                "last_ready_day"
            ),
        )
    )
