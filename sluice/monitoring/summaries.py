"""Load counts aggregated by day and by owning team."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.control.config import get_current_values
from sluice.control.status_log import deduplicate_reports
from sluice.functions.status import (
    COMPLETED,
    FAILED,
    DEPENDENCIES_INCOMPLETE_MESSAGE,
    has_status,
)
from sluice.functions.text import normalize_text, is_blank
from sluice.functions.times import utc_day, utc_week
from sluice.operators.day_sets import pack_days, unpack_days
from sluice.operators.joins import lookup_join, union_all
from sluice.scratch import materialize

UNOWNED = "(unowned)"

# 2 ** 14 registers give a standard error of about 0.8%.
HLL_LG_REGISTERS = 14


def daily_summary(logs: DataFrame) -> DataFrame:
    """Count distinct reports, results and tables at each ``grain``: 'day', 'layer' and 'all'.

    Report counts are additive across days, but distinct table counts are not. Computing them
    separately prevents the rollup from tripling every log row.
    """
    dated_logs = logs.withColumn("load_day", utc_day("start_time"))
    count_cols = ["reports", "completed", "failed", "table_count"]
    return (
        union_all([_count_reports(dated_logs), _count_tables(dated_logs)])
        .groupBy("grain", "layer", "load_day")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols))
        .withColumn(
            "failure_rate", F.try_divide("failed", F.col("completed") + F.col("failed"))
        )
    )


def _count_reports(logs: DataFrame) -> DataFrame:
    count_exprs = {
        "reports": F.count("*"),
        "completed": F.count_if(has_status(COMPLETED)),
        "failed": F.count_if(has_status(FAILED)),
    }
    grain = F.get(F.lit(["day", "layer", "all"]), F.bit_count(F.grouping_id()))
    return (
        deduplicate_reports(logs)
        .groupBy("layer", "load_day")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .rollup("layer", "load_day")
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in count_exprs))
    )


def _count_tables(logs: DataFrame) -> DataFrame:
    active_days = materialize(pack_days(logs, "load_day", "layer", "table_name"))
    grouped_by_grain = {
        "day": unpack_days(active_days, "load_day").groupBy("layer", "load_day"),
        "layer": active_days.select("layer", "table_name").distinct().groupBy("layer"),
        "all": active_days.select("table_name").distinct().groupBy(),
    }
    return union_all(
        grouped.agg(F.lit(grain).alias("grain"), F.count("*").alias("table_count"))
        for grain, grouped in grouped_by_grain.items()
    )


def weekly_scorecard(audit: DataFrame, config: DataFrame) -> DataFrame:
    """Aggregate silver load results by current owner and UTC week.

    Runs blocked by the dependency gate are counted separately, since another team owns the cause.
    """
    is_gate_failure = F.col("error_message").eqNullSafe(DEPENDENCIES_INCOMPLETE_MESSAGE)
    table_stats = (
        deduplicate_reports(
            audit.filter(F.isnotnull("start_time")), stopped=is_gate_failure
        )
        .groupBy(
            F.col("table_name").alias("silver_table_name"),
            utc_week("start_time").alias("week_start"),
        )
        .agg(
            F.count("*").alias("runs"),
            F.count_if(has_status(COMPLETED)).alias("completed"),
            F.count_if(has_status(FAILED) & F.col("stopped")).alias("gate_failures"),
            F.count_if(has_status(FAILED) & ~F.col("stopped")).alias("other_failures"),
        )
    )
    owner = F.when(is_blank("owner_team"), UNOWNED).otherwise(
        normalize_text("owner_team")
    )
    return (
        lookup_join(
            table_stats,
            get_current_values(config, "owner_team"),
            "silver_table_name",
            "left",
        )
        .groupBy(owner.alias("owner_team"), "week_start")
        .agg(
            F.sum("runs").alias("runs"),
            F.count("*").alias("table_count"),
            *(
                F.sum(name).alias(name)
                for name in ("completed", "gate_failures", "other_failures")
            ),
        )
        .withColumn("success_rate", F.col("completed") / F.col("runs"))
    )


def estimate_active_tables(status: DataFrame) -> DataFrame:
    """Estimate the distinct sources with a completed load per UTC day and trailing 7-day window.

    Scans the log once to build a HyperLogLog sketch per day, then unions seven for each window.
    """
    daily_sketches = (
        status.filter(has_status(COMPLETED) & F.isnotnull("end_time"))
        .groupBy(utc_day("end_time").alias("day"))
        .agg(
            F.count("*").alias("reports"),
            F.hll_sketch_agg(F.xxhash64("table_name"), HLL_LG_REGISTERS).alias(
                "sketch"
            ),
        )
    )
    is_same_day = F.col("days_later") == 0
    daily_estimate = F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch")))
    weekly_estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(6)))
        )
        .groupBy(F.date_add("day", "days_later").alias("load_day"))
        .agg(
            F.max(F.when(is_same_day, F.col("reports"))).alias("reports"),
            daily_estimate.alias("tables_day"),
            F.greatest(daily_estimate, weekly_estimate).alias("tables_week"),
        )
        .filter(F.isnotnull("reports"))
    )
