"""Strict readiness gate that checks each source's latest status and blocks on unreported sources.

The standard gate blocks permanently after any past failure and ignores misspelt source names.
This module provides the strict alternative and reports where the two gates disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.control.dependencies import get_target_sources_outer, get_target_sources
from sluice.control.status_log import REPORT_ORDER, latest_status
from sluice.functions.status import COMPLETED, has_status
from sluice.operators.joins import lookup_join
from sluice.scratch import materialize


def _collect_sources_where(condition: Column) -> Column:
    return F.sort_array(F.collect_list(F.when(condition, F.col("bronze_table"))))


def strict_readiness(dependencies: DataFrame, status: DataFrame) -> DataFrame:
    """Return each target's source counts, blocking sources (``waiting_on``) and readiness flag."""
    latest = latest_status(status).withColumn("reported", F.lit(True))
    source_count = F.count("bronze_table")
    completed_count = F.count_if(has_status(COMPLETED))
    return (
        lookup_join(
            get_target_sources_outer(dependencies), latest, "bronze_table", "left"
        )
        .groupBy("silver_table_name")
        .agg(
            source_count.alias("sources"),
            completed_count.alias("completed_sources"),
            (source_count - F.count("reported")).alias("unreported_sources"),
            _collect_sources_where(~has_status(COMPLETED)).alias("waiting_on"),
            ((source_count > 0) & (source_count == completed_count)).alias("is_ready"),
        )
    )


def strict_verdicts(dependencies: DataFrame, status: DataFrame) -> DataFrame:
    """Return each target's :func:`strict_readiness` flag, aliased to the name load plans expect."""
    is_ready = F.col("is_ready").alias("all_dependent_tables_loaded")
    return strict_readiness(dependencies, status).select("silver_table_name", is_ready)


def find_gate_disagreements(dependencies: DataFrame, status: DataFrame) -> DataFrame:
    """Return targets that pass only one of the two gates, with the sources responsible.

    A 'false_ready' target passes the standard gate despite unreported sources. A 'false_block'
    target fails the standard gate only because of superseded status reports.
    """
    status_summary = status.groupBy(F.col("table_name").alias("bronze_table")).agg(
        F.bool_and(has_status(COMPLETED)).alias("always_completed"),
        F.max(F.struct(*REPORT_ORDER))["load_status"].alias("load_status"),
    )
    passes_standard = F.coalesce(F.bool_and("always_completed"), F.lit(False))
    sources = materialize(
        lookup_join(
            get_target_sources(dependencies), status_summary, "bronze_table", "left"
        )
    )
    disagreements = (
        sources.groupBy("silver_table_name")
        .agg(
            F.when(passes_standard, "false_ready")
            .otherwise("false_block")
            .alias("kind"),
            (passes_standard != F.bool_and(has_status(COMPLETED))).alias("disputed"),
        )
        .filter("disputed")
    )
    return (
        lookup_join(sources, disagreements, "silver_table_name")
        .groupBy("silver_table_name", "kind")
        .agg(
            _collect_sources_where(~F.col("always_completed").eqNullSafe(True)).alias(
                "causes"
            )
        )
    )


def rank_blockers(dependencies: DataFrame, status: DataFrame) -> DataFrame:
    """Rank blocking sources by the number of targets they block.

    ``freed_targets`` counts the targets for which the source is the only blocker.
    """
    blocking_edges = materialize(
        lookup_join(
            get_target_sources(dependencies),
            latest_status(status),
            "bronze_table",
            "left",
        ).filter(~has_status(COMPLETED))
    )
    blocked_counts = blocking_edges.groupBy(
        "bronze_table", F.col("load_status").alias("latest_status")
    ).agg(F.count("*").alias("blocked_targets"))
    sole_blocker_counts = (
        blocking_edges.groupBy("silver_table_name")
        .agg(
            F.count("*").alias("blockers"), F.min("bronze_table").alias("bronze_table")
        )
        .filter(F.col("blockers") == 1)
        .groupBy("bronze_table")
        .agg(F.count("*").alias("freed_targets"))
    )
    # The unpartitioned window stays small: n distinct counts require at least n * n / 2 edges.
    tie_counts = blocked_counts.groupBy("blocked_targets").count()
    higher_ranked_count = F.sum("count").over(
        Window.orderBy(F.desc("blocked_targets"))
    ) - F.col("count")
    ranks = tie_counts.select(
        "blocked_targets", (higher_ranked_count + 1).alias("impact_rank")
    )
    impact = blocked_counts.join(sole_blocker_counts, "bronze_table", "left").fillna(
        0, ["freed_targets"]
    )
    return lookup_join(impact, ranks, "blocked_targets").select(
        *impact.columns, "impact_rank"
    )
