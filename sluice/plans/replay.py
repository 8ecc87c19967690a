"""Replay the load gate as of the start time of each past silver load.

There are two strategies for finding a source's state at a target's load times: look up each load
on the source's timeline, or fan out each source state change to the target's timeline. Lookups
are expensive for a frequently loaded target with many sources, and fan-out is expensive for a
frequently changing source with many targets. Each (target, source) edge therefore uses the
strategy that produces fewer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.control.dependencies import get_target_sources
from sluice.control.status_log import get_state_changes
from sluice.functions.status import COMPLETED, has_status
from sluice.operators.as_of import as_of_join
from sluice.operators.joins import lookup_join, union_all
from sluice.operators.measures import running_sum
from sluice.scratch import materialize

TARGET = "silver_table_name"
SOURCE = "bronze_table"


def replay_completed_loads(
    audit: DataFrame, dependencies: DataFrame, status: DataFrame
) -> DataFrame:
    """Return source readiness as of the start time of each completed silver load."""
    load_starts = audit.filter(
        has_status(COMPLETED) & F.isnotnull("start_time")
    ).select(F.col("table_name").alias(TARGET), F.col("start_time").alias("time"))
    state_deltas = materialize(_steps(status))
    edges = materialize(
        _choose_replay_strategies(
            get_target_sources(dependencies), load_starts, state_deltas
        )
    )

    loads = load_starts.distinct()
    source_lookups = lookup_join(loads, edges.filter("asks").drop("asks"), TARGET)
    target_deltas = lookup_join(
        edges.filter("NOT asks").drop("asks"), state_deltas, SOURCE
    )
    sources_per_target = edges.groupBy(TARGET).agg(F.count("*").alias("sources"))
    lookups = union_all(
        [_with_timeline_key(loads, TARGET), _with_timeline_key(source_lookups, SOURCE)]
    ).drop(SOURCE)
    history = union_all(
        [
            _with_timeline_key(union_all([sources_per_target, target_deltas]), TARGET),
            _with_timeline_key(state_deltas, SOURCE),
        ]
    )

    measures = dict.fromkeys(["sources", "reported", "completed"], running_sum)
    source_count, reported_count, completed_count = (
        F.zeroifnull(F.sum(name)) for name in measures
    )
    return (
        as_of_join(lookups, history, ["line", "is_source"], "time", **measures)
        .groupBy(F.col(TARGET).alias("table_name"), F.col("time").alias("start_time"))
        .agg(
            source_count.alias("sources"),
            completed_count.alias("completed_sources"),
            (source_count - reported_count).alias("unreported_sources"),
            (source_count == completed_count).alias("was_ready"),
        )
        .filter(F.col("sources") > 0)
    )


def _steps(status: DataFrame) -> DataFrame:
    """Convert source state changes into deltas for the ``reported`` and ``completed`` counts."""
    is_completed, was_completed = (
        F.col(name).cast("int") for name in ("is_completed", "was_completed")
    )
    return get_state_changes(status).select(
        SOURCE,
        "time",
        was_completed.isNull().cast("int").alias("reported"),
        (is_completed - F.zeroifnull(was_completed)).alias("completed"),
    )


def _choose_replay_strategies(
    edges: DataFrame, load_starts: DataFrame, state_deltas: DataFrame
) -> DataFrame:
    """Return the edges of targets with loads, with ``asks`` true for lookup, false for fan-out."""
    load_counts = load_starts.groupBy(TARGET).agg(F.count("*").alias("loads"))
    change_counts = state_deltas.groupBy(SOURCE).agg(F.count("*").alias("changes"))
    return lookup_join(
        lookup_join(edges, load_counts, TARGET), change_counts, SOURCE, "left"
    ).select(TARGET, SOURCE, (F.col("loads") < F.zeroifnull("changes")).alias("asks"))


def _with_timeline_key(df: DataFrame, table_col: str) -> DataFrame:
    """Add the timeline key, including ``is_source`` since a target and source may share a name."""
    return df.withColumns(
        {"line": F.col(table_col), "is_source": F.lit(table_col == SOURCE)}
    )
