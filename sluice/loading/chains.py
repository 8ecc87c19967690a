"""Schedule targets that depend on other targets, as declared in the config's ``dependencies``.

Targets are loaded in stages, and nothing runs downstream of a target that did not load. Only
dependencies within the worklist are enforced: a target outside it is used in its current state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.control.config import get_declared_upstreams
from sluice.functions.text import is_blank, parse_json_array
from sluice.loading.outcomes import LOADED
from sluice.operators.joins import lookup_join
from sluice.operators.paths import longest_paths
from sluice.plans.actions import BLOCKED, NO_STATUS
from sluice.scratch import materialize, materialize_to_parquet

_TARGET_COLUMN = "silver_table_name"
_READY_COLUMN = "all_dependent_tables_loaded"


def _get_links_to_targets(targets: DataFrame, config: DataFrame) -> DataFrame:
    """Return the (node, upstream) dependency edges whose upstream is in ``targets``."""
    target_names = targets.select(F.col(_TARGET_COLUMN).alias("upstream")).distinct()
    edges = get_declared_upstreams(config).toDF("node", "upstream")
    return lookup_join(edges, target_names, "upstream", "left_semi").select(
        "node", "upstream"
    )


def mark_derived_targets_ready(
    readiness: DataFrame, dependencies: DataFrame, config: DataFrame
) -> DataFrame:
    """Mark targets as ready if they have no bronze dependencies but depend on other targets.

    An unparseable ``bronze_tables`` list does not count as empty, so it does not mark a target ready.
    """
    is_empty = is_blank("bronze_tables") | F.array_size(
        parse_json_array("bronze_tables")
    ).eqNullSafe(0)
    downstream_targets = _get_links_to_targets(config, config).select(
        F.col("node").alias(_TARGET_COLUMN)
    )
    derived_targets = (
        dependencies.groupBy(_TARGET_COLUMN)
        .agg(F.bool_and(is_empty).alias(_READY_COLUMN))
        .filter(_READY_COLUMN)
        .join(downstream_targets, _TARGET_COLUMN, "left_semi")
    )
    combined_readiness = readiness.select(_TARGET_COLUMN, _READY_COLUMN).union(
        derived_targets
    )
    return combined_readiness.groupBy(_TARGET_COLUMN).agg(
        F.bool_or(_READY_COLUMN).alias(_READY_COLUMN)
    )


def iter_load_stages(
    plan: DataFrame, config: DataFrame, get_outcomes: Callable[[], DataFrame]
) -> Iterator[DataFrame]:
    """Yield the plan's stages in dependency order, blocking targets whose upstream did not load.

    Targets in or downstream of a dependency cycle come last and are blocked.
    """
    nodes = plan.select(F.col(_TARGET_COLUMN).alias("node"), F.lit(1).alias("weight"))
    edges = materialize_to_parquet(_get_links_to_targets(plan, config))
    target_stages = longest_paths(edges, nodes).toDF(_TARGET_COLUMN, "wave")
    for stage_number in range(
        1, (target_stages.select(F.max("wave")).first()[0] or 0) + 1
    ):
        not_loaded = (
            get_outcomes()
            .filter(F.col("outcome") != LOADED)
            .select(F.col(_TARGET_COLUMN).alias("upstream"))
        )
        blocked = (
            lookup_join(edges, not_loaded, "upstream")
            .select("node", F.lit(True))
            .toDF(_TARGET_COLUMN, "is_held")
        )
        stage = plan.join(
            target_stages.filter(F.col("wave") == stage_number),
            _TARGET_COLUMN,
            "left_semi",
        )
        yield materialize(
            _mark_blocked(
                stage.join(blocked.distinct(), _TARGET_COLUMN, "left"), F.col("is_held")
            )
        )
    yield materialize(
        _mark_blocked(
            plan.join(target_stages, _TARGET_COLUMN, "left_anti"), F.lit(True)
        )
    )


def _mark_blocked(plan: DataFrame, condition: Column) -> DataFrame:
    action = F.col("planned_action")
    updated_action = F.when(condition & (action != NO_STATUS), BLOCKED).otherwise(
        action
    )
    return plan.withColumn("planned_action", updated_action)
