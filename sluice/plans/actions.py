"""Build the load plan by joining gate results with the config to pick one action per target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.control.config import (
    NOTEBOOK,
    SQL,
    TRANSFORMATION_COLUMNS,
    get_current_transformations,
)

# Possible planned actions for a target.
NO_STATUS = "no_status"
BLOCKED = "blocked"
NO_CONFIG = "no_config"
RUN_SQL = "run_sql"
RUN_NOTEBOOK = "run_notebook"
UNSUPPORTED = "unsupported"

RUNNABLE = (RUN_SQL, RUN_NOTEBOOK)


def plan_actions(
    worklist: DataFrame, gate_results: DataFrame, config: DataFrame
) -> DataFrame:
    """Return one row per worklist target with its ``entries`` count, its ``planned_action`` and,
    for runnable actions, its ``transformation_logic``.
    """
    is_ready = F.col("all_dependent_tables_loaded")
    logic_type = F.col("transformation_logic_type")
    action = (
        F.when(is_ready.isNull(), NO_STATUS)
        .when(~is_ready, BLOCKED)
        .when(logic_type.isNull(), NO_CONFIG)
        .when(logic_type == SQL, RUN_SQL)
        .when(logic_type == NOTEBOOK, RUN_NOTEBOOK)
        .otherwise(UNSUPPORTED)
    )
    logic = F.when(action.isin(*RUNNABLE), F.col("transformation_logic"))
    return (
        worklist.groupBy("silver_table_name")
        .agg(F.count("*").alias("entries"))
        .join(gate_results, "silver_table_name", "left")
        .join(get_current_transformations(config), "silver_table_name", "left")
        .select(
            "silver_table_name",
            "entries",
            action.alias("planned_action"),
            logic.alias("transformation_logic"),
        )
    )


def look_up_transformations(worklist: DataFrame, config: DataFrame) -> DataFrame:
    """Return each distinct target's current transformation, with config row and variant counts."""
    variants = config.groupBy("silver_table_name", *TRANSFORMATION_COLUMNS).agg(
        F.count("*").alias("config_rows"), F.max("updated_at").alias("updated_at")
    )
    config_summary = variants.groupBy("silver_table_name").agg(
        F.max(F.struct("updated_at", *TRANSFORMATION_COLUMNS))
        .dropFields("updated_at")
        .alias("current"),
        F.sum("config_rows").alias("config_rows"),
        F.count("*").alias("variants"),
    )
    return (
        worklist.distinct()
        .join(config_summary, "silver_table_name", "left")
        .select("silver_table_name", "current.*", "config_rows", "variants")
        .fillna(0, ["config_rows", "variants"])
    )
