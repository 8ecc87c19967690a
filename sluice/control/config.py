"""Queries over the config table, which defines how each target is built (one row per version)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import parse_comma_list
from sluice.operators.aggregates import max_row_per_key

# Supported transformation types.
SQL = "SQL"
NOTEBOOK = "Notebook"

TRANSFORMATION_COLUMNS = ["transformation_logic_type", "transformation_logic"]

# Refresh interval in hours, by refresh frequency.
REFRESH_HOURS = {"hourly": 1, "daily": 24, "weekly": 168, "monthly": 720}


def get_current_values(config: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each target's latest row, breaking ties by the greatest values."""
    return max_row_per_key(
        config, ["silver_table_name"], ["updated_at", *columns]
    ).drop("updated_at")


def get_current_transformations(config: DataFrame) -> DataFrame:
    """Return the current transformation type and logic for each target."""
    return get_current_values(config, *TRANSFORMATION_COLUMNS)


def get_current_statements(config: DataFrame) -> DataFrame:
    """Return (silver_table_name, statement) for targets whose current transformation is SQL."""
    return (
        get_current_transformations(config)
        .filter(F.col("transformation_logic_type") == SQL)
        .select("silver_table_name", F.col("transformation_logic").alias("statement"))
    )


def get_declared_upstreams(config: DataFrame) -> DataFrame:
    """Return distinct (silver_table_name, upstream_table) pairs across all config rows.

    The comma-separated dependency lists can reference other targets as well as sources.
    """
    upstream = F.explode(parse_comma_list("dependencies")).alias("upstream_table")
    return config.select("silver_table_name", upstream).distinct()
