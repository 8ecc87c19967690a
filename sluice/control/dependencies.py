"""Queries over the dependency table, which maps silver targets to their bronze sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import parse_json_array


def explode_dependencies(dependencies: DataFrame) -> DataFrame:
    """Explode each JSON array into one row per element, keeping nulls and duplicates.

    Any other text yields no rows, so the dependency check ignores comma-separated lists.
    """
    elements = F.posexplode(parse_json_array("bronze_tables")).alias(
        "offset", "bronze_table"
    )
    return dependencies.select("silver_table_name", elements).select(
        "silver_table_name",
        (F.col("offset") + 1).alias("list_position"),
        "bronze_table",
    )


def listings(dependencies: DataFrame) -> DataFrame:
    """Return (silver_table_name, bronze_table) for each non-null element, keeping duplicates."""
    return (
        explode_dependencies(dependencies)
        .filter(F.isnotnull("bronze_table"))
        .drop("list_position")
    )


def get_target_sources(dependencies: DataFrame) -> DataFrame:
    """Return the distinct sources of each target across all of its dependency rows."""
    return listings(dependencies).distinct()


def get_target_sources_outer(dependencies: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct sources per target and ``columns``, keeping targets with no sources.

    Rows with a null ``bronze_table`` are placeholders and must be excluded from counts.
    """
    source = F.explode_outer(parse_json_array("bronze_tables")).alias("bronze_table")
    return dependencies.select("silver_table_name", *columns, source).distinct()
