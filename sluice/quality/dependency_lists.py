"""Repair dependency lists the gate cannot parse and suggest fixes for unmatched source names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.control.dependencies import get_target_sources
from sluice.functions.text import (
    clean_names,
    parse_comma_list,
    normalize_text,
    is_blank,
    parse_json_array,
)
from sluice.operators.joins import lookup_join
from sluice.operators.spelling import find_nearest_words
from sluice.scratch import materialize
from sluice.sources.database import Database

REPAIRED_TABLE = "repaired_dependencies"
QUARANTINE_TABLE = "dependency_quarantine"


def parse_dependency_lists(dependencies: DataFrame) -> DataFrame:
    """Add each row's ``list_format`` and its cleaned, sorted ``sources``.

    The format is 'json', 'csv', 'missing' or 'malformed'; the last two have null sources.
    Unparseable text containing a bracket, brace or double quote is treated as malformed JSON
    rather than split on commas.
    """
    raw_list = F.col("bronze_tables")
    list_format = F.col("list_format")
    detected_format = (
        F.when(is_blank(raw_list), "missing")
        .when(F.isnotnull("elements"), "json")
        .when(~raw_list.rlike(r'[\[\]{}"]'), "csv")
        .otherwise("malformed")
    )
    source_names = F.when(list_format == "json", clean_names(F.col("elements"))).when(
        list_format == "csv", parse_comma_list(raw_list)
    )
    return (
        dependencies.withColumn("elements", parse_json_array(raw_list))
        .withColumn("list_format", detected_format)
        .withColumn("sources", F.sort_array(source_names))
        .drop("elements")
    )


def repair_dependency_lists(dependencies: DataFrame, database: Database) -> DataFrame:
    """Write parseable rows with their lists as JSON arrays and quarantine the rest.

    Returns the detected format and parsed sources for each row.
    """
    parsed = materialize(parse_dependency_lists(dependencies))
    is_parseable = F.isnotnull("sources")
    repaired = parsed.filter(is_parseable).withColumn(
        "bronze_tables", F.to_json("sources")
    )
    database.replace(REPAIRED_TABLE, repaired.select(*dependencies.columns))
    database.replace(QUARANTINE_TABLE, parsed.filter(~is_parseable).drop("sources"))
    return parsed.select("silver_table_name", "list_format", "sources")


def suggest_source_names(dependencies: DataFrame, status: DataFrame) -> DataFrame:
    """Suggest a name from the status log within edit distance 1 of each unreported source.

    Matching ignores case and leading or trailing spaces.
    """
    reported_sources = materialize(
        status.select(F.col("table_name").alias("bronze_table")).distinct()
    )
    unmatched_sources = materialize(
        get_target_sources(dependencies)
        .groupBy("bronze_table")
        .agg(F.count("*").alias("listed_by"))
        .join(reported_sources, "bronze_table", "left_anti")
        .withColumn("word", normalize_text("bronze_table"))
    )
    vocabulary = reported_sources.groupBy(
        normalize_text("bronze_table").alias("word")
    ).agg(F.min("bronze_table").alias("label"))
    nearest_matches = find_nearest_words(
        unmatched_sources.select("word").distinct(), vocabulary
    )
    return lookup_join(unmatched_sources, nearest_matches, "word", "left").select(
        "bronze_table",
        "listed_by",
        F.col("label").alias("suggestion"),
        F.col("distance").alias("edit_distance"),
    )
