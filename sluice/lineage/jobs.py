"""Lineage jobs over the control tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.lineage import shared_sources
from sluice.lineage.columns import build_column_lineage
from sluice.lineage.table_graph import TableGraph
from sluice.sources.inputs import Inputs


def upstream_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each target's direct and transitive upstream tables, with their distance."""
    return TableGraph(Inputs(spark, data_dir).config).upstream_tables()


def load_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign targets to load waves in topological order."""
    return TableGraph(Inputs(spark, data_dir).config).waves()


def critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each target's earliest finish time and critical dependency in a full reload."""
    tables = Inputs(spark, data_dir)
    return TableGraph(tables.config).earliest_finishes(tables.audit)


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of targets with circular dependencies."""
    return TableGraph(Inputs(spark, data_dir).config).cycles()


def independent_load_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the targets into connected components that can be scheduled independently."""
    return TableGraph(Inputs(spark, data_dir).config).independent_groups()


def transitive_blocking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all targets downstream of sources whose latest load failed."""
    tables = Inputs(spark, data_dir)
    return TableGraph(tables.config).behind_failures(tables.bronze_status)


def approx_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many downstream targets each table's failure would affect."""
    return TableGraph(Inputs(spark, data_dir).config).blast_radius()


def sql_column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each column of the SQL-built targets to its bronze source columns."""
    return build_column_lineage(Inputs(spark, data_dir).config)


def identical_dependency_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the targets that have the same sources and can therefore share one trigger."""
    return shared_sources.find_identical_groups(Inputs(spark, data_dir).dependencies)


def similar_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of targets with nearly identical sources, as candidates for merging."""
    return shared_sources.find_similar_pairs(Inputs(spark, data_dir).dependencies)


def source_usage_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between sources to help detect missing dependencies."""
    return shared_sources.mine_association_rules(Inputs(spark, data_dir).dependencies)


def approx_top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent sources in the dependency lists in a single pass."""
    return shared_sources.estimate_frequent_sources(
        Inputs(spark, data_dir).dependencies
    )
