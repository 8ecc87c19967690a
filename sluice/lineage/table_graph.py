"""Table dependency graph built from the config, used for load scheduling and impact analysis.

Only targets have upstream dependencies, so traversals iterate over target-to-target edges only.
The much larger set of edges to sources is joined once, before or after the traversal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.control.config import get_declared_upstreams
from sluice.control.status_log import has_valid_duration, latest_status
from sluice.functions.status import FAILED, has_status
from sluice.functions.times import SECOND, micros_between, to_whole_units
from sluice.operators import components, traversal
from sluice.operators.aggregates import max_row_per_key
from sluice.operators.joins import lookup_join
from sluice.operators.paths import longest_paths
from sluice.scratch import materialize_to_parquet

# Theta sketches with 2 ** 11 entries are exact up to that many targets, with about 2% error beyond.
SKETCH_LG_ENTRIES = 11


def _label_components(members: DataFrame, column_prefix: str) -> DataFrame:
    """Label each (node, component) row with its component's smallest node name and size."""
    component_stats = members.groupBy("component").agg(
        F.min("node").alias(f"{column_prefix}_name"),
        F.count("*").alias(f"{column_prefix}_size"),
    )
    labelled = lookup_join(members, component_stats, "component").drop("component")
    return labelled.withColumnRenamed("node", "silver_table_name")


class TableGraph:
    """Dependency graph of the configured targets, built from all config rows."""

    def __init__(self, config: DataFrame):
        self._targets = config.select(
            F.col("silver_table_name").alias("node")
        ).distinct()
        target_flags = self._targets.toDF("upstream").withColumn(
            "is_target", F.lit(True)
        )
        edges = get_declared_upstreams(config).toDF("node", "upstream")
        self._links = materialize_to_parquet(
            lookup_join(edges, target_flags, "upstream", "left").fillna(False)
        )
        self._between_targets = self._links.filter("is_target").select(
            "node", "upstream"
        )

    def upstream_tables(self) -> DataFrame:
        """Return each target's transitive upstreams, excluding itself, with shortest distances."""
        seeds = self._between_targets.withColumnRenamed("upstream", "origin")
        ancestors = traversal.traverse_downstream(self._between_targets, seeds)
        indirect_edges = lookup_join(
            ancestors, self._links.withColumnRenamed("node", "origin"), "origin"
        )
        return (
            self._links.withColumn("distance", F.lit(0))
            .unionByName(indirect_edges.drop("origin"))
            .filter(F.col("node") != F.col("upstream"))
            .groupBy("node", "upstream")
            .agg(F.min("distance") + 1, F.max("is_target"))
            .toDF("silver_table_name", "upstream_table", "distance", "is_target")
        )

    def waves(self) -> DataFrame:
        """Assign each target a load ``wave``, one higher than that of its last upstream target.

        The wave is null for targets in or downstream of a cycle.
        """
        paths = longest_paths(
            self._between_targets, self._targets.withColumn("weight", F.lit(1))
        )
        return self._targets.join(paths, "node", "left").select(
            F.col("node").alias("silver_table_name"),
            (F.col("length") - 1).cast("int").alias("wave"),
        )

    def earliest_finishes(self, audit: DataFrame) -> DataFrame:
        """Compute each target's earliest finish time from the latest completed load durations.

        ``held_up_by`` is the upstream target that finishes last. Targets in or downstream of a
        cycle never finish and are omitted.
        """
        completed_loads = audit.filter(has_valid_duration())
        latest_loads = max_row_per_key(
            completed_loads, ["table_name"], ["start_time", "end_time"]
        )
        seconds = to_whole_units(micros_between("start_time", "end_time"), SECOND)
        weights = latest_loads.select(
            F.col("table_name").alias("node"), seconds.alias("weight")
        )
        durations = materialize_to_parquet(
            self._targets.join(weights, "node", "left").fillna(0)
        )
        finish_times = longest_paths(self._between_targets, durations)
        critical_upstream = (
            lookup_join(
                self._between_targets,
                finish_times.toDF("upstream", "length"),
                "upstream",
            )
            .groupBy("node")
            .agg(F.min(F.struct(-F.col("length"), "upstream"))["upstream"])
        )
        return (
            durations.join(finish_times, "node")
            .join(critical_upstream, "node", "left")
            .toDF("silver_table_name", "own_seconds", "finish_seconds", "held_up_by")
        )

    def cycles(self) -> DataFrame:
        """Return the targets in dependency cycles, labelled by strongly connected component."""
        return _label_components(
            components.find_cyclic_components(self._between_targets), "cycle"
        )

    def independent_groups(self) -> DataFrame:
        """Label every target with its weakly connected component over target-to-target edges."""
        node_components = components.connected_components(self._between_targets)
        component = F.coalesce("component", "node")
        members = self._targets.join(node_components, "node", "left").withColumn(
            "component", component
        )
        return _label_components(members, "group")

    def behind_failures(self, status: DataFrame) -> DataFrame:
        """Return targets downstream of tables whose latest load failed, and the nearest failure."""
        failed_loads = latest_status(status).filter(has_status(FAILED))
        failed_tables = failed_loads.select(F.col("bronze_table").alias("upstream"))
        failed_edges = lookup_join(self._links, failed_tables, "upstream")
        seeds = failed_edges.withColumnRenamed("upstream", "origin")
        nearest_failure = F.min(F.struct("distance", "origin"))
        return (
            traversal.traverse_downstream(self._between_targets, seeds)
            .groupBy(F.col("node").alias("silver_table_name"))
            .agg(
                F.count("*").alias("failed_sources"),
                nearest_failure["distance"].alias("distance"),
                nearest_failure["origin"].alias("root_cause"),
            )
        )

    def blast_radius(self, lg_entries: int = SKETCH_LG_ENTRIES) -> DataFrame:
        """Count each table's direct dependents and estimate its total downstream targets.

        Both counts exclude the table itself.
        """
        sketches = traversal.downstream_sketches(
            self._between_targets, self._targets, lg_entries
        )
        dependents = self._links.filter(F.col("node") != F.col("upstream"))
        downstream_sketch = F.theta_union_agg("sketch", lg_entries)
        self_sketch = F.theta_sketch_agg(F.xxhash64("upstream"), lg_entries)
        estimate = F.theta_sketch_estimate(
            F.theta_difference(downstream_sketch, self_sketch)
        )
        return (
            lookup_join(dependents, sketches, "node")
            .groupBy(F.col("upstream").alias("table_name"))
            .agg(
                F.count("*").alias("direct_targets"),
                F.greatest(F.count("*"), estimate).alias("affected_targets"),
            )
        )
