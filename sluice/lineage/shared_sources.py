"""Dependency overlap analysis: identical source sets, similar source sets and frequent sources."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.control.dependencies import listings, get_target_sources
from sluice.operators import sets
from sluice.scratch import materialize


def _get_source_sets(dependencies: DataFrame) -> DataFrame:
    return get_target_sources(dependencies).toDF("owner", "item")


def find_identical_groups(dependencies: DataFrame) -> DataFrame:
    """Return each target whose source set is identical to another target's, with its group."""
    grouped = sets.group_identical_sets(_get_source_sets(dependencies)).filter(
        F.col("copies") > 1
    )
    return grouped.toDF("silver_table_name", "group_name", "group_size", "sources")


def find_similar_pairs(
    dependencies: DataFrame, min_similarity: float = 0.8, min_sources: int = 3
) -> DataFrame:
    """Return all target pairs whose sources have Jaccard similarity of at least ``min_similarity``.

    Targets with identical source sets all pair with each other. For large groups,
    :func:`find_identical_groups` gives the same information in one row per target.
    """
    pairs = sets.find_similar_sets(
        materialize(_get_source_sets(dependencies)), min_similarity, min_sources
    )
    return pairs.toDF("target_a", "target_b", "shared_sources", "similarity")


def mine_association_rules(
    dependencies: DataFrame, min_targets: int = 3, min_confidence: float = 0.75
) -> DataFrame:
    """Mine association rules of the form "targets that depend on A usually also depend on B"."""
    source_sets = materialize(_get_source_sets(dependencies))
    rules = sets.association_rules(source_sets, min_targets, min_confidence)
    return rules.toDF(
        "if_source", "then_source", "targets_with_both", "confidence", "lift"
    )


def estimate_frequent_sources(
    dependencies: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return all sources with at least ``min_share`` of references, and none below half of that.

    Builds a fixed-size frequent-items sketch in one pass to avoid shuffling by name. The error is
    at most 3.5 / ``sketch_size`` of all references, which is under a quarter of ``min_share``.
    """
    sketch_size = math.ceil(16 / min_share)
    top_k = F.call_function(
        "approx_top_k",
        F.col("bronze_table"),
        F.lit(math.ceil(2 / min_share)),
        F.lit(sketch_size),
    )
    return (
        listings(dependencies)
        .agg(top_k.alias("top"), F.count("*").alias("total_listings"))
        .select(F.inline("top").alias("bronze_table", "listings"), "total_listings")
        .filter(F.col("listings") >= 0.75 * min_share * F.col("total_listings"))
    )
