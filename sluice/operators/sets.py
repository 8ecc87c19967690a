"""Exact set similarity joins and association rules, without collecting sets or cross joining.

Sets are represented as distinct (owner, item) rows. Identical sets are first deduplicated to one
representative owner, so a large group of duplicates costs no more than a single set.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.joins import block_join, lookup_join
from sluice.operators.measures import row_number, running_sum
from sluice.operators.ordered import SlicedWindows
from sluice.scratch import materialize
from sluice.session import get_shuffle_partitions


def _to_fraction(value: float) -> Fraction:
    """Convert a threshold to an exact fraction so that rounding does not drop boundary cases."""
    if not 0 < value <= 1:
        raise ValueError(f"A threshold must be above 0 and at most 1, not {value}")
    return Fraction(value).limit_denominator()


def _min_required_count(ratio: Fraction, count: Column) -> Column:
    """Return ``ceil(ratio * count)`` using integer arithmetic."""
    scaled = count * ratio.numerator + (ratio.denominator - 1)
    return F.call_function("div", scaled, F.lit(ratio.denominator))


def group_identical_sets(members: DataFrame) -> DataFrame:
    """Group owners with identical sets, returning (owner, representative, copies, size).

    ``representative`` is the smallest owner in the group, ``copies`` is the number of owners and
    ``size`` is the number of items. Sets are matched by size and an order-independent 128-bit hash.
    """
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), "item")).alias(f"_hash{seed}")
        for seed in (1, 2)
    )
    owners = members.groupBy("owner").agg(*hashes, F.count("*").alias("size"))
    fingerprint_cols = ["_hash1", "_hash2", "size"]
    groups = owners.groupBy(*fingerprint_cols).agg(
        F.min("owner").alias("representative"), F.count("*").alias("copies")
    )
    return lookup_join(owners, groups, fingerprint_cols).select(
        "owner", "representative", "copies", "size"
    )


def _representative_members(members: DataFrame, owners: DataFrame) -> DataFrame:
    """Return (owner, item, copies, size) for the representative owner of each distinct set."""
    representatives = owners.filter(F.col("owner") == F.col("representative"))
    return lookup_join(members, representatives.drop("representative"), "owner")


def find_similar_sets(
    members: DataFrame, min_similarity: float, min_size: int = 1
) -> DataFrame:
    """Return (owner_a, owner_b, shared, similarity) for all owner pairs with a Jaccard similarity
    of at least ``min_similarity``, where ``owner_a < owner_b``.
    """
    owners = materialize(
        group_identical_sets(members).filter(F.col("size") >= min_size)
    )
    distinct_set_matches = _find_similar_distinct_sets(
        _representative_members(members, owners).drop("copies"),
        _to_fraction(min_similarity),
    )
    duplicate_sets = owners.filter(
        (F.col("owner") == F.col("representative")) & (F.col("copies") > 1)
    )
    matches = distinct_set_matches.union(
        duplicate_sets.select("owner", "owner", "size", F.lit(1.0))
    )

    def get_set_owners(side: str) -> DataFrame:
        return owners.select(
            F.col("representative").alias(f"set_{side}"),
            F.col("owner").alias(f"owner_{side}"),
        )

    matches_with_owner_a = materialize(
        lookup_join(get_set_owners("a"), matches, "set_a")
    )
    return (
        block_join(matches_with_owner_a, get_set_owners("b"), "set_b")
        .filter(
            (F.col("set_a") != F.col("set_b")) | (F.col("owner_a") < F.col("owner_b"))
        )
        .select(
            F.least("owner_a", "owner_b").alias("owner_a"),
            F.greatest("owner_a", "owner_b").alias("owner_b"),
            "shared",
            "similarity",
        )
    )


def _find_similar_distinct_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (set_a, set_b, shared, similarity) using the PPJoin filters of Xiao et al. (2008).

    With items sorted by ascending frequency, two similar sets must share an item in their
    prefixes. Frequent items outside the prefixes generate no candidates, and no match is missed.
    """
    item_frequencies = members.groupBy("item").agg(F.count("*").alias("sets"))
    ranked_items = materialize(
        SlicedWindows("owner")
        .scan(
            lookup_join(members, item_frequencies, "item"),
            ["sets", "item"],
            position=row_number(),
        )
        .filter(F.col("sets") > 1)
    )
    remaining_count = F.col("size") - F.col("position") + 1
    overlap_ratio = threshold / (1 + threshold)

    def get_prefix_items(side: str, ratio: Fraction) -> DataFrame:
        return ranked_items.filter(
            remaining_count >= _min_required_count(ratio, F.col("size"))
        ).select(
            "item",
            F.col("owner").alias(f"set_{side}"),
            F.col("size").alias(f"size_{side}"),
            remaining_count.alias(f"left_{side}"),
        )

    combined_size = F.col("size_a") + F.col("size_b")
    min_overlap = _min_required_count(overlap_ratio, combined_size)
    a_is_smaller = (F.col("size_a") < F.col("size_b")) | (
        (F.col("size_a") == F.col("size_b")) & (F.col("set_a") < F.col("set_b"))
    )
    pair_cols = ["set_a", "set_b", "size_a", "size_b"]
    candidates = (
        block_join(
            get_prefix_items("a", 2 * overlap_ratio),
            get_prefix_items("b", threshold),
            "item",
        )
        .filter(a_is_smaller & (F.least("left_a", "left_b") >= min_overlap))
        .select(*pair_cols)
        .distinct()
    )
    items_a = lookup_join(
        candidates, ranked_items.select(F.col("owner").alias("set_a"), "item"), "set_a"
    )
    items_b = ranked_items.select(F.col("owner").alias("set_b"), "item")
    similarity = F.col("shared") / (combined_size - F.col("shared"))
    return (
        lookup_join(items_a, items_b, ["set_b", "item"], "left_semi")
        .groupBy(*pair_cols)
        .agg(F.count("*").alias("shared"))
        .filter(F.col("shared") >= min_overlap)
        .select("set_a", "set_b", "shared", similarity.alias("similarity"))
    )


def _with_unique_ids(rows: DataFrame, name: str) -> DataFrame:
    """Add a unique ID column and materialize the result so the IDs are stable across reads."""
    return materialize(rows.withColumn(name, F.monotonically_increasing_id()))


def association_rules(
    members: DataFrame, min_support_count: int, min_confidence: float
) -> DataFrame:
    """Return pairwise association rules as (if_item, then_item, together, confidence, lift).

    The thresholds limit how many owners of ``if_item`` may lack ``then_item``, so ``then_item``
    must occur in the majority of any sample larger than twice that limit. Candidates are generated
    from the smallest such sets and then counted in the rest, which avoids expanding large sets
    into pairs. These steps use numeric IDs for sets and items instead of names.
    """
    owners = _with_unique_ids(group_identical_sets(members), "set_id")
    weighted_members = materialize(
        _representative_members(members, owners).drop("owner")
    )
    support_counts = weighted_members.groupBy("item").agg(
        F.sum("copies").alias("support")
    )
    frequent_items = _with_unique_ids(
        support_counts.filter(F.col("support") >= min_support_count), "item_id"
    )
    # Materialize because slicing reads its input twice: to compute boundaries and to assign rows.
    frequent_members = materialize(
        lookup_join(weighted_members, frequent_items, "item").drop("item")
    )
    rules = _find_high_confidence_pairs(
        frequent_members, min_support_count, _to_fraction(min_confidence)
    )

    def get_item_names(side: str) -> DataFrame:
        return frequent_items.select("item_id", "item").toDF(
            f"{side}_id", f"{side}_item"
        )

    confidence = F.col("together") / F.col("support")
    base_rate = F.col("then_support") / F.lit(owners.count())
    return lookup_join(
        lookup_join(rules, get_item_names("if"), "if_id"),
        get_item_names("then"),
        "then_id",
    ).select(
        "if_item",
        "then_item",
        "together",
        confidence.alias("confidence"),
        (confidence / base_rate).alias("lift"),
    )


def _find_high_confidence_pairs(
    members: DataFrame, min_support_count: int, min_confidence: Fraction
) -> DataFrame:
    """Return (if_id, then_id, support, then_support, together) for rules meeting both thresholds.

    ``members`` has (set_id, copies, size, item_id, support) for each item of each distinct set.
    """
    ordered_members = materialize(
        SlicedWindows("item_id").scan(
            members, ["size", "set_id"], seen=running_sum(F.col("copies"))
        )
    )
    consequents = ordered_members.select(
        "set_id",
        F.col("item_id").alias("then_id"),
        F.col("support").alias("then_support"),
    )

    def get_antecedents(max_copies: Column) -> DataFrame:
        copies = F.least("copies", max_copies).alias("copies")
        return ordered_members.filter(max_copies > 0).select(
            "set_id", F.col("item_id").alias("if_id"), "support", copies
        )

    required_count = F.greatest(
        F.lit(min_support_count), _min_required_count(min_confidence, F.col("support"))
    )
    max_misses = F.col("support") - required_count
    # Probe each item's first 2 * max_misses + 1 owners. The cutoff may split a set's duplicates.
    count_past_cutoff = F.col("seen") - (2 * max_misses + 1)
    probed = get_antecedents(F.col("copies") - count_past_cutoff)
    unprobed = get_antecedents(count_past_cutoff)

    rule_cols = ["if_id", "then_id", "support", "then_support"]
    # Numeric IDs compress so well that Spark would give a task too many rows to sort and aggregate.
    # Keep all shuffle partitions in the first join, and materialize the second before aggregating.
    candidates = materialize(
        block_join(
            probed,
            consequents,
            "set_id",
            partitions=get_shuffle_partitions(members.sparkSession),
        )
        .filter(
            (F.col("if_id") != F.col("then_id"))
            & (F.col("then_support") >= required_count)
        )
        .groupBy(*rule_cols)
        .agg(F.sum("copies").alias("copies"))
        .filter(F.col("copies") >= F.least(required_count, max_misses + 1))
    )
    pairs_to_check = lookup_join(
        unprobed, candidates.select("if_id", "then_id"), "if_id"
    )
    remaining_matches = lookup_join(
        pairs_to_check, consequents, ["set_id", "then_id"]
    ).select(*rule_cols, "copies")
    return (
        candidates.unionByName(materialize(remaining_matches))
        .groupBy(*rule_cols)
        .agg(F.sum("copies").alias("together"))
        .filter(F.col("together") >= required_count)
    )
