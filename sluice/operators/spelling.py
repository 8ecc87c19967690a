"""Fuzzy matching of words within edit distance 1, implemented as an equi-join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.joins import lookup_join
from sluice.scratch import materialize_to_parquet
from sluice.session import get_shuffle_partitions


def _build_join_key(position: Column, remainder: Column) -> Column:
    return F.struct(position.alias("cut"), remainder.alias("rest"))


def _explode_positions(words: DataFrame, beyond_end: int = 0) -> DataFrame:
    # Repartition first: Spark sizes tasks by input, which is much smaller than the exploded output.
    repartitioned = words.repartition(
        get_shuffle_partitions(words.sparkSession), "word"
    )
    positions = F.sequence(F.lit(0), F.length("word") + beyond_end)
    return repartitioned.withColumn("position", F.explode(positions))


def find_nearest_words(query_words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Find each query word's closest match in ``vocabulary`` (word, label) within one edit.

    Returns (word, distance, label), breaking ties by the smallest label and omitting unmatched
    words. The vocabulary is indexed by single-character deletions (position 0 deletes nothing).
    Each index key keeps only its smallest label, so the join never fans out, regardless of how
    many words are similar.
    """
    word, position = F.col("word"), F.col("position")
    deletion_variant = F.concat(
        F.left(word, position - 1), F.substr(word, position + 1)
    )
    substitution_key = _build_join_key(position, deletion_variant)
    insertion_key = _build_join_key(position, word)
    deletion_key = _build_join_key(F.lit(0), deletion_variant)
    probes = materialize_to_parquet(
        _explode_positions(query_words, beyond_end=1).select(
            word,
            F.least(position, F.lit(1)).alias("distance"),
            F.inline(F.array(substitution_key, insertion_key, deletion_key)),
        )
    )

    join_keys = ["cut", "rest"]
    entries = _explode_positions(vocabulary).select(
        "label", F.inline(F.array(substitution_key))
    )
    index = (
        lookup_join(
            entries, probes.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        .groupBy(*join_keys)
        .agg(F.min("label").alias("label"))
    )
    return (
        lookup_join(probes, index, join_keys)
        .groupBy("word")
        .agg(F.min(F.struct("distance", "label")).alias("best"))
        .select("word", "best.*")
    )
