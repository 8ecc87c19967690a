"""Cluster failure messages that are worded differently but describe the same cause.

Messages are normalized and deduplicated. Each token is indexed to the most frequent message that
contains it. A message is compared with the candidates indexed by its tokens and linked to the best
match that meets the Jaccard similarity threshold; the connected components form the clusters. The
cluster count therefore comes from the data, and cost scales with token count rather than pairwise.
Similarity is purely lexical, so translations of the same message are not clustered together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.control.status_log import deduplicate_reports
from sluice.functions.status import FAILED, NO_MESSAGE, has_status
from sluice.functions.text import mask_numbers
from sluice.operators.components import connected_components
from sluice.operators.joins import lookup_join
from sluice.scratch import materialize

# Stack trace lines show where a load failed, not why.
_TRACE_LINE_PATTERN = r"\n[ \t]+(?:at|in|File) [^\n]*"
# Scripts written without spaces are tokenized by character.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
_WORD_PATTERN = rf"[{_UNSPACED_SCRIPTS}]|[\p{{L}}_&&[^{_UNSPACED_SCRIPTS}]]+"


def _normalize_message(message_col: str) -> Column:
    """Strip stack trace lines, normalize whitespace and case, and mask numbers."""
    cleaned = F.regexp_replace(
        F.regexp_replace(message_col, _TRACE_LINE_PATTERN, ""), r"\s+", " "
    )
    return F.coalesce(F.nullif(mask_numbers(cleaned), F.lit("")), F.lit(NO_MESSAGE))


def _link_similar_messages(messages_df: DataFrame, min_similarity: float) -> DataFrame:
    """Return (node, upstream) edges from each message to its closest more frequent match."""
    tokens = F.array_distinct(F.regexp_extract_all("wording", F.lit(_WORD_PATTERN), 0))
    tokenized_df = messages_df.select("node", "failures", tokens.alias("words"))
    exploded_df = tokenized_df.select(
        "node", "failures", F.explode("words").alias("word")
    )
    token_index_df = exploded_df.groupBy("word").agg(
        F.max(F.struct("failures", "node"))["node"].alias("upstream")
    )
    candidates_df = (
        lookup_join(exploded_df, token_index_df, "word")
        .filter(F.col("node") != F.col("upstream"))
        .select("node", "upstream")
        .distinct()
    )
    upstream_df = tokenized_df.toDF("upstream", "other_failures", "other_words")
    intersection_size, union_size = (
        F.size(set_op("words", "other_words"))
        for set_op in (F.array_intersect, F.array_union)
    )
    return (
        lookup_join(
            lookup_join(candidates_df, tokenized_df, "node"), upstream_df, "upstream"
        )
        .withColumn("similarity", intersection_size / union_size)
        .filter(F.col("similarity") >= min_similarity)
        .groupBy("node")
        .agg(F.max_by("upstream", F.struct("similarity", "other_failures", "upstream")))
        .toDF("node", "upstream")
    )


def group_by_cause(logs: DataFrame, min_similarity: float = 0.3) -> DataFrame:
    """Return one row per normalized failure message, with its counts and ``cause``.

    Each cause is labelled with its most frequent message. ``min_similarity`` is the minimum
    Jaccard similarity between two messages' token sets for them to be linked.
    """
    is_bronze = F.col("layer") == "bronze"
    messages_df = materialize(
        deduplicate_reports(
            logs.filter(has_status(FAILED)), wording=_normalize_message("error_message")
        )
        .groupBy("wording")
        .agg(
            F.count("*").alias("failures"),
            F.count_if(is_bronze).alias("bronze_failures"),
            F.count_if(~is_bronze).alias("silver_failures"),
            F.count_distinct("table_name").alias("table_count"),
        )
        .withColumn("node", F.md5("wording"))
    )
    components_df = connected_components(
        materialize(_link_similar_messages(messages_df, min_similarity))
    )
    clustered_df = messages_df.join(components_df, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    causes_df = clustered_df.groupBy("component").agg(
        F.max(F.struct("failures", "wording"))["wording"].alias("cause"),
        F.count("*").alias("cause_wordings"),
        F.sum("failures").alias("cause_failures"),
    )
    return lookup_join(clustered_df, causes_df, "component").drop("component", "node")
