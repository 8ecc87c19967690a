"""Corpus preprocessing pipeline: language filtering, deduplication, mixing and tokenization.

Each stage takes (spark, docs, sf_dir) and operates only on ``docs``. All stages except the last
preserve the input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm import bpe, language, line_dedup, mixing, simhash
from sluice.llm.corpus import read_table, build_standard_mix
from sluice.llm.support.columns import unnest_columns, nest_columns
from sluice.llm.tokenizer import WordTokenizer
from sluice.scratch import release_scratch_files, materialize_to_parquet

# Below this score, no single language accounts for at least half of the text.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no dominant language, using a classifier trained on their labels.

    Null texts and texts without letters are dropped. If no document is labeled, all are dropped.
    """
    prediction = language.identify("text", language.train(docs))
    return docs.filter(prediction["score"] >= MIN_LANGUAGE_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences and boilerplate, keeping the first occurrence.

    Documents left without words are dropped, and ``n_chars`` is recomputed for modified texts.
    Null and empty texts pass through unchanged.
    """
    metadata = F.struct("*").withField("text", F.lit(""))
    cleaned = line_dedup.remove_repeated_runs(
        docs.select("doc_id", "text", metadata.alias("row"))
    )
    is_unchanged = F.col("removed_lines") == 0
    # Use explode: a filter would be pushed below the projection and clean every text twice.
    retained_text = F.when(is_unchanged | F.col("text").rlike(r"\S"), F.array("text"))
    return unnest_columns(
        cleaned.withColumn("text", F.explode(retained_text)),
        text=F.col("text"),
        n_chars=F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text")),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group.

    Null and empty texts form one group. Rows are also deduplicated by id, except for rows with a
    null id, which cannot be distinguished and are all kept.
    """
    groups = simhash.find_near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    canonical = groups.filter(F.col("doc_id") == F.col("component_id"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("row.text"))
    )
    retained = nest_columns(docs, doc_id=F.col("doc_id")).join(
        canonical, "doc_id", "left_semi"
    )
    deduplicated = retained.withColumn("place", row_number).filter(F.col("place") == 1)
    return unnest_columns(deduplicated).union(docs.filter(F.col("doc_id").isNull()))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights, preserving their ids.

    A null source is treated as a separate source. Texts without words are excluded.
    """
    nested = nest_columns(docs, doc_id=F.col("doc_id"), source=F.col("source"))
    return unnest_columns(
        build_standard_mix(nested, mixing.word_count("row.text")).repeated()
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, ids, n_tokens, decoded_sha256) for each row, treating null text as empty."""
    tokenizer = WordTokenizer.from_file()
    return bpe.encode(docs, tokenizer).withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "decoded_sha256": F.sha2(bpe.decode("ids", tokenizer), 256),
        }
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
        release_scratch_files(previous)
    return docs
