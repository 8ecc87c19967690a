"""Jobs that run the corpus operators on the ``documents``, ``embeddings`` and ``pages`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import (
    bpe,
    embedding_dedup,
    hamming_search,
    html_text,
    language,
    line_dedup,
    mixing,
    simhash,
    token_files,
    warc_captures,
    warc_files,
)
from sluice.llm.corpus import END_OF_DOCUMENT_ID, read_table, build_standard_mix
from sluice.llm.tokenizer import WordTokenizer, pack_token_ids, token_ids
from sluice.scratch import resolve_job_folder, materialize_to_parquet


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of every ``query_every``-th embedding by its sign bits."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    codes_df = embeddings_df.select(
        "vec_id", hamming_search.binarize_vector("embedding").alias("code")
    )
    return hamming_search.find_nearest_codes(
        codes_df, codes_df.filter(F.col("vec_id") % query_every == 0), k
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write Huffman-encoded token files, read them back and summarize each document."""
    tokenizer = WordTokenizer.from_file()
    output_dir = resolve_job_folder(spark, work_dir, "tokens")
    tokens_df = read_table(spark, data_dir, "documents").select(
        "doc_id", token_ids("text", tokenizer, END_OF_DOCUMENT_ID).alias("ids")
    )
    token_files.write_token_files(tokens_df, output_dir, tokenizer.vocabulary_size)
    return token_files.read_token_files(spark, output_dir, packed=True).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the word count each document contributes to the standard mix and its source target."""
    documents_df = read_table(spark, data_dir, "documents")
    word_counts_df = materialize_to_parquet(
        documents_df.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )
    mix = build_standard_mix(word_counts_df, F.col("size"))
    # Safe to broadcast: a mix has at most MAX_PATTERNS sources, each with a single name.
    targets_df = F.broadcast(mix.sources.withColumnRenamed("source", "name"))
    return mix.documents.join(
        targets_df, F.col("source").eqNullSafe(F.col("name"))
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    tokenizer = WordTokenizer.from_file()
    return bpe.encode(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(pack_token_ids("ids"), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", tokenizer), 256).alias("decoded_sha256"),
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose SimHash fingerprints differ in at most three bits."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on a 75% split and predict the language of every document."""
    documents_df = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    prediction = language.identify(
        "text", language.train(documents_df.filter(~is_held_out))
    )
    return documents_df.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("verdict")
    ).select(
        "doc_id",
        "held_out",
        F.col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        "verdict.spans",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back and summarize each capture."""
    output_dir = resolve_job_folder(spark, work_dir, "warc")
    warc_files.write_archives(read_table(spark, data_dir, "pages"), output_dir)
    records_df = warc_files.read_records(spark, output_dir)
    page_id, refers_to = (
        warc_captures.get_metadata_value(
            metadata_column, warc_files.PAGE_ID_FIELD
        ).cast("long")
        for metadata_column in ("metadata", "original.metadata")
    )
    return warc_captures.assemble_captures(records_df, payloads=False).select(
        page_id.alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        refers_to.alias("refers_to"),
        F.size("requests").alias("requests"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with duplicate runs of lines removed, keeping first occurrences."""
    documents_df = read_table(spark, data_dir, "documents")
    return line_dedup.remove_repeated_runs(documents_df.select("doc_id", "text"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with cosine similarity of at least 0.95 and keep the first in each group."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages_df = read_table(spark, data_dir, "pages")
    text = html_text.extract_main_text("html", html_text.train(pages_df))
    extracted_df = pages_df.select("page_id", "url", text.alias("text"))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))
