"""BPE encoding using a lookup table of distinct words, and decoding using a vocabulary join.

Spark splits the texts into words, and each distinct word is encoded once. Joining that table back
by position would shuffle every word in the corpus twice, so the join is split in two. The most
frequent words, which are also the hot keys, use a map-side broadcast join. Only occurrences of the
remaining words are shuffled: once to join with the table and once to regroup by document.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.huffman import (
    ENCODED_DOCUMENT_SCHEMA,
    HuffmanCodec,
    code_lengths,
    concatenate,
)
from sluice.llm.support import arrays
from sluice.llm.support.tasks import apply_arrow_udf
from sluice.llm.tokenizer import ID_LISTS, WordTokenizer, split_words
from sluice.operators.joins import lookup_join
from sluice.scratch import release_scratch_files, materialize_to_parquet

MAX_BROADCAST_WORDS = 400_000
MAX_BROADCAST_WORD_BYTES = 32

# Until its rare words are resolved, a document is stored as an "outline": the Huffman-coded,
# 1-based frequency ranks of its words, with a placeholder for each word that is not broadcast.
_RARE_WORD_PLACEHOLDER = 0
_RANK_BITS = 22


def build_word_table(
    documents: DataFrame, tokenizer: WordTokenizer, text_column: str = "text"
) -> DataFrame:
    """Return (word, count, ids) for each distinct word in the documents."""
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)
    words = documents.select(F.explode(split_words(text_column)).alias("word"))
    token_ids = apply_arrow_udf(
        lambda batch: tokenizer_bc.value.encode_words(batch), "array<int>", "word"
    )
    return words.groupBy("word").count().withColumn("ids", token_ids)


def encode(
    documents: DataFrame,
    tokenizer: WordTokenizer,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return (id, ids) for every row, matching the tokenizer library's output for the full text.

    Null or empty text produces no token ids. Document ids may be null or duplicated, since each
    row is encoded independently. Other columns are ignored, and empty input returns no rows.
    ``broadcast_words`` can be up to four million and does not affect the result.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast
    word_table = materialize_to_parquet(
        build_word_table(documents, tokenizer, text_column)
    )
    frequent_words = _collect_frequent_words(word_table, broadcast_words)
    frequent_counts = frequent_words["count"].to_numpy()
    rare_count = (
        word_table.select(F.sum("count")).first()[0] or 0
    ) - frequent_counts.sum()
    codec_bc = broadcast(
        HuffmanCodec(
            code_lengths(np.append(rare_count, frequent_counts), _RANK_BITS),
            block_ids=512,
        )
    )
    rank_lookup = apply_arrow_udf(
        partial(
            _lookup_word_ranks,
            broadcast(frequent_words["word"].combine_chunks()),
            codec_bc,
        ),
        f"struct<outline:{ENCODED_DOCUMENT_SCHEMA},rare_words:array<string>>",
        split_words(text_column),
    )
    outlines = materialize_to_parquet(
        documents.select(
            F.col(id_column).alias("id"), rank_lookup.alias("parts")
        ).select(F.monotonically_increasing_id().alias("row"), "id", "parts.*")
    )
    rare_ids = _lookup_rare_word_ids(outlines, word_table)
    release_scratch_files(word_table)
    expand_ranks = partial(
        _expand_ranks_to_ids,
        broadcast(frequent_words["ids"].cast(ID_LISTS).combine_chunks()),
        codec_bc,
    )
    return outlines.join(rare_ids, "row", "left").select(
        F.col("id").alias(id_column),
        apply_arrow_udf(expand_ranks, "array<int>", "outline", "rare_ids").alias("ids"),
    )


def decode(ids: Column | str, tokenizer: WordTokenizer) -> Column:
    """Decode an array of token ids to text using a broadcast vocabulary lookup.

    Special tokens are included in the output, null and unknown ids are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD. A null array decodes to an empty string.
    """
    pieces = tokenizer.pieces()
    vocabulary_bc = SparkSession.active().sparkContext.broadcast(
        pa.record_batch(
            {"id": pa.array(list(pieces), pa.int32()), "piece": list(pieces.values())}
        )
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        indices = pc.index_in(id_lists.flatten(), vocabulary_bc.value["id"])
        data, offsets = arrays.flatten_bytes(vocabulary_bc.value["piece"].take(indices))
        return arrays.binary_array(data, offsets[arrays.list_offsets(id_lists)])

    return F.make_valid_utf8(
        apply_arrow_udf(decode_batch, "binary", ids).cast("string")
    )


def _collect_frequent_words(word_table: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` short words and their token ids, in descending frequency order."""
    short_words = word_table.filter(F.octet_length("word") <= MAX_BROADCAST_WORD_BYTES)
    # Safe to collect: a corpus of n words has fewer than sqrt(2n) distinct counts.
    histogram = short_words.groupBy("count").agg(F.count("*").alias("words")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) > limit
    ]
    frequent_words = short_words.filter(
        F.col("count") > int(excluded_counts.max(initial=0))
    )
    return frequent_words.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )


def _lookup_rare_word_ids(outlines: DataFrame, word_table: DataFrame) -> DataFrame:
    """Return (row, rare_ids): the token ids of each document's rare words, ordered by position."""
    occurrences = outlines.select(
        "row", F.posexplode("rare_words").alias("position", "word")
    )
    # Materialize between the two shuffles so they never use disk space at the same time.
    joined = materialize_to_parquet(
        lookup_join(occurrences, word_table, "word").select("row", "position", "ids")
    )
    ordered_ids = F.sort_array(F.collect_list(F.struct("position", "ids")))["ids"]
    # Each task sees only a few words per document, so map-side aggregation would not help.
    grouped = materialize_to_parquet(
        joined.repartition("row").groupBy("row").agg(ordered_ids.alias("rare_ids"))
    )
    release_scratch_files(joined)
    return grouped


def _lookup_word_ranks(
    frequent: Broadcast[pa.Array], code: Broadcast[HuffmanCodec], texts: pa.Array
) -> pa.Array:
    """Look up each text's words in ``frequent``; return the encoded ranks and unmatched words."""
    words = texts.flatten()
    offsets = arrays.list_offsets(texts)
    ranks = pc.index_in(words, frequent.value).fill_null(-1).to_numpy() + 1
    rare_indices = np.flatnonzero(ranks == _RARE_WORD_PLACEHOLDER)
    rare_words = arrays.list_array(
        words.take(rare_indices), np.searchsorted(rare_indices, offsets)
    )
    fields = [code.value.encode(ranks, offsets), rare_words]
    return pa.StructArray.from_arrays(fields, ["outline", "rare_words"])


def _expand_ranks_to_ids(
    frequent_ids: Broadcast[pa.Array],
    code: Broadcast[HuffmanCodec],
    outlines: pa.Array,
    rare_ids: pa.Array,
) -> pa.Array:
    """Decode word ranks and map them to token ids, filling placeholders from ``rare_ids``."""
    sizes, checkpoints, data = concatenate(outlines)
    ranks = code.value.decode(data, checkpoints, code.value.block_sizes(sizes))
    rare_id_lists = rare_ids.flatten().cast(ID_LISTS)
    ranks[ranks == _RARE_WORD_PLACEHOLDER] = (
        len(frequent_ids.value) + 1 + np.arange(len(rare_id_lists))
    )
    id_lists = pa.concat_arrays([frequent_ids.value, rare_id_lists]).take(ranks - 1)
    return arrays.list_array(
        id_lists.values, id_lists.offsets.to_numpy()[arrays.lengths_to_offsets(sizes)]
    )
