"""Length-limited Huffman codes are optimal, and token files round-trip."""

import heapq
import json
import zlib
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.llm import jobs, token_files
from sluice.llm.huffman import HuffmanCodec, code_lengths, concatenate
from sluice.llm.support import arrays
from sluice.llm.token_files import read_token_files, write_token_files
from tests.llm.support import EDGE_CASE_TEXTS, library_ids, read_table_rows
from tests.support import create_df, rows

TOKENS_SCHEMA = "doc_id long, ids array<int>"


@settings(deadline=None)
@given(st.lists(st.integers(1, 500), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal_prefix_code(counts, max_length):
    lengths = code_lengths(np.array(counts), max_length).tolist()
    valid_lengths = [
        candidate
        for candidate in product(range(1, max_length + 1), repeat=len(counts))
        if sum(0.5**bits for bits in candidate) <= 1
    ]
    assert tuple(lengths) in valid_lengths
    assert np.dot(lengths, counts) == np.dot(valid_lengths, counts).min()


def test_loose_limit_matches_huffman_cost_and_tight_limit_is_enforced():
    counts = 10**6 // np.arange(1, 3_001)
    heap, huffman_bits = sorted(counts.tolist()), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        huffman_bits += merged
    assert counts @ code_lengths(counts, 24) == huffman_bits
    assert code_lengths(counts, 12).max() == 12
    with pytest.raises(ValueError, match="3000 ids"):
        code_lengths(counts, 11)


def test_codewords_are_canonical():
    codec = HuffmanCodec(np.array([3, 1, 0, 3, 2], np.uint8), block_ids=2)
    _, checkpoints, data = concatenate(
        codec.encode(np.array([1, 4, 0, 3]), np.array([0, 4]))
    )
    assert data == bytes([0b0_10_110_11, 0b1_0000000])
    assert checkpoints.tolist() == [0, 3]


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.lists(st.integers(0, 29), max_size=40), min_size=1), st.integers(1, 9)
)
def test_blocks_decode_independently(documents, block_size):
    codec = HuffmanCodec(code_lengths(2 ** np.arange(30), 17), block_size)
    doc_lengths = np.array([len(ids) for ids in documents])
    flat_ids = np.array([token for ids in documents for token in ids], np.int64)
    _, checkpoints, data = concatenate(
        codec.encode(flat_ids, arrays.lengths_to_offsets(doc_lengths))
    )
    blocks = [
        ids[i : i + block_size]
        for ids in documents
        for i in range(0, len(ids), block_size)
    ]
    for block, checkpoint in zip(blocks, checkpoints, strict=True):
        decoded = codec.decode(data, np.array([checkpoint]), np.array([len(block)]))
        assert decoded.tolist() == block


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_IDS", 200_000)
    rng = np.random.default_rng(0)
    documents = [
        (n * 37 % 101 - 50, (rng.zipf(1.3, 300) % 70_000).tolist()) for n in range(101)
    ]
    documents += [
        (2**62, [69_999] * 600_000),
        (60, None),
        (61, []),
        (62, [5]),
        (62, [5]),
    ]
    df = create_df(spark, TOKENS_SCHEMA, [*documents, (None, [1])]).withColumn(
        "part", F.lit("extra")
    )
    write_token_files(df, f"{tmp_path}/tokens", 70_000, block_ids=100)

    expected = sorted((doc_id, ids or []) for doc_id, ids in documents)
    offsets = accumulate((len(ids) for _, ids in expected), initial=0)
    assert rows(read_token_files(spark, f"{tmp_path}/tokens")) == [
        (doc_id, offset, ids) for (doc_id, ids), offset in zip(expected, offsets)
    ]
    parts = json.loads((tmp_path / "tokens/manifest.json").read_text())["files"]
    assert len(parts) > 2

    truncated_path = tmp_path / "tokens" / parts[0]["name"]
    truncated_path.write_bytes(truncated_path.read_bytes()[:-3])
    with pytest.raises(Exception, match="ends within a frame"):
        read_token_files(spark, f"{tmp_path}/tokens").collect()


@pytest.mark.parametrize("documents", [[], [(1, [])], [(1, [3, 3, 3])]])
def test_round_trips_empty_input_or_single_distinct_token(spark, tmp_path, documents):
    write_token_files(
        create_df(spark, TOKENS_SCHEMA, documents), f"{tmp_path}/tokens", 4
    )
    assert (
        rows(read_token_files(spark, f"{tmp_path}/tokens"), "doc_id", "ids")
        == documents
    )


@pytest.mark.parametrize("token", [None, -1, 4])
def test_rejects_out_of_vocabulary_id(spark, tmp_path, token):
    with pytest.raises(Exception, match="from 0 to 3"):
        write_token_files(
            create_df(spark, TOKENS_SCHEMA, [(1, [0, token])]), f"{tmp_path}/tokens", 4
        )


def test_stored_tokens_match_reference_tokenizer(spark, data_dir, tmp_path):
    documents = [(-n - 1, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    documents += read_table_rows(data_dir, "documents", "doc_id", "text")
    create_df(spark, "doc_id long, text string", documents).write.parquet(
        f"{tmp_path}/documents"
    )
    expected, offset = [], 0
    for doc_id, text in sorted(documents):
        ids = np.array([*library_ids(text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert rows(jobs.stored_tokens(spark, str(tmp_path), str(tmp_path))) == expected
    assert (
        sum(part.stat().st_size for part in tmp_path.glob("tokens/*.huff"))
        < 1.3 * offset
    )
