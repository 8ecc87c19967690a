"""Test word-level BPE encoding and decoding against the tokenizers library on full texts."""

import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.llm import bpe, jobs, word_cache
from sluice.llm.tokenizer import WordTokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    library_ids,
    library_tokenizer,
    read_table_rows,
)
from tests.support import create_df, rows

DOCUMENTS_SCHEMA = "doc_id long, text string"
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　,.'!<1aZé語😀",
    " ",
    " ",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return WordTokenizer.from_file()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_cached_word_encoding_matches_full_text_encoding(tokenizer, texts):
    ids, offsets = tokenizer.encode_texts(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(library_ids, texts)
    )


def test_encoding_is_correct_after_repeated_cache_overflow(monkeypatch):
    monkeypatch.setattr(word_cache, "SLOT_BITS", 3)
    monkeypatch.setattr(word_cache, "STORED_IDS", 400)
    small_cache_tokenizer = WordTokenizer.from_file()
    rng = random.Random(2)
    for _ in range(50):
        text = " ".join(
            "y" * rng.choice([1, 22, 23, 24]) + rng.choice("ab\0") for _ in range(30)
        )
        assert small_cache_tokenizer.encode_texts(pa.array([text]))[
            0
        ].tolist() == library_ids(text)


def test_unicode_letter_encoding_matches_library(tokenizer):
    words = [f" the{chr(cp)}ing" for cp in range(0, 0x32400, 7) if chr(cp).isalpha()]
    assert tokenizer.encode_words(pa.array(words)).to_pylist() == list(
        map(library_ids, words)
    )


@pytest.mark.parametrize("broadcast_words", [0, 300])
def test_round_trips_edge_case_and_duplicate_rows(spark, tokenizer, broadcast_words):
    rng = random.Random(3)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(FRAGMENTS, k=40)) for _ in range(400)
    ]
    texts.append(" ".join(f"w{rng.randrange(9_000)}" for _ in range(30_000)))
    documents = [
        *enumerate(texts),
        (4, "one"),
        (4, "another text"),
        (None, "no id"),
        (None, ""),
    ]
    df = create_df(spark, DOCUMENTS_SCHEMA, documents).withColumns(
        {"word": F.lit(1), "ids": F.lit(2)}
    )
    encoded_df = bpe.encode(df, tokenizer, broadcast_words=broadcast_words)
    decoded_df = encoded_df.withColumn("text", bpe.decode("ids", tokenizer))
    expected = [(doc_id, library_ids(text), text or "") for doc_id, text in documents]
    assert sorted(map(repr, rows(decoded_df))) == sorted(map(repr, expected))


def test_word_table_has_one_row_per_distinct_word(spark, tokenizer):
    words_df = bpe.build_word_table(
        create_df(spark, DOCUMENTS_SCHEMA, [(1, "a b b, b"), (2, "a")]), tokenizer
    )
    assert rows(words_df) == [
        (w, n, library_ids(w)) for w, n in [(" b", 3), (",", 1), ("a", 2)]
    ]


def test_decoding_arbitrary_ids_matches_library(spark, tokenizer):
    rng = random.Random(4)
    id_lists = [[rng.randrange(300) for _ in range(12)] for _ in range(500)]
    id_lists += [list(range(50_257)), [], [99_999, 64]]
    df = create_df(
        spark,
        "n int, ids array<int>",
        [*enumerate(id_lists), (-2, None), (-1, [None, 64])],
    )
    decoded = rows(df.select("n", bpe.decode("ids", tokenizer)))
    expected_texts = library_tokenizer().decode_batch(
        id_lists, skip_special_tokens=False
    )
    assert decoded == [(-2, ""), (-1, "a"), *enumerate(expected_texts)]


def test_handles_empty_input(spark, tokenizer):
    encoded_df = bpe.encode(create_df(spark, DOCUMENTS_SCHEMA, []), tokenizer)
    assert rows(encoded_df.select(bpe.decode("ids", tokenizer))) == []


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(library_tokenizer().to_str())
    with pytest.raises(ValueError, match="byte-level"):
        WordTokenizer(json.dumps(config | {"normalizer": {"type": "Lowercase"}}))


def test_job_matches_library(spark, data_dir):
    expected = []
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        ids = np.array(library_ids(text), "<u4")
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, text.encode()))
        expected.append((doc_id, len(ids), *digests))
    assert rows(jobs.bpe_round_trip(spark, data_dir)) == expected
