"""Byte-level BPE tokenizers from the ``tokenizers`` library, applied word by word.

These tokenizers pre-tokenize text with a fixed regex and never merge across a split. A *word*
here is the span between two positions where that regex is guaranteed to split, regardless of its
Unicode version. The token ids of a text are therefore the concatenated token ids of its words.
"""

from __future__ import annotations

import json
import os
import re
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sluice.llm.support import arrays, files
from sluice.llm.support.columns import sanitize_utf8
from sluice.llm.support.tasks import apply_arrow_udf
from sluice.llm.word_cache import WordCache

DEFAULT_FILE = "byte_bpe_50k.json"
ID_LISTS = pa.list_(pa.int32())
WORD_BATCH_SIZE = 4_096
WORDS_PER_SEQUENCE = 128

# Leading whitespace plus either letters up to a comma or period, or everything up to the next whitespace.
_WORD_PATTERN = r"(?U)\s*+(?:\p{L}++(?=[\s,.])|\S++)|\s++"
# The pre-tokenizer regex never splits a word that matches this pattern.
_PLAIN_WORD_PATTERN = r"^ ?\pL+$"
_SEPARATOR = "\0"
# The UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class WordTokenizer:
    """A broadcastable tokenizer built from the contents of a tokenizer file."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        if not _supports_word_splitting(settings):
            raise ValueError(
                "Only byte-level BPE with the standard split pattern is supported"
            )
        self._definition = definition
        self._added = [token["content"] for token in settings["added_tokens"]]

    @classmethod
    def from_file(cls, path: str | None = None) -> WordTokenizer:
        """Load a tokenizer from ``path``, which defaults to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        with files.read(path if ":" in path else os.path.abspath(path)) as file:
            return cls(file.read().decode())

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    @cached_property
    def _library(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self.encode_words)

    @cached_property
    def _merger(self) -> Tokenizer:
        """A tokenizer with the same BPE model but with regex splitting disabled."""
        tokenizer = Tokenizer(self._library.model)
        tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        return tokenizer

    @cached_property
    def _separator_id(self) -> int | None:
        """The separator's token id if it never merges and can safely delimit plain words, else None."""
        ids = [
            id_ for id_, piece in self.pieces().items() if _SEPARATOR.encode() in piece
        ]
        return (
            ids[0] if len(ids) == 1 and not any(map(str.isalpha, self._added)) else None
        )

    @property
    def vocabulary_size(self) -> int:
        """The highest token id plus one."""
        return max(self._library.get_vocab().values()) + 1

    def pieces(self) -> dict[int, bytes]:
        """Return a mapping from each token id to its raw bytes."""
        # The vocabulary maps printable bytes to themselves and the rest to code points from U+0100.
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
        ]
        non_printable = (byte for byte in range(256) if byte not in printable)
        byte_decoder = dict(enumerate(non_printable, start=256))

        def token_to_bytes(token: str) -> bytes:
            if token in self._added:
                return token.encode()
            return token.translate(byte_decoder).encode("latin-1")

        return {
            id_: token_to_bytes(token)
            for token, id_ in self._library.get_vocab().items()
        }

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word from the underlying tokenizer."""
        if self._separator_id is None:
            return self._encode_singly(words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        other_words = words.filter(~is_plain)
        plain_words = words.filter(is_plain)
        encoded = pa.concat_arrays(
            [self._encode_singly(other_words), self._encode_strung(plain_words)]
        )
        return encoded.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def _encode_singly(self, words: pa.Array) -> pa.Array:
        batches = (
            words[i : i + WORD_BATCH_SIZE]
            for i in range(0, len(words), WORD_BATCH_SIZE)
        )
        encode = partial(self._library.encode_batch_fast, add_special_tokens=False)
        return pa.array(
            [
                encoding.ids
                for batch in batches
                for encoding in encode(batch.to_pylist())
            ],
            ID_LISTS,
        )

    def _encode_strung(self, words: pa.Array) -> pa.Array:
        """Encode plain words as separator-delimited sequences, which halves the time per word."""
        data, offsets = arrays.flatten_bytes(
            pc.binary_join_element_wise(words, "", _SEPARATOR)
        )
        sequence_offsets = np.append(offsets[:-1:WORDS_PER_SEQUENCE], offsets[-1])
        sequences = (
            arrays.binary_array(data, sequence_offsets).cast(pa.string()).to_pylist()
        )
        encoded = (
            self._merger.encode_batch_fast([sequence])[0].ids for sequence in sequences
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        word_ends = np.flatnonzero(ids == self._separator_id)
        return arrays.list_array(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. Only uncached words are tokenized."""
        data, text_offsets = arrays.flatten_bytes(texts)
        word_offsets = self._word_offsets(data, text_offsets)
        ids, token_counts = self._cache.ids_of(data, word_offsets)
        return (
            ids,
            arrays.lengths_to_offsets(token_counts)[
                np.searchsorted(word_offsets, text_offsets)
            ],
        )

    def _word_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Find word boundaries: before a word's leading space, and between a-z and a comma or period."""
        can_follow_space = np.ones(256, bool)
        can_follow_space[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in self._added)]
        ] = False
        current_bytes, next_bytes = data[:-1], data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (current_bytes == ord(" ")) & can_follow_space[next_bytes]
        next_is_punctuation = (next_bytes == ord(",")) | (next_bytes == ord("."))
        is_boundary[1:-1] |= (
            next_is_punctuation
            & (current_bytes >= ord("a"))
            & (current_bytes <= ord("z"))
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)


def _supports_word_splitting(settings: dict) -> bool:
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        settings["normalizer"] is None
        and (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s,.]", token["content"])
            for token in settings["added_tokens"]
        )
    )


def split_words(text: Column | str) -> Column:
    """Split text into words that concatenate back to the same text; null gives an empty array."""
    return F.regexp_extract_all(sanitize_utf8(text), F.lit(_WORD_PATTERN), 0)


def token_ids(
    text: Column | str, tokenizer: WordTokenizer, end_id: int | None = None
) -> Column:
    """Encode text as token ids, appending ``end_id`` if given; null is treated as empty."""
    broadcast_tokenizer = SparkSession.active().sparkContext.broadcast(tokenizer)

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = broadcast_tokenizer.value.encode_texts(texts)
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return arrays.list_array(ids, offsets)

    return apply_arrow_udf(encode, "array<int>", sanitize_utf8(text))


def pack_token_ids(
    ids: Column | str, dtype: str = "<u4", vocabulary_size: int = 1 << 31
) -> Column:
    """Pack an array of token ids into a binary value of ``dtype`` integers; null is treated as empty.

    Fails if any id is null, negative or outside the vocabulary.
    """

    def pack(id_lists: pa.Array) -> pa.Array:
        values, offsets = arrays.flatten_values(id_lists)
        if not (values.min(initial=0) >= 0 and values.max(initial=0) < vocabulary_size):
            raise ValueError(f"Token ids must be from 0 to {vocabulary_size - 1}")
        return arrays.binary_array(values.astype(dtype), offsets)

    return apply_arrow_udf(pack, "binary", ids)
