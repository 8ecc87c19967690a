"""A cache of token ids for recently seen words, with vectorized batch lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from sluice.llm.support import arrays

# With these settings, each cache uses about 130 MB.
SLOT_BITS = 21
KEY_BYTES = 24
STORED_IDS = 1 << 24

# Row n pads a key after its first n bytes with 0xFF, which never occurs in valid UTF-8.
_PADDING_MASKS = np.triu(np.full((KEY_BYTES + 1, KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordCache:
    """A direct-mapped cache. Words are compared in full, so hash collisions never cause false hits."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array]):
        self._encode_words = encode_words
        self._clear()

    def _clear(self) -> None:
        self._keys = np.tile(_PADDING_MASKS[0], (1 << SLOT_BITS, 1))
        self._spans = np.zeros((1 << SLOT_BITS, 2), np.int32)
        self._ids, self._used = np.empty(STORED_IDS, np.int32), 0

    def ids_of(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word token counts for the words at ``offsets`` in UTF-8 ``data``."""
        if len(self._ids) > STORED_IDS:
            self._clear()
        lengths = np.diff(offsets)
        windows = np.ndarray(
            len(data), f"V{KEY_BYTES}", np.pad(data, (0, KEY_BYTES)), strides=1
        )
        keys = windows[offsets[:-1]].view(np.uint64).reshape(-1, KEY_BYTES // 8)
        keys |= _PADDING_MASKS.take(lengths, axis=0, mode="clip")
        hashes = np.zeros(len(keys), np.uint64)
        for key_chunk in keys.T:
            hashes = (hashes ^ (hashes >> 32) ^ key_chunk) * _HASH_MULTIPLIER
        slots = (hashes >> (64 - SLOT_BITS)).view(np.int64)

        is_miss = lengths > KEY_BYTES
        for is_mismatch in (self._keys.take(slots, axis=0) != keys).T:
            is_miss |= is_mismatch
        spans = self._spans.take(slots, axis=0)
        miss_indices = np.flatnonzero(is_miss)
        words = (
            arrays.binary_array(data, offsets).take(miss_indices).dictionary_encode()
        )
        spans[miss_indices] = self._store(words.dictionary)[words.indices.to_numpy()]

        cacheable = miss_indices[lengths[miss_indices] <= KEY_BYTES]
        write_slots, first_idx = np.unique(slots[cacheable], return_index=True)
        self._keys[write_slots], self._spans[write_slots] = (
            keys[cacheable[first_idx]],
            spans[cacheable[first_idx]],
        )
        return self._ids.take(arrays.concat_ranges(*spans.T)), spans[:, 1]

    def _store(self, words: pa.Array) -> np.ndarray:
        """Encode distinct words, store their token ids and return each word's (start, length) span."""
        ids, offsets = arrays.flatten_values(
            self._encode_words(words.cast(pa.string()))
        )
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.append(self._ids[:start], ids)
        self._ids[start : self._used] = ids
        return np.column_stack([start + offsets[:-1], np.diff(offsets)])
