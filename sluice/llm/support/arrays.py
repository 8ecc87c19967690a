"""Ragged array utilities for variable-length sequences stored as a flat array plus offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each item belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive items with equal ``keys``."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices whose total weight, excluding the last item, is at most ``limit``."""
    starts = find_run_starts(lengths_to_offsets(weights)[:-1] // limit).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(weights)]))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return a list array's offsets into its flattened values, treating null lists as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def flatten_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array."""
    return lists.flatten().to_numpy(zero_copy_only=False), list_offsets(lists)


def binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each value holds the raw bytes of one sequence."""
    buffers = [None, pa.py_buffer(offsets * items.itemsize), pa.py_buffer(items)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


class SequencePacker:
    """Packs sequences in time-major order so that a recurrence can be vectorized across them.

    The packed layout stores the first item of every sequence, then every second item, and so on.
    Sequences are sorted by descending length, so the active sequences at each step are a prefix
    of those at the previous step.
    """

    def __init__(self, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
        bounds = lengths_to_offsets(active_counts)
        self.steps = [slice(start, end) for start, end in pairwise(bounds.tolist())]
        self.slots = bounds[concat_ranges(0, lengths)] + np.repeat(
            np.argsort(self.order), lengths
        )

    def pack(self, items: np.ndarray) -> np.ndarray:
        """Reorder items from sequence order to packed order."""
        packed = np.empty_like(items)
        packed[self.slots] = items
        return packed

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        """Restore packed items to sequence order."""
        return packed[self.slots]
