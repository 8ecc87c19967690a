"""Length-limited canonical Huffman coding with independently decodable blocks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from sluice.llm.support import arrays

# A codeword plus its bit offset within a byte must fit in the decoder's 32-bit read window.
MAX_CODE_BITS = 24

ENCODED_DOCUMENT_SCHEMA = "struct<size:long,checkpoints:array<long>,data:binary>"


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits``.

    Uses package-merge (Larmore and Hirschberg, 1990). Unused ids get length zero. If only one id
    occurs, it gets length one.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(f"Cannot code {len(used_ids)} ids in at most {max_bits} bits")
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights, leaves_by_level = counts[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], weights[:-1:2] + weights[1::2]])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        leaves_by_level.append(order < len(used_ids))
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(leaves_by_level):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


@dataclass(frozen=True)
class HuffmanCodec:
    """Canonical Huffman codec for ``lengths``, with codewords assigned by length, then id.

    Documents are byte-aligned. A checkpoint every ``block_ids`` ids records the bit offset from
    which a block can be decoded independently.
    """

    lengths: np.ndarray
    block_ids: int

    @cached_property
    def _longest(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table from each ``_longest``-bit value to the id whose codeword prefixes it."""
        used_ids = np.flatnonzero(self.lengths)
        sorted_ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")].astype(
            np.int32
        )
        return np.repeat(
            sorted_ids, 1 << (self._longest - self.lengths[sorted_ids].astype(np.int64))
        )

    @cached_property
    def _words(self) -> np.ndarray:
        """The codeword for each id, left-aligned in a uint64."""
        run_starts = arrays.find_run_starts(self._table)
        codewords = np.zeros(len(self.lengths), np.uint64)
        codewords[self._table[run_starts]] = run_starts.astype(np.uint64) << np.uint64(
            64 - self._longest
        )
        return codewords

    def blocks_of(self, sizes: np.ndarray) -> np.ndarray:
        """Return the number of blocks per document, given document sizes in ids."""
        return -(-sizes // self.block_ids)

    def block_sizes(self, sizes: np.ndarray) -> np.ndarray:
        """Return the number of ids per block, given document sizes in ids."""
        block_counts = self.blocks_of(sizes)
        remaining = np.repeat(
            sizes, block_counts
        ) - self.block_ids * arrays.concat_ranges(0, block_counts)
        return np.minimum(remaining, self.block_ids)

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Encode sequences as ``ENCODED_DOCUMENT_SCHEMA`` with document-relative checkpoints."""
        sizes = np.diff(offsets)
        bit_offsets = arrays.lengths_to_offsets(self.lengths[ids])
        doc_bit_offsets = bit_offsets[offsets]
        byte_offsets = arrays.lengths_to_offsets((np.diff(doc_bit_offsets) + 7) // 8)
        checkpoints = bit_offsets[
            arrays.lengths_to_offsets(self.block_sizes(sizes))[:-1]
        ]
        checkpoints -= np.repeat(doc_bit_offsets[:-1], self.blocks_of(sizes))

        bit_offsets = bit_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - doc_bit_offsets[:-1], sizes
        )
        # Sum the codewords that start in the same 32-bit word; they may overflow into the next one.
        word_indices = bit_offsets >> 5
        run_starts = arrays.find_run_starts(word_indices)
        sums = np.add.reduceat(
            self._words[ids] >> (bit_offsets & 31).view(np.uint64), run_starts
        )
        buffer = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        buffer[word_indices[run_starts]] = sums >> np.uint64(32)
        buffer[word_indices[run_starts] + 1] |= sums.astype(np.uint32)
        checkpoint_lists = arrays.list_array(
            checkpoints, arrays.lengths_to_offsets(self.blocks_of(sizes))
        )
        data = arrays.binary_array(buffer.astype(">u4").view(np.uint8), byte_offsets)
        return pa.StructArray.from_arrays(
            [sizes, checkpoint_lists, data], ["size", "checkpoints", "data"]
        )

    def decode(
        self, data: bytes, checkpoints: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode blocks into ids, given each block's starting bit offset and number of ids."""
        windows = np.ndarray(len(data), ">u4", data + bytes(4), strides=1).astype(
            np.int64
        )
        packer = arrays.SequencePacker(sizes)
        cursors = checkpoints[packer.order].astype(np.int64)
        ids = np.empty(sizes.sum(), np.int32)
        for step in packer.steps:
            cursors = cursors[: step.stop - step.start]
            lookahead = windows[cursors >> 3] >> (32 - self._longest - (cursors & 7))
            ids[step] = decoded_ids = self._table[
                lookahead & ((1 << self._longest) - 1)
            ]
            cursors += self.lengths[decoded_ids]
        return packer.unpack(ids)


def concatenate(documents: pa.Array) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Concatenate encoded documents and return (sizes, stream-relative checkpoints, bytes)."""
    data, byte_offsets = arrays.flatten_bytes(documents.field("data"))
    relative_checkpoints, block_offsets = arrays.flatten_values(
        documents.field("checkpoints")
    )
    checkpoints = relative_checkpoints + np.repeat(
        8 * byte_offsets[:-1], np.diff(block_offsets)
    )
    return documents.field("size").to_numpy(), checkpoints, data.tobytes()
