"""Unicode script ranges, and tokenization into words as runs of letters in the same script."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sluice.llm.support import arrays

# First and last code points of the Unicode blocks of each script. Other letters count as "Other".
SCRIPT_RANGES = {
    "Other": [],
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}


@cache
def character_kinds() -> np.ndarray:
    """Build a lookup table that classifies every code point.

    Non-word characters map to 0. Letters and marks map to ``2 * script_id + is_letter``, where
    script ids start at 1. Combining marks can be part of a word but cannot form one on their own.
    """
    script_ids = np.ones(sys.maxunicode + 1, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in blocks:
            script_ids[first : last + 1] = script_id
    categories = "".join(map(unicodedata.category, map(chr, range(len(script_ids)))))
    major_categories = np.frombuffer(categories.encode(), np.uint8)[::2]
    is_letter = major_categories == ord("L")
    is_mark = major_categories == ord("M")
    return 2 * script_ids * (is_letter | is_mark) + is_letter


@dataclass(frozen=True)
class TokenizedTexts:
    """The lowercased, dictionary-encoded words of a batch of texts."""

    per_text: np.ndarray
    text_lengths: np.ndarray
    # Per word occurrence: its code point offset within its text and its dictionary index.
    starts: np.ndarray
    spellings: np.ndarray
    # Per distinct word: its code points, its length and the index of its script in SCRIPT_RANGES.
    characters: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, kinds: np.ndarray) -> TokenizedTexts:
        """Tokenize non-null texts; ``kinds`` is the lookup table from :func:`character_kinds`."""
        text_bytes, _ = arrays.flatten_bytes(pc.utf8_lower(texts))
        code_points = np.frombuffer(
            text_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        text_lengths = pc.utf8_length(texts).to_numpy()
        text_offsets = arrays.lengths_to_offsets(text_lengths)
        char_kinds = kinds.take(code_points)
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[1:-1] = (char_kinds[1:] ^ char_kinds[:-1]) > 1
        is_boundary[text_offsets] = True
        run_offsets = np.flatnonzero(is_boundary)
        cumulative_letters = arrays.lengths_to_offsets(char_kinds & 1)[run_offsets]
        is_word = cumulative_letters[1:] > cumulative_letters[:-1]
        words = (
            arrays.binary_array(code_points, run_offsets)
            .filter(is_word)
            .dictionary_encode()
        )
        starts = run_offsets[:-1][is_word]
        words_per_text = np.diff(np.searchsorted(starts, text_offsets))
        vocab_bytes, vocab_offsets = arrays.flatten_bytes(words.dictionary)
        characters = vocab_bytes.view("<u4")
        return cls(
            per_text=words_per_text,
            text_lengths=text_lengths,
            starts=starts - np.repeat(text_offsets[:-1], words_per_text),
            spellings=words.indices.to_numpy(),
            characters=characters,
            lengths=np.diff(vocab_offsets) // 4,
            scripts=kinds[characters[vocab_offsets[:-1] // 4]] // 2 - 1,
        )
