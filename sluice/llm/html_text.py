"""Extract the main text of web pages by classifying blocks with a bidirectional LSTM.

Each leaf block is encoded as a feature vector of its tag path, hashed words and text statistics.
The network processes a page's blocks in both directions, so every label can depend on the whole
page (Leonhardt et al., 2020).
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.html_blocks import Block, extract_leaf_blocks
from sluice.llm.html_examples import SyntheticPageGenerator, label_by_markup
from sluice.llm.lstm import BiLstm
from sluice.llm.support import arrays
from sluice.llm.support.columns import sanitize_utf8
from sluice.llm.support.tasks import apply_arrow_udf

PATH_VOCABULARY_SIZE = 512
WORD_BUCKETS = 512
PROJECTION_DIM = 24
HIDDEN_UNITS = 16
SYNTHETIC_PAGES = 3_000
TRAINING_STEPS = 700
# Training uses a few evenly spaced block sequences from a long page; inference uses the whole page.
TRAINING_BLOCKS = 64
SEQUENCES_PER_PAGE = 4
BLOCK_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class BlockLabeller:
    """A BiLSTM block classifier with its vocabulary, which maps path names to feature indices."""

    names: dict[str, int]
    network: BiLstm

    @classmethod
    def fit(cls, html_pages: Sequence[str], seed: int = 0) -> BlockLabeller:
        """Train on the input pages that have article markup, plus synthetic pages."""
        parsed_pages = [extract_leaf_blocks(html) for html in html_pages]
        generator = SyntheticPageGenerator(
            [b.text for b in chain(*parsed_pages) if not b.link_share], seed
        )
        pages = [
            *map(label_by_markup, parsed_pages),
            *(generator.page() for _ in range(SYNTHETIC_PAGES)),
        ]
        doc_freq = Counter(
            n
            for page in pages
            for n in {n for b, _ in page for n in _get_path_names(b)}
        )
        top_names = sorted(doc_freq, key=lambda name: (-doc_freq[name], name))[
            :PATH_VOCABULARY_SIZE
        ]
        vocabulary = {name: index for index, name in enumerate(top_names)}
        examples = []
        for page in pages:
            stride = max(TRAINING_BLOCKS, math.ceil(len(page) / SEQUENCES_PER_PAGE))
            for start in range(0, len(page), stride):
                blocks, labels = zip(*page[start : start + TRAINING_BLOCKS])
                features = _featurize_blocks(blocks, vocabulary).astype(np.float16)
                examples.append((features, np.array(labels, np.float32)))
        network = BiLstm.untrained(
            examples[0][0].shape[1], PROJECTION_DIM, HIDDEN_UNITS, seed
        )
        network.fit(examples, TRAINING_STEPS, seed)
        return cls(vocabulary, network)

    def extract(self, html_pages: Sequence[str]) -> list[str]:
        """Return the main text of each page."""
        pages = [extract_leaf_blocks(html) for html in html_pages]
        blocks = list(chain(*pages))
        lengths = np.array([len(page) for page in pages])
        if not blocks:
            return [""] * len(pages)
        projections = [
            self.network.project(
                _featurize_blocks(blocks[start : start + BLOCK_BATCH_SIZE], self.names)
            )
            for start in range(0, len(blocks), BLOCK_BATCH_SIZE)
        ]
        is_main = self.network.logits(np.concatenate(projections), lengths) > 0
        return [
            " ".join(block.text for block in compress(page, labels))
            for page, labels in zip(pages, np.split(is_main, np.cumsum(lengths)))
        ]


def train(
    pages: DataFrame,
    *,
    html_column: str = "html",
    sample_pages: int = 200,
    sample_page_bytes: int = 250_000,
    seed: int = 0,
) -> BlockLabeller:
    """Fit a labeller on up to ``sample_pages`` distinct pages, each at most ``sample_page_bytes``.

    Sampling is deterministic for a given input and seed, regardless of row order. Null pages are
    skipped. If the sample is empty, the labeller is trained on synthetic pages only.
    """
    page_count = max(pages.count(), 1)
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "html"), F.lit(page_count))
    sample_df = (
        pages.select(F.col(html_column).alias("html"))
        .filter(
            (F.octet_length("html") <= sample_page_bytes)
            & (sample_key < 2 * sample_pages)
        )
        .distinct()
        .orderBy(sample_key, "html")
        .limit(sample_pages)
    )
    return BlockLabeller.fit(
        [row[0] for row in sample_df.select(sanitize_utf8("html")).collect()], seed
    )


def extract_main_text(html: Column | str, labeller: BlockLabeller) -> Column:
    """Extract a full page's article blocks in document order, joined by single spaces.

    Character references are decoded and whitespace is collapsed. Malformed HTML is parsed on a
    best-effort basis. Pages that are null, empty or have no article produce an empty string.
    """
    broadcast_labeller = SparkSession.active().sparkContext.broadcast(labeller)

    def extract_batch(html_pages: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_labeller.value.extract(html_pages.to_pylist()), pa.string()
        )

    return apply_arrow_udf(extract_batch, "string", sanitize_utf8(html))


def _get_path_names(block: Block) -> list[str]:
    return [*block.path, f">{block.tag}"]


def _featurize_blocks(
    blocks: Sequence[Block], vocabulary: dict[str, int]
) -> np.ndarray:
    """Encode each block as multi-hot path names, a hashed bag of words and text statistics."""
    path_indices = [
        [vocabulary[n] for n in _get_path_names(block) if n in vocabulary]
        for block in blocks
    ]
    path_features = np.zeros((len(blocks), len(vocabulary)), np.float32)
    path_features[
        arrays.parent_indices([len(indices) for indices in path_indices]),
        list(chain(*path_indices)),
    ] = 1

    words = [block.text.encode().lower().split() for block in blocks]
    counts = np.array([len(block_words) for block_words in words])
    # Map each word to two buckets, one per half of its hash, so full collisions are rare.
    buckets = (
        np.fromiter(map(zlib.crc32, chain(*words)), np.uint32).view("<u2")
        % WORD_BUCKETS
    )
    flat_indices = arrays.parent_indices(2 * counts) * WORD_BUCKETS + buckets
    # The first word is the most informative, so it gets extra weight equal to all words combined.
    weights = np.repeat(0.5 / counts, counts) + 0.5 * (
        arrays.concat_ranges(0, counts) == 0
    )
    word_features = np.bincount(
        flat_indices, np.repeat(weights, 2), len(blocks) * WORD_BUCKETS
    )

    text_stats = [
        (
            math.log(len(block.text)) / 2 - 2,
            2 * block.link_share,
            block.text[-1] in ".!?。",
        )
        for block in blocks
    ]
    return np.hstack(
        [path_features, word_features.reshape(len(blocks), -1), text_stats],
        dtype=np.float32,
    )
