"""Language identification with span-level labels for multilingual text.

A word's script determines its candidate languages, and its character n-grams score each
candidate. Viterbi decoding then finds the most likely language for every word, with a penalty for
each language switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.scripts import SCRIPT_RANGES, TokenizedTexts, character_kinds
from sluice.llm.support import arrays
from sluice.llm.support.columns import sanitize_utf8
from sluice.llm.support.tasks import Batches, apply_arrow_udf, map_batches

UNDETERMINED = "und"
MAX_LANGUAGES = 500
MAX_NGRAM_LENGTH = 4
NGRAM_HASH_BITS = 18
# A language uses a script if at least this fraction of its letters belongs to that script.
MIN_SCRIPT_SHARE = 0.02
# Smoothing weight of the corpus-wide background distribution in each language's n-gram model.
BORROWED_SHARE = 0.01
# Lower bound on a single word's score for any language that uses its script.
MIN_WORD_SCORE = -8.0
SCORE_BATCH_SIZE = 1 << 24

_NGRAM_BUCKETS = 1 << NGRAM_HASH_BITS
_PREDICTION_SCHEMA = "struct<lang:string,score:double,spans:array<struct<start:int,end:int,lang:string>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Languages in descending frequency, and parameter arrays with one column per language."""

    languages: list[str]
    log_priors: np.ndarray
    gram_scores: np.ndarray
    uses_script: np.ndarray


def train(
    documents: DataFrame, *, text_column: str = "text", label_column: str = "lang"
) -> LanguageModel:
    """Train a model from per-language n-gram and script counts over all labelled rows.

    Rows with a null label or no letters are skipped, duplicate rows count each time, and other
    columns are ignored. N-grams are hashed, so the model takes 1 MB per language regardless of
    corpus size. More than ``MAX_LANGUAGES`` distinct labels raise ``ValueError``. Empty input
    produces a model with no languages.
    """
    labelled_df = documents.select(
        F.col(label_column).cast("string"), sanitize_utf8(text_column)
    )
    labelled_df = labelled_df.toDF("lang", "text").filter(F.col("lang").isNotNull())
    labels = sorted(
        row.lang
        for row in labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} has over {MAX_LANGUAGES} different values")
    kinds = documents.sparkSession.sparkContext.broadcast(character_kinds())
    totals = (
        map_batches(
            labelled_df, partial(_count, labels, kinds), "cell long, count double"
        )
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(labels), _NGRAM_BUCKETS + len(SCRIPT_RANGES)))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    letter_counts = counts[:, _NGRAM_BUCKETS:].sum(axis=1)
    label_ids = np.argsort(-letter_counts, kind="stable")[
        : np.count_nonzero(letter_counts)
    ]
    ngram_counts, script_counts = np.split(counts[label_ids].T, [_NGRAM_BUCKETS])
    ngram_probs = ngram_counts / ngram_counts.sum(axis=0)
    background_probs = (ngram_probs.sum(axis=1, keepdims=True) + 1 / _NGRAM_BUCKETS) / (
        len(label_ids) + 1
    )
    smoothed_probs = (
        1 - BORROWED_SHARE
    ) * ngram_probs + BORROWED_SHARE * background_probs
    return LanguageModel(
        languages=[labels[label_id] for label_id in label_ids],
        log_priors=np.log(letter_counts[label_ids] / letter_counts.sum()),
        gram_scores=np.ascontiguousarray(np.log(smoothed_probs), np.float32),
        uses_script=script_counts >= MIN_SCRIPT_SHARE * letter_counts[label_ids],
    )


def identify(
    text: Column | str, model: LanguageModel, switch_penalty: float = 12.0
) -> Column:
    """Identify the language of a text, returning a struct column (lang, score, spans).

    ``spans`` cover the text without gaps, as (start, end, lang) with zero-based code point offsets.
    Words in a script that none of the model's languages use are labelled ``und``. ``lang`` is the
    trained language with the most letters, with ties broken by training frequency. ``score`` is its
    fraction of the letters times its probability given those letters, from 0 to 1.

    A text that is null or has no letters returns ``und``, score 0 and no spans. A model with no
    languages returns ``und`` and score 0 for every text.
    """
    model_broadcast = SparkSession.active().sparkContext.broadcast(
        (model, character_kinds())
    )

    def predict_batch(texts: pa.Array) -> pa.Array:
        model, kinds = model_broadcast.value
        weights = pc.binary_length(texts).to_numpy().astype(np.int64) * (
            len(model.languages) + 1
        )
        chunks = (
            TokenizedTexts.of(texts[rows], kinds)
            for rows in arrays.slice_by_weight(weights, SCORE_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [_predict_languages(tokens, model, switch_penalty) for tokens in chunks]
        )

    return apply_arrow_udf(predict_batch, _PREDICTION_SCHEMA, sanitize_utf8(text))


def _hash_ngrams(tokens: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the n-gram hashes of the distinct words and the n-gram count per word.

    Each word is zero-padded on both sides so that word boundaries are features too.
    """
    offsets = arrays.lengths_to_offsets(tokens.lengths + 2)
    padded = np.zeros(offsets[-1] + MAX_NGRAM_LENGTH, np.uint32)
    padded[arrays.concat_ranges(offsets[:-1] + 1, tokens.lengths)] = tokens.characters
    remaining = np.repeat(offsets[1:], tokens.lengths + 2) - np.arange(offsets[-1])
    hashes = np.ones(offsets[-1], np.uint32)
    for n in range(1, MAX_NGRAM_LENGTH + 1):
        hashes = (hashes ^ (hashes >> 15) ^ padded[n - 1 :][: len(hashes)]) * np.uint32(
            0x9E3779B1
        )
        yield hashes[remaining >= n] >> (32 - NGRAM_HASH_BITS), np.maximum(
            tokens.lengths + 3 - n, 0
        )


def _count(
    labels: list[str], kinds: Broadcast[np.ndarray], batches: Batches
) -> Batches:
    """Yield one task's feature counts as (cell, count).

    ``cell`` is a flat index into a matrix with one row per label: n-gram buckets, then scripts.
    """
    num_features = _NGRAM_BUCKETS + len(SCRIPT_RANGES)
    counts = defaultdict(lambda: np.zeros(num_features))
    for batch in batches:
        for label in batch["lang"].unique().to_pylist():
            tokens = TokenizedTexts.of(
                batch["text"].filter(pc.equal(batch["lang"], label)), kinds.value
            )
            word_counts = np.bincount(
                tokens.spellings, minlength=len(tokens.lengths)
            ).astype(np.float64)
            for hashes, ngrams_per_word in _hash_ngrams(tokens):
                np.add.at(
                    counts[label], hashes, np.repeat(word_counts, ngrams_per_word)
                )
            np.add.at(
                counts[label][_NGRAM_BUCKETS:],
                tokens.scripts,
                word_counts * tokens.lengths,
            )
    for label, row in counts.items():
        feature_ids = np.flatnonzero(row)
        yield pa.record_batch(
            {
                "cell": labels.index(label) * num_features + feature_ids,
                "count": row[feature_ids],
            }
        )


def _score_distinct_words(tokens: TokenizedTexts, model: LanguageModel) -> np.ndarray:
    """Return each distinct word's log-likelihoods relative to its best-scoring state.

    The result has one row per state: the languages, followed by ``und``.
    """
    scores = np.zeros((len(tokens.lengths), len(model.languages) + 1), np.float32)
    for hashes, ngrams_per_word in _hash_ngrams(tokens):
        has_ngrams = ngrams_per_word > 0
        starts = arrays.lengths_to_offsets(ngrams_per_word)[:-1][has_ngrams]
        scores[has_ngrams, :-1] += np.add.reduceat(
            model.gram_scores.take(hashes, axis=0), starts
        )
    # Each character appears in n-grams of every length, so normalize to count it once.
    scores /= MAX_NGRAM_LENGTH
    is_candidate = np.column_stack([model.uses_script, ~model.uses_script.any(axis=1)])[
        tokens.scripts
    ]
    scores -= scores.max(axis=1, where=is_candidate, initial=-np.inf, keepdims=True)
    return np.where(is_candidate, np.maximum(scores, MIN_WORD_SCORE), -np.inf).T.copy()


def viterbi_decode(
    scores: np.ndarray,
    lengths: np.ndarray,
    log_priors: np.ndarray,
    switch_penalty: float,
) -> np.ndarray:
    """Return each word's state on its text's most likely path; ``scores`` has one row per state.

    Every state switch has the same penalty, so a state's best predecessor is either itself or the
    top-scoring state. Each step is therefore linear rather than quadratic in the number of states.
    """
    packer = arrays.SequencePacker(lengths)
    trellis = scores.take(packer.pack(np.arange(scores.shape[1])), axis=1)
    incoming_scores = np.broadcast_to(
        log_priors[:, None], (len(log_priors), len(lengths))
    )
    for step in packer.steps:
        step_scores = trellis[:, step]
        step_scores += incoming_scores[:, : step_scores.shape[1]]
        step_scores -= step_scores.max(axis=0)
        incoming_scores = np.maximum(step_scores, -switch_penalty)
    states = trellis.argmax(axis=0)
    is_self_transition = trellis >= -switch_penalty
    next_states = states[:0]
    sequence_ids = np.arange(len(lengths))
    for step in reversed(packer.steps):
        keeps_state = is_self_transition[:, step][
            next_states, sequence_ids[: len(next_states)]
        ]
        np.copyto(states[step][: len(next_states)], next_states, where=keeps_state)
        next_states = states[step]
    return packer.unpack(states)


def _predict_languages(
    tokens: TokenizedTexts, model: LanguageModel, switch_penalty: float
) -> pa.Array:
    labels = pa.array([*model.languages, UNDETERMINED])
    num_texts = len(tokens.per_text)
    log_priors = np.append(model.log_priors, 0).astype(np.float32)
    scores = _score_distinct_words(tokens, model).take(tokens.spellings, axis=1)
    states = viterbi_decode(scores, tokens.per_text, log_priors, switch_penalty)
    text_ids = arrays.parent_indices(tokens.per_text)

    flat_indices = text_ids * len(labels) + states
    letter_counts = np.bincount(
        flat_indices, tokens.lengths[tokens.spellings], num_texts * len(labels)
    )
    letter_counts = letter_counts.reshape(num_texts, len(labels))
    total_letters = letter_counts.sum(axis=1)
    letter_counts[:, -1] = 0
    predictions = np.where(
        total_letters > 0, letter_counts.argmax(axis=1), len(labels) - 1
    )
    # Words outside the predicted language go into an extra bin, which is then dropped.
    bins = np.where(states == predictions[text_ids], text_ids, num_texts)
    logits = log_priors + np.column_stack(
        [np.bincount(bins, s, num_texts + 1)[:-1] for s in scores]
    )
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    confidence = (
        letter_counts
        / np.maximum(total_letters, 1)[:, None]
        * odds
        / odds.sum(axis=1)[:, None]
    )
    return pa.StructArray.from_arrays(
        [
            labels.take(predictions),
            confidence[np.arange(num_texts), predictions],
            _spans(tokens, text_ids, states, labels),
        ],
        ["lang", "score", "spans"],
    )


def _spans(
    tokens: TokenizedTexts, text_ids: np.ndarray, states: np.ndarray, labels: pa.Array
) -> pa.Array:
    first_words = arrays.find_run_starts(text_ids, states)
    offsets = np.searchsorted(
        text_ids[first_words], np.arange(len(tokens.per_text) + 1)
    )
    has_words = tokens.per_text > 0
    starts = tokens.starts[first_words].astype(np.int32)
    starts[offsets[:-1][has_words]] = 0
    ends = np.roll(starts, -1)
    ends[offsets[1:][has_words] - 1] = tokens.text_lengths[has_words]
    spans = [starts, ends, labels.take(states[first_words])]
    return arrays.list_array(
        pa.StructArray.from_arrays(spans, ["start", "end", "lang"]), offsets
    )
