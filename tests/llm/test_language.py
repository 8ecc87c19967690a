"""Test language identification: held-out accuracy, mixed-language spans and Viterbi optimality."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import jobs, language
from tests.llm.support import EDGE_CASE_TEXTS, read_table_rows
from tests.support import create_df, rows

ENGLISH = "the children were walking through the woods while their mother watched them "
GERMAN = "die kinder gingen durch den schönen wald während ihre mutter zuschaute "
RUSSIAN = "дети гуляли по лесу пока их мама смотрела на них "
LABELLED_SCHEMA = "text string, lang string"


def verdicts(spark, model, *texts):
    df = create_df(spark, "n int, text string", enumerate(texts))
    return [
        prediction
        for _, prediction in rows(df.select("n", language.identify("text", model)))
    ]


@pytest.fixture(scope="module")
def model(spark):
    examples = [(ENGLISH, "en")] * 3 + [(GERMAN, "de"), (GERMAN, "de"), (RUSSIAN, "ru")]
    examples += [(None, "xx"), ("1 2 3", "yy"), ("ελληνικά", None)]
    return language.train(
        create_df(spark, LABELLED_SCHEMA, examples).withColumn("count", F.lit("extra"))
    )


def test_held_out_accuracy(spark, data_dir):
    labels = dict(read_table_rows(data_dir, "documents", "doc_id", "lang"))
    actual = rows(jobs.document_languages(spark, data_dir).drop("spans"))
    assert [row[:2] for row in actual] == [
        (n, zlib.crc32(b"%d" % n) % 4 == 2) for n in labels
    ]
    assert (
        np.mean(
            [labels[doc_id] == lang for doc_id, held_out, lang, _ in actual if held_out]
        )
        > 0.98
    )
    assert all(0 <= score <= 1 for *_, score in actual)


def test_spans_split_on_language_changes_but_ignore_single_words(spark, model):
    mixed_text = "😀 " + ENGLISH + GERMAN * 2 + RUSSIAN
    mixed_pred, loanword_pred = verdicts(
        spark, model, mixed_text, ENGLISH + "während " + ENGLISH.upper()
    )
    segments = [
        (span["lang"], mixed_text[span["start"] : span["end"]])
        for span in mixed_pred["spans"]
    ]
    assert segments == [("en", "😀 " + ENGLISH), ("de", GERMAN * 2), ("ru", RUSSIAN)]
    assert mixed_pred["lang"] == "de" and 0.5 < mixed_pred["score"] < 0.6
    assert [span["lang"] for span in loanword_pred["spans"]] == ["en"]


def test_unicode_script_restricts_candidate_languages(spark, model):
    assert model.languages == ["en", "de", "ru"]
    unseen_letters, unseen_script = verdicts(spark, model, "щъэ", "ελληνικά")
    assert (unseen_letters["lang"], unseen_letters["score"]) == ("ru", 1)
    assert (unseen_script["lang"], unseen_script["score"]) == ("en", 0)
    assert unseen_script["spans"] == [{"start": 0, "end": 8, "lang": "und"}]


def test_handles_edge_case_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 ... ́", GERMAN * 1_000 + ENGLISH * 3_000]
    predictions = verdicts(spark, model, *texts)
    for text, pred in zip(texts, predictions):
        if any(map(str.isalpha, text or "")):
            assert pred["lang"] in model.languages and pred["spans"][-1]["end"] == len(
                text
            )
        else:
            assert pred == {"lang": "und", "score": 0, "spans": []}
    assert predictions[-1]["lang"] == "en"


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = language.train(create_df(spark, LABELLED_SCHEMA, []))
    predictions = verdicts(spark, empty_model, ENGLISH, None)
    assert [(pred["lang"], pred["score"]) for pred in predictions] == [("und", 0)] * 2


def test_viterbi_path_is_optimal():
    rng = np.random.default_rng(7)
    lengths = np.array([3, 0, 6, 1, 6, 5] * 5)
    scores = rng.normal(0, 2, (3, lengths.sum()))
    priors = rng.normal(size=3)
    paths = language.viterbi_decode(scores, lengths, priors, 1.5)

    def score_path(path, emissions):
        switches = sum(a != b for a, b in pairwise(path))
        return (
            priors[path[0]] + emissions[path, range(len(path))].sum() - 1.5 * switches
        )

    offsets = np.cumsum(lengths)
    for path, emissions in zip(
        np.split(paths, offsets), np.split(scores, offsets, axis=1)
    ):
        if len(path):
            all_paths = product(range(3), repeat=len(path))
            assert score_path(path, emissions) == pytest.approx(
                max(score_path(p, emissions) for p in all_paths)
            )
