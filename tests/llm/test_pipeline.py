"""Each stage handles injected edge cases, preserves clean documents and feeds the next stage."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sluice.llm.__main__ import main
from sluice.scratch import materialize_to_parquet
from tests.llm.support import library_ids
from tests.support import create_df, rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": ["th", "ing", "ea", "wh", "ly"],
    "de": ["sch", "ung", "ü", "tz", "ei"],
}
CLEAN_DOC_IDS = range(60)
NO_TEXT, EMPTY, DIGITS, GREEK, COPY, QUOTING, NEAR_COPY, UNLABELLED, TWICE = range(
    100, 109
)


def generate_text(seed, num_words, lang="en"):
    """Generate deterministic synthetic text from the language's syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=4)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def planted(spark):
    def make_document(doc_id, text, lang="en", source="a"):
        return doc_id, text, lang, source, text and len(text) or None

    langs = ["en", "de"]
    texts = [
        generate_text(n, 20_000 if n == 2 else 60, langs[n % 2]) for n in CLEAN_DOC_IDS
    ]
    documents = [
        make_document(n, texts[n], langs[n % 2], "abc"[n % 3]) for n in CLEAN_DOC_IDS
    ]
    documents += [
        make_document(NO_TEXT, None),
        make_document(EMPTY, ""),
        make_document(DIGITS, "12 34"),
        make_document(GREEK, "ένα δύο τρία", None),
        make_document(COPY, texts[0]),
        make_document(QUOTING, f"{generate_text(200, 30)}\n{texts[4]}"),
        make_document(NEAR_COPY, texts[2] + " thea"),
        make_document(UNLABELLED, generate_text(201, 60), None, None),
        *[make_document(TWICE, generate_text(202, 60))] * 2,
        make_document(None, generate_text(203, 60)),
    ]
    extra_columns = ["row", "copies", "removed_lines", "component_id", "place", "ids"]
    return create_df(spark, DOCUMENTS_SCHEMA, documents).withColumns(
        {name: F.lit(name) for name in extra_columns}
    )


@pytest.fixture(scope="module")
def tables(spark, planted):
    """Return the input DataFrame followed by the output of each stage."""
    results = [planted]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize_to_parquet(stage(spark, results[-1], "unused")))
    return results


def count_dropped_ids(before_df, after_df):
    return Counter(row[0] for row in rows(before_df)) - Counter(
        row[0] for row in rows(after_df)
    )


def test_columns_pass_through(tables):
    for df in tables[1:-1]:
        assert df.dtypes == tables[0].dtypes
        assert {row[5:] for row in rows(df)} == {tuple(df.columns[5:])}


def test_each_filter_drops_only_expected_documents(tables):
    assert count_dropped_ids(tables[0], tables[1]) == Counter(
        [NO_TEXT, EMPTY, DIGITS, GREEK]
    )
    assert count_dropped_ids(tables[1], tables[2]) == Counter([COPY])
    assert count_dropped_ids(tables[2], tables[3]) == Counter([NEAR_COPY, TWICE])
    [changed_row] = set(rows(tables[3])) - set(rows(tables[0]))
    assert changed_row[:5] == (
        QUOTING,
        generate_text(200, 30),
        "en",
        "a",
        len(generate_text(200, 30)),
    )


def test_mixing_upsamples_rows_and_all_rows_are_encoded(tables):
    row_counts = Counter(rows(tables[4]))
    assert row_counts.keys() <= set(rows(tables[3])) and max(row_counts.values()) == 2
    assert rows(tables[5]) == [
        (doc_id, ids, len(ids), hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in rows(tables[4], "doc_id", "text")
        for ids in [library_ids(text)]
    ]


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.drop_repeated_lines, [NO_TEXT, EMPTY]),
        (corpus_pipeline.drop_near_duplicates, [NO_TEXT]),
        (corpus_pipeline.mix_to_weights, []),
        (corpus_pipeline.encode_tokens, [NO_TEXT, EMPTY]),
    ],
)
def test_downstream_stages_handle_null_and_empty_text(spark, planted, stage, kept):
    blank_text_df = planted.filter(F.col("doc_id").isin(NO_TEXT, EMPTY))
    assert [row[0] for row in rows(stage(spark, blank_text_df, "unused"))] == kept


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_cli_writes_job_output(spark, data_dir, tmp_path):
    main(["document_languages", f"--data={data_dir}", f"--out={tmp_path}/out"])
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert spark.read.parquet(f"{tmp_path}/out").count() == documents_df.count()
