"""Test suffix array construction and line deduplication against brute-force references."""

import math
import random
import unicodedata
from collections import Counter, defaultdict
from itertools import takewhile

import pytest
from pyspark.sql import functions as F

from sluice.llm import jobs, suffix_array
from sluice.llm.line_dedup import remove_repeated_runs
from tests.llm.support import read_table_rows
from tests.support import create_df, rows

DOCUMENTS_SCHEMA = "doc_id long, text string"


def common_prefix_length(left, right):
    return sum(takewhile(bool, (a == b for a, b in zip(left, right))))


def count_words(lines):
    def estimate_word_count(token):
        names = [unicodedata.name(character, "") for character in token]
        cjk_count = sum(
            name.startswith(("CJK", "HIRAGANA", "KATAKANA")) for name in names
        )
        return max(1, cjk_count // 2, len(token) // 5 * (len(token) > 20))

    return sum(
        estimate_word_count(token.decode()) for line in lines for token in line.split()
    )


def brute_force_dedup(documents, min_lines=2, min_words=8, boilerplate_copies=7):
    seen_suffixes = defaultdict(list)
    seen_documents = set()
    cleaned = []
    line_counts = Counter(
        line.strip() for _, text in documents for line in text.encode().split(b"\n")
    )
    for doc_id, text in documents:
        lines = text.encode().split(b"\n")
        line_numbers = [number for number, line in enumerate(lines) if line.strip()]
        nonblank, removed = [lines[number].strip() for number in line_numbers], set()
        if nonblank and tuple(nonblank) in seen_documents:
            removed.update(range(line_numbers[0], line_numbers[-1] + 1))
        seen_documents.add(tuple(nonblank))
        for i, line in enumerate(nonblank):
            length = max(
                (
                    common_prefix_length(nonblank[i:], other)
                    for other in seen_suffixes[line]
                ),
                default=0,
            )
            seen_suffixes[line].append(nonblank[i:])
            if length >= min_lines or count_words(nonblank[i:][:length]) >= min_words:
                removed.update(range(line_numbers[i], line_numbers[i + length - 1] + 1))
            elif (
                length
                and line_counts[line] >= boilerplate_copies
                and count_words([line]) > 1
            ):
                removed.add(line_numbers[i])
        retained_lines = (
            line for number, line in enumerate(lines) if number not in removed
        )
        cleaned.append((doc_id, b"\n".join(retained_lines).decode(), len(removed)))
    return cleaned


@pytest.fixture(scope="module")
def suffixes():
    rng = random.Random(8)
    sequences = [
        "".join(rng.choices("aaaabc", k=rng.randint(1, 14))) for _ in range(70)
    ]
    sequences += ["a" * 14, "ab" * 7, sequences[3], sequences[5][1:], "z"]
    return [
        sequence[start:] for sequence in sequences for start in range(len(sequence))
    ]


@pytest.fixture(scope="module")
def symbols(spark, suffixes):
    records = [
        (position, suffix[0], len(suffix)) for position, suffix in enumerate(suffixes)
    ]
    return create_df(spark, "position long, symbol string, left int", records)


def test_ranks_match_sorted_suffix_order(symbols, suffixes):
    ranked_df = suffix_array.sort_suffixes(symbols, len(suffixes), task_rows=200)
    actual = rows(ranked_df, "position", "head", "rank")
    symbol_order = {suffixes[position][0]: head for position, head, _ in actual}
    encoded = [[symbol_order[symbol] for symbol in suffix] for suffix in suffixes]
    assert [rank for *_, rank in actual] == list(map(sorted(encoded).index, encoded))


def test_finds_maximal_repeats_across_slices_and_large_tie_groups(
    symbols, suffixes, monkeypatch
):
    monkeypatch.setattr(suffix_array, "MAX_TASK_ROWS", 23)
    expected, covered_end = [], 0
    for start, suffix in enumerate(suffixes):
        length = max(
            (common_prefix_length(suffix, other) for other in suffixes[:start]),
            default=0,
        )
        if length and start + length > covered_end:
            expected.append((start, length))
            covered_end = start + length
    assert rows(suffix_array.find_maximal_repeats(symbols)) == expected


def test_job_matches_brute_force(spark, data_dir):
    expected = brute_force_dedup(
        read_table_rows(data_dir, "documents", "doc_id", "text")
    )
    assert (
        0 < sum(removed_count > 0 for *_, removed_count in expected) < len(expected) / 2
    )
    result_df = jobs.deduplicated_lines(spark, data_dir)
    assert rows(result_df, "doc_id", "text", "removed_lines") == expected


def test_removes_boilerplate_but_keeps_rare_lines_and_single_words(spark):
    def build_text(n, footer):
        quote = ["said by few"] if n < 6 else []
        return "\n".join([f"title {n}", *quote, f"body {n}", "}", f"end {n}", *footer])

    df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, build_text(n, ["All rights reserved"])) for n in range(7)],
    )
    assert rows(remove_repeated_runs(df), "doc_id", "text") == [
        (0, build_text(0, ["All rights reserved"])),
        *((n, build_text(n, [])) for n in range(1, 7)),
    ]


def test_deduplicates_single_lines_of_at_least_eight_words(spark):
    seven_words, eight_words, many_words = (
        " ".join(["word"] * count) for count in (7, 8, 49)
    )
    first, second = (
        f"{seven_words}\nb{n}\n{eight_words}\nc{n}\n{many_words}" for n in range(2)
    )
    result_df = remove_repeated_runs(
        create_df(spark, DOCUMENTS_SCHEMA, [(0, first), (1, second)])
    )
    assert rows(result_df, "doc_id", "text") == [
        (0, first),
        (1, f"{seven_words}\nb1\nc1"),
    ]


def test_empties_duplicate_documents_regardless_of_length(spark):
    cases = [
        (0, "a\nyes\nb", "a\nyes\nb", 0),
        (1, "yes", "yes", 0),
        (2, "yes", "", 1),
        (3, " yes\r\n", "", 1),
        (4, "c\nyes", "c\nyes", 0),
        (5, " ", " ", 0),
        (6, " ", " ", 0),
    ]
    result_df = remove_repeated_runs(
        create_df(spark, DOCUMENTS_SCHEMA, [case[:2] for case in cases])
    )
    assert rows(result_df, "doc_id", "text", "removed_lines") == [
        (n, *rest) for n, _, *rest in cases
    ]


def test_estimates_word_count_from_characters_for_lines_without_spaces(spark):
    # The sentences and URLs are synthetic test data.
    removed = {
        "今天早上河边的小市场里有很多人在买菜": 2,
        "けさは川のそばの市場にたくさんの人がいました": 2,
        "เช้านี้มีคนจำนวนมากมาซื้อผักที่ตลาดเล็กริมแม่น้ำ": 2,
        "https://example.org/archive/2020/a-long-path": 2,
        "x" * 40: 2,
        "版权所有": 7,
        "https://example.org/terms": 7,
    }
    retained = {"é" * 39: 2, "谢谢大家": 6, "目录": 7, "Introduction": 7}

    def build_text(n, line_counts):
        blocks = (
            [f"own {n} {position}", *[line] * (n < line_counts.get(line, 0))]
            for position, line in enumerate(removed | retained)
        )
        return "\n".join(line for block in blocks for line in block)

    documents = [(n, build_text(n, removed | retained)) for n in range(7)]
    assert rows(
        remove_repeated_runs(create_df(spark, DOCUMENTS_SCHEMA, documents)),
        "doc_id",
        "text",
    ) == [
        documents[0],
        *((n, build_text(n, retained)) for n in range(1, 7)),
    ]


@pytest.mark.parametrize("boilerplate_copies", [30, math.inf])
def test_custom_thresholds_match_brute_force(spark, boilerplate_copies):
    rng = random.Random(3)
    line_pool = [
        "",
        "one",
        *["a b"] * 4,
        *["c d e"] * 3,
        *(f"rare line {n} x" for n in range(6)),
    ]
    documents = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 8)))) for n in range(60)
    ]
    thresholds = {
        "min_lines": 4,
        "min_words": 8,
        "boilerplate_copies": boilerplate_copies,
    }
    result_df = remove_repeated_runs(
        create_df(spark, DOCUMENTS_SCHEMA, documents), **thresholds
    )
    assert rows(result_df, "doc_id", "text", "removed_lines") == brute_force_dedup(
        documents, **thresholds
    )


def test_handles_edge_case_rows(spark):
    passage, long_line = "word " * 50, "x" * 3_000_000
    cases = [
        (None, "p\nq", "p\nq", []),
        (1, f"a\nb\nc\n{passage}\n{long_line}", f"a\nb\nc\n{passage}\n{long_line}", []),
        (2, "new\n\n a\r\n\nb\t\n\nend", "new\n\n\nend", [(2, 3)]),
        (3, f"a\nonce\n{passage}\nb", "a\nonce\nb", [(2, 1)]),
        (4, None, None, []),
        (5, "", "", []),
        (6, "p\nq", "", [(0, 2)]),
        (7, "u\nv", "u\nv", []),
        (7, "u\nv", "u\nv", []),
        (8, "ha\nha\nha\nha", "ha", [(1, 3)]),
        (9, "c\nb\na", "c\nb\na", []),
    ]
    df = create_df(spark, DOCUMENTS_SCHEMA, [case[:2] for case in cases]).withColumns(
        {"runs": F.lit("mine"), "a.b": F.lit(1), "removed_lines": F.lit("old")}
    )
    result_df = remove_repeated_runs(df)
    assert result_df.columns == [*df.columns, "removed_runs"]
    actual = sorted(result_df.collect(), key=lambda row: row.doc_id or 0)
    assert [tuple(row) for row in actual] == [
        (doc_id, cleaned, "mine", 1, sum(size for _, size in runs), runs)
        for doc_id, _, cleaned, runs in cases
    ]


def test_handles_empty_input(spark):
    assert rows(remove_repeated_runs(create_df(spark, DOCUMENTS_SCHEMA, []))) == []
