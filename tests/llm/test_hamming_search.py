"""Test that multi-index hashing exactly matches brute-force Hamming search."""

import random

import pytest
from pyspark.sql import functions as F

from sluice.llm import hamming_search, jobs, sql
from sluice.llm.hamming_search import SegmentLayout, find_nearest_codes, binarize_vector
from tests.support import assert_matches_sql, create_df, rows

CODES_SCHEMA = "vec_id long, code binary"


def brute_force_search(codes, queries, k, exclude_self=True):
    neighbors = []
    for query_id, query_code in {
        row for row in queries if row[0] is not None and row[1]
    }:
        candidates = sorted(
            (
                (
                    int.from_bytes(query_code, "big") ^ int.from_bytes(code, "big")
                ).bit_count(),
                vec_id,
            )
            for vec_id, code in set(codes)
            if vec_id is not None and code and len(code) == len(query_code)
            if not (exclude_self and (vec_id, code) == (query_id, query_code))
        )
        neighbors += [
            (query_id, n + 1, vec_id, dist)
            for n, (dist, vec_id) in enumerate(candidates[:k])
        ]
    return sorted(neighbors)


def test_job_matches_reference_sql(spark, data_dir):
    result_df = jobs.nearest_embeddings(spark, data_dir)
    assert assert_matches_sql(result_df, data_dir, sql.NEAREST_EMBEDDINGS) > 0


def test_handles_wide_segments_skewed_buckets_ties_and_edge_case_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(hamming_search, "TILE_ROWS", 40)
    monkeypatch.setattr(
        SegmentLayout, "for_index", lambda bits, size: SegmentLayout((20, 16, 4))
    )
    rng = random.Random(2)
    codes = [(n, rng.randbytes(5)) for n in range(150)]
    codes += [(n, b"\xff\x00\xff" + rng.randbytes(2)) for n in range(150, 260)]
    codes += [(n, b"copy!") for n in range(260, 400)]
    codes += [
        (-7, b"copy!"),
        (0, codes[0][1]),
        (None, b"copy!"),
        (406, None),
        (413, b""),
    ]
    queries = [row for row in codes if (row[0] or 0) % 7 == 0]
    codes_df, queries_df = (
        create_df(spark, CODES_SCHEMA, data).withColumns(
            {"id": F.lit(1), "distance": F.lit("far")}
        )
        for data in (codes, queries)
    )
    assert rows(find_nearest_codes(codes_df, queries_df, k=4)) == brute_force_search(
        codes, queries, 4
    )


def test_handles_small_input_with_mixed_code_lengths(spark):
    codes = [(1, b"\x00"), (2, b"\x0f"), (3, b"a" * 9), (4, b"a" * 8 + b"b")]
    queries = [*codes, (5, b"no such length")]
    codes_df = create_df(spark, CODES_SCHEMA, codes)
    queries_df = create_df(spark, CODES_SCHEMA, queries)
    result_df = find_nearest_codes(codes_df, queries_df, exclude_self=False)
    assert rows(result_df) == brute_force_search(codes, queries, 10, exclude_self=False)


def test_handles_empty_index_or_queries(spark):
    empty_df = create_df(spark, CODES_SCHEMA, [])
    one_row_df = create_df(spark, CODES_SCHEMA, [(1, b"a")])
    assert (
        rows(find_nearest_codes(empty_df, one_row_df))
        == rows(find_nearest_codes(one_row_df, empty_df))
        == []
    )


@pytest.mark.parametrize("bits", [8, 64, 72, 1024])
@pytest.mark.parametrize("size", [1, 1_000, 10**12])
def test_segments_cover_all_code_bits(bits, size):
    widths = SegmentLayout.for_index(bits, size).widths
    assert sum(widths) == bits and 0 < min(widths) <= max(widths) <= 32


def test_binarizes_vectors_by_sign(spark):
    vectors = [
        (0, None),
        (1, []),
        (2, [1.0, None, float("nan"), 0.0, -1.0, 1.0, 1.0, 1.0, 2.0]),
    ]
    codes_df = create_df(spark, "n int, v array<float>", vectors).select(
        "n", binarize_vector("v")
    )
    assert rows(codes_df) == [(0, b""), (1, b""), (2, bytes([0b10000111, 0b10000000]))]
