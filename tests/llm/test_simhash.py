"""SimHash fingerprints match the reference implementation, and blocking misses no near-duplicate."""

import random
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.llm import jobs, simhash
from tests.llm.support import EDGE_CASE_TEXTS, smallest_reachable, read_table_rows
from tests.support import create_df, rows

DOCUMENTS_SCHEMA = "doc_id long, text string"


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return sum(
        (2 * bits.count("1") > len(bits)) << 63 - n
        for n, bits in enumerate(zip(*hash_bits))
    )


def reference_groups(fingerprints, max_distance=3):
    pairs = combinations(fingerprints, 2)
    edges = (
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    )
    return smallest_reachable(fingerprints, edges)


def test_job_matches_brute_force(spark, data_dir, tmp_path):
    long_text = " ".join(f"w{n % 977}" for n in range(70_000))
    texts = [*EDGE_CASE_TEXTS, "ONE", "Été b", "été b", long_text]
    texts += [
        " ".join(f"v{n}" for n in range(length)) for length in range(2_000, 2_040, 8)
    ]
    documents = [(-n - 1, text) for n, text in enumerate(texts)]
    documents += read_table_rows(data_dir, "documents", "doc_id", "text")
    create_df(spark, DOCUMENTS_SCHEMA, documents).write.parquet(f"{tmp_path}/documents")
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in sorted(documents)
    }
    groups = reference_groups(fingerprints)
    assert any(
        fingerprints[doc_id] != fingerprints[root_id]
        for doc_id, root_id in groups.items()
    )
    assert rows(jobs.document_groups(spark, str(tmp_path))) == [
        (doc_id, f"{bits:016x}", groups[doc_id])
        for doc_id, bits in fingerprints.items()
    ]


def test_groups_transitive_matches_in_skewed_bucket(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_ROWS", 25)
    rng, fingerprints, bits = random.Random(6), {}, 0
    for node in rng.sample(range(10_000), 400):
        for bit in rng.sample(range(16, 63), rng.choice([0, 1, 2, 3, 3, 3, 4])):
            bits ^= 1 << bit
        fingerprints[node] = bits - 2**63
    groups_df = simhash.group_fingerprints(
        create_df(spark, "id long, fingerprint long", fingerprints.items()), 3
    )
    assert dict(rows(groups_df, "id", "component_id")) == reference_groups(fingerprints)


@pytest.mark.parametrize("size", [1, 10**8, 10**12])
@given(st.sets(st.integers(0, 63), max_size=6))
def test_at_least_one_mask_excludes_all_flipped_bits(size, flipped_bits):
    difference = sum(1 << bit for bit in flipped_bits)
    assert any(
        not mask & difference
        for mask in simhash.build_block_masks(len(flipped_bits), size)
    )


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    documents = [
        (None, "a b c"),
        (None, "x"),
        (3, "A b  c"),
        (3, "A b  c"),
        (5, None),
        (6, " "),
    ]
    colliding_columns = {"fingerprint": F.lit(1), "id": F.lit(2)}
    df = create_df(spark, DOCUMENTS_SCHEMA, documents).withColumns(colliding_columns)
    assert rows(simhash.find_near_duplicate_groups(df), "doc_id", "component_id") == [
        (None, None),
        (None, 3),
        (3, 3),
        (3, 3),
        (5, 5),
        (6, 5),
    ]
    assert rows(simhash.find_near_duplicate_groups(df.limit(0))) == []


def test_handles_different_texts_with_same_id(spark):
    documents = [(1, "a"), (5, "a"), (5, "b"), (7, "c"), (7, "d"), (8, "c"), (9, "d")]
    groups_df = simhash.find_near_duplicate_groups(
        create_df(spark, DOCUMENTS_SCHEMA, documents)
    )
    expected = [(1, 1), (5, 1), (5, 5), (7, 7), (7, 7), (8, 7), (9, 7)]
    assert rows(groups_df, "doc_id", "component_id") == expected
