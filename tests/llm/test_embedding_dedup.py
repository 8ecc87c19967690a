"""Test index-based embedding deduplication against brute-force pairwise comparison."""

import math

import numpy as np
from pyspark.sql import functions as F

from sluice.llm import embedding_dedup, jobs, sql
from sluice.llm.embedding_dedup import find_near_duplicate_vectors
from sluice.llm.quantizer import ProductQuantizer
from tests.llm.support import smallest_reachable
from tests.support import assert_matches_sql, create_df, rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosines, rng):
    """Randomly rotate each unit vector to the given cosine similarity with its original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def brute_force_dedup(vectors):
    normalized = normalize_vectors(vectors.astype(np.float32).astype(np.float64))
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(
        len(normalized), dtype=bool
    )
    groups = smallest_reachable(range(len(normalized)), np.argwhere(adjacency).tolist())
    return [
        (n, adjacency[n].sum(), group_id, n == group_id)
        for n, group_id in groups.items()
    ]


def test_job_matches_reference_sql(spark, data_dir):
    result_df = jobs.embedding_groups(spark, data_dir)
    assert assert_matches_sql(result_df, data_dir, sql.EMBEDDING_GROUPS)


def test_recall_of_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(9)
    originals = normalize_vectors(rng.normal(size=(3_000, 64)))
    cosines = np.where(np.arange(3_000) < 2_000, 0.9501, 0.9499)
    vectors = np.vstack([originals, rotate_vectors(originals, cosines, rng)])
    actual = rows(
        find_near_duplicate_vectors(
            create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
        )
    )
    duplicate_pairs = {
        (group_id, n) for n, _, group_id, is_kept in actual if not is_kept
    }
    assert duplicate_pairs <= {(n, n + 3_000) for n in range(2_000)}
    assert len(duplicate_pairs) >= 0.98 * 2_000


def test_full_probing_is_exact_with_skew_duplicates_and_transitive_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 50)
    rng = np.random.default_rng(10)
    originals = normalize_vectors(rng.normal(size=(300, 20)))
    cluster = rotate_vectors(originals[[0] * 200], rng.uniform(0.96, 1, 200), rng)
    chain = [originals[1:2]]
    for _ in range(40):
        chain.append(rotate_vectors(chain[-1], np.array([0.955]), rng))
    vectors = rng.permutation(
        np.vstack([originals, cluster, cluster[:30], 4 * cluster[:9], *chain])
    )
    df = create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    assert rows(
        find_near_duplicate_vectors(df, probe_sigmas=math.inf)
    ) == brute_force_dedup(vectors)


def test_code_distances_are_within_quantization_error():
    vectors = normalize_vectors(
        np.random.default_rng(11).normal(size=(2_000, 32))
    ).astype(np.float32)
    quantizer = ProductQuantizer.fit(vectors, lists=4, seed=0)
    list_ids, codes, errors = quantizer.encode(vectors)
    estimates = np.sqrt(quantizer.code_distances(vectors[:50], 2, codes[list_ids == 2]))
    exact = np.linalg.norm(vectors[list_ids == 2, None] - vectors[:50], axis=2)
    assert (np.abs(estimates - exact) <= errors[list_ids == 2, None] + 1e-4).all()
    assert errors.mean() < 0.55


def test_handles_edge_case_rows(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    vectors = [(None, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [3e38, -0.0])]
    vectors += [(3, [0.0, 1e-40]), (4, [1.0] + [0.0] * 11), (5, [1.0] + [0.01] * 11)]
    vectors += [(6, [1.0, -0.0]), *enumerate(invalid, start=10)]
    df = create_df(spark, VECTORS_SCHEMA, vectors).withColumns(
        {"vector": F.lit(1), "kept": F.lit("x")}
    )
    assert rows(find_near_duplicate_vectors(df)) == [
        (None, 0, None, True),
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
        (6, 3, 1, False),
        *((n, 0, n, True) for n in range(10, 22)),
    ]
    assert rows(find_near_duplicate_vectors(df.limit(0))) == []
