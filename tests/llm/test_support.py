"""Helpers that bound task size produce the same results as an unpartitioned computation."""

import random
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.llm.support import arrays, clusters, files
from sluice.llm.support.prefix_sums import with_offset
from sluice.llm.support.tiles import compare_in_tiles
from tests.llm.support import smallest_reachable
from tests.support import create_df, rows


@given(st.lists(st.lists(st.integers(-9, 9), max_size=6), max_size=6))
def test_packed_recurrence_matches_per_sequence_result(sequences):
    packer = arrays.SequencePacker(
        np.array([len(sequence) for sequence in sequences], np.int64)
    )
    packed = packer.pack(
        np.array([item for sequence in sequences for item in sequence])
    )
    for prev_step, step in zip(packer.steps, packer.steps[1:]):
        packed[step] += packed[prev_step][: step.stop - step.start]
    assert packer.unpack(packed).tolist() == [
        s for items in sequences for s in accumulate(items)
    ]


@given(st.lists(st.tuples(st.integers(-15, 15), st.integers(-15, 15))))
def test_spanning_edges_point_to_min_id_in_component(edges):
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    expected = smallest_reachable(endpoints.ravel().tolist(), edges)
    actual = dict(
        zip(*(side.tolist() for side in clusters.build_spanning_edges(*endpoints.T)))
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_finds_connected_components_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(clusters, "LINKS_PER_TASK", 40)
    chain = random.Random(1).sample(range(1_000), 60)
    edges = [*zip(chain, chain[1:]), *((leaf, -5) for leaf in range(2_000, 2_100))]
    edges = [(max(edge), min(edge)) for edge in edges]
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    components_df = clusters.find_connected_components(
        create_df(spark, clusters.EDGE_SCHEMA, edges)
    )
    assert rows(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_offsets_accumulate_across_buckets(spark):
    records = [(key, n, n % 4) for key in "ab" for n in range(30)]
    df = create_df(spark, "key string, n int, weight long", records)
    offsets_df = with_offset(df, ["key"], F.floor(F.col("n") / 7), "n", "weight")
    assert rows(offsets_df, "key", "n", "offset") == [
        (key, n, sum(m % 4 for m in range(n))) for key, n, _ in records
    ]


def test_splits_skewed_cells_and_compares_each_pair_once(spark):
    members = [(0 if n < 90 else n % 3, n) for n in range(100)] + [
        (7, n) for n in range(100, 140)
    ]
    probes = [(n % 2, n) for n in range(120)] + [(9, 120)]

    def cross_join(left, right):
        pairs = list(product(left["n"].to_pylist(), right["n"].to_pylist()))
        tile_sizes = [max(left.num_rows, right.num_rows)] * len(pairs)
        yield pa.record_batch([*zip(*pairs), tile_sizes], ["member", "probe", "size"])

    input_dfs = (
        create_df(spark, "cell long, n long", side) for side in (members, probes)
    )
    actual = rows(
        compare_in_tiles(
            *input_dfs, cross_join, "member long, probe long, size long", tile_rows=15
        )
    )
    assert [row[:2] for row in actual] == [
        (m, p) for c, m in members for d, p in probes if c == d
    ]
    assert max(row[2] for row in actual) < 30


def test_writes_files_atomically_and_rejects_folder_reuse(spark, tmp_path):
    folder = files.create_new_folder(spark, f"{tmp_path}/with space")
    with pytest.raises(KeyboardInterrupt), files.create(f"{folder}/lost.bin") as out:
        out.write(b"half")
        raise KeyboardInterrupt
    for content in (b"first attempt", b"second"):
        with files.create(f"{folder}/kept.bin") as out:
            out.write(content)
    [path] = files.list_files(spark, folder, (".bin",))
    with files.read(path) as file:
        assert file.read() == b"second"
    with pytest.raises(FileExistsError):
        files.create_new_folder(spark, folder)
