"""Read and write Huffman-coded token id files, sorted by ascending document id.

A token folder contains:

``code_lengths.bin``
    One byte per token id, giving its codeword length in the canonical Huffman code.
``part-<n>.huff``
    A sequence of frames. Each frame contains the document count, the data size in bytes, the
    document ids, the token count of each document, each block's bit offset into the data, and the
    encoded data. All integers are signed 64-bit little-endian; bits are packed MSB first.
``manifest.json``
    The block size and an ordered list of file names with their document and token counts. It is
    written last, so a folder without a manifest is incomplete.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from functools import partial
from itertools import accumulate, chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.huffman import (
    ENCODED_DOCUMENT_SCHEMA,
    HuffmanCodec,
    code_lengths,
    concatenate,
)
from sluice.llm.support import arrays, files
from sluice.llm.support.tasks import Batches, map_batches
from sluice.llm.tokenizer import pack_token_ids
from sluice.scratch import release_scratch_files, materialize_to_parquet
from sluice.session import get_shuffle_partitions
from sluice.sources import folders

MANIFEST_FILE = "manifest.json"
CODE_LENGTHS_FILE = "code_lengths.bin"
FRAME_IDS = 1 << 19
FILE_IDS = 1 << 28
SAMPLES_PER_FILE = 32

_INT64_DTYPE = np.dtype("<i8")


def write_token_files(
    tokens_df: DataFrame,
    folder: str,
    vocabulary_size: int,
    *,
    id_column: str = "doc_id",
    ids_column: str = "ids",
    max_bits: int = 20,
    block_ids: int = 256,
) -> None:
    """Write token id lists to a new ``folder``, Huffman-coded using global token frequencies.

    Null lists are stored as empty lists, and empty input produces a readable, empty dataset. Rows
    with duplicate document ids are all stored, ordered by encoded content. Rows with a null
    document id cannot be ordered and are dropped. Null or out-of-vocabulary token ids raise an
    error. Other columns are ignored.
    """
    spark = tokens_df.sparkSession
    folder = files.create_new_folder(spark, folder)
    dtype = np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")
    packed_df = tokens_df.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"),
        pack_token_ids(ids_column, dtype.str, vocabulary_size).alias("ids"),
    )
    staged_df = materialize_to_parquet(
        packed_df.withColumn("size", F.length("ids") / dtype.itemsize)
    )
    counts = _count_ids(staged_df, dtype, vocabulary_size)
    lengths = code_lengths(counts, max_bits)
    broadcast_codec = spark.sparkContext.broadcast(HuffmanCodec(lengths, block_ids))
    bounds = _estimate_file_bounds(staged_df, int(counts.sum()))
    encoded_df = map_batches(
        staged_df,
        partial(_encode_batches, broadcast_codec, dtype, bounds),
        f"part int, id long, coded {ENCODED_DOCUMENT_SCHEMA}",
    )
    sorted_df = encoded_df.repartitionById(
        len(bounds) + 1, "part"
    ).sortWithinPartitions("id", "coded")
    file_stats_df = map_batches(
        sorted_df, partial(_write_file, folder), "name string, documents long, ids long"
    )
    manifest_entries = file_stats_df.toArrow().sort_by("name").to_pylist()
    release_scratch_files(staged_df)
    with files.create(f"{folder}/{CODE_LENGTHS_FILE}") as out:
        out.write(lengths.tobytes())
    with files.create(f"{folder}/{MANIFEST_FILE}") as out:
        out.write(
            json.dumps(
                {"block_ids": block_ids, "files": manifest_entries}, indent=1
            ).encode()
        )


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Read each document as (doc_id, start, ids), where ``start`` is its global token offset.

    If ``packed`` is true, ``ids`` is a binary column of little-endian 32-bit integers instead of
    an array.
    """
    folder = folders.qualify_path(spark, folder)
    with files.read(f"{folder}/{MANIFEST_FILE}") as file:
        manifest = json.load(file)
    with files.read(f"{folder}/{CODE_LENGTHS_FILE}") as file:
        codec = HuffmanCodec(
            np.frombuffer(file.read(), np.uint8), manifest["block_ids"]
        )
    paths = [f"{folder}/{entry['name']}" for entry in manifest["files"]]
    token_offsets = list(
        accumulate((entry["ids"] for entry in manifest["files"]), initial=0)
    )
    broadcast_metadata = spark.sparkContext.broadcast((codec, paths, token_offsets))
    build_array = arrays.binary_array if packed else arrays.list_array

    def read_partition(batches: Batches) -> Batches:
        codec, paths, token_offsets = broadcast_metadata.value
        for file_idx in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            with files.read(paths[file_idx]) as file:
                yield from _read_frames(
                    file, codec, token_offsets[file_idx], build_array
                )

    file_indices_df = spark.range(len(paths), numPartitions=max(len(paths), 1))
    schema = f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
    return map_batches(file_indices_df, read_partition, schema)


def _unpack_ids(values: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.flatten_bytes(values)
    return data.view(dtype).astype(np.intp), offsets // dtype.itemsize


def _count_ids(
    staged_df: DataFrame, dtype: np.dtype, vocabulary_size: int
) -> np.ndarray:
    """Count token id frequencies, pre-aggregating each partition to at most one row per id."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            counts += np.bincount(
                _unpack_ids(batch["ids"], dtype)[0], minlength=vocabulary_size
            )
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = map_batches(
        staged_df.select("ids"), count_partition, "token long, count long"
    )
    totals = (
        partial_counts_df.groupBy("token").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals["token"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _estimate_file_bounds(staged_df: DataFrame, total_tokens: int) -> np.ndarray:
    """Estimate range partition bounds from a sample of document ids weighted by token count.

    Returns the inclusive upper bound of every file except the last. Spark's range partitioner
    would find similar bounds, but its sampling pass would encode the data a second time.
    """
    target_parallelism = min(
        get_shuffle_partitions(staged_df.sparkSession), total_tokens // FRAME_IDS
    )
    num_files = max(math.ceil(total_tokens / FILE_IDS), target_parallelism, 1)
    sample_hash = F.pmod(
        F.xxhash64("id"), F.lit(1 + total_tokens // (num_files * SAMPLES_PER_FILE))
    )
    sampled_ids = np.sort(
        staged_df.filter(sample_hash < F.col("size"))
        .select("id")
        .distinct()
        .toArrow()["id"]
    )
    return np.array(
        [ids[-1] for ids in np.array_split(sampled_ids, num_files)[:-1] if len(ids)],
        np.int64,
    )


def _encode_batches(
    code: Broadcast[HuffmanCodec], dtype: np.dtype, bounds: np.ndarray, batches: Batches
) -> Batches:
    for batch in batches:
        partition_ids = np.searchsorted(bounds, batch["id"].to_numpy()).astype(np.int32)
        encoded = code.value.encode(*_unpack_ids(batch["ids"], dtype))
        yield pa.record_batch(
            {"part": partition_ids, "id": batch["id"], "coded": encoded}
        )


def _write_file(folder: str, batches: Batches) -> Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = f"part-{first_batch['part'][0].as_py():08d}.huff"
    num_documents = 0
    num_tokens = 0
    with files.create(f"{folder}/{file_name}") as out:
        for batch in chain([first_batch], batches):
            sizes = batch["coded"].field("size").to_numpy()
            for frame in arrays.slice_by_weight(sizes, FRAME_IDS):
                _write_frame(out, batch[frame])
            num_documents, num_tokens = num_documents + len(sizes), num_tokens + int(
                sizes.sum()
            )
    yield pa.record_batch(
        {"name": [file_name], "documents": [num_documents], "ids": [num_tokens]}
    )


def _write_frame(out: BinaryIO, rows: pa.RecordBatch) -> None:
    sizes, block_offsets, data = concatenate(rows["coded"])
    header = [[rows.num_rows, len(data)], rows["id"], sizes, block_offsets]
    out.write(np.concatenate(header).astype(_INT64_DTYPE).tobytes())
    out.write(data)


def _read_frames(
    file: BinaryIO, code: HuffmanCodec, start: int, build_array: Callable
) -> Batches:
    def read_exact(num_bytes: int) -> bytes:
        data = file.read(num_bytes)
        if len(data) < num_bytes:
            raise EOFError("A token file ends within a frame")
        return data

    def read_int64s(count: int) -> np.ndarray:
        return np.frombuffer(read_exact(count * _INT64_DTYPE.itemsize), _INT64_DTYPE)

    while file.peek(1):
        num_documents, data_size = read_int64s(2)
        doc_ids = read_int64s(num_documents)
        sizes = read_int64s(num_documents)
        block_sizes = code.block_sizes(sizes)
        block_offsets = read_int64s(len(block_sizes))
        token_ids = code.decode(read_exact(data_size), block_offsets, block_sizes)
        offsets = arrays.lengths_to_offsets(sizes)
        values = build_array(token_ids, offsets)
        yield pa.record_batch(
            {"doc_id": doc_ids, "start": start + offsets[:-1], "ids": values}
        )
        start += offsets[-1]
