"""Streaming binary file I/O on shared storage for Spark tasks."""

from __future__ import annotations

import io
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import SparkSession

from sluice.sources import folders

BUFFER_BYTES = 1 << 20


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and a path within it."""
    if local_match := re.fullmatch(r"(?:file:(?://)?)?(/.*)", path):
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def create_new_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder``, which must not already exist, and return its fully qualified path."""
    if folders.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    folder = folders.qualify_path(spark, folder)
    file_system, fs_path = _resolve_filesystem(folder)
    file_system.create_dir(fs_path)
    return folder


def list_files(
    spark: SparkSession, folder: str, suffixes: tuple[str, ...]
) -> list[str]:
    """Recursively list the files under ``folder`` whose names end with one of ``suffixes``."""
    folder = folders.qualify_path(spark, folder)
    file_system, fs_path = _resolve_filesystem(folder)
    entries = file_system.get_file_info(fs.FileSelector(fs_path, recursive=True))
    paths = (
        entry.path
        for entry in entries
        if entry.is_file and entry.path.endswith(suffixes)
    )
    return sorted(folder + path.removeprefix(fs_path) for path in paths)


@contextmanager
def create(path: str) -> Iterator[BinaryIO]:
    """Open a temporary file for writing and rename it to ``path`` on success.

    A retried task overwrites its previous output, and a failed task leaves behind at most a
    hidden temporary file.
    """
    file_system, fs_path = _resolve_filesystem(path)
    parent = posixpath.dirname(fs_path)
    temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
    file_system.create_dir(parent)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as out:
        yield out
    file_system.move(temp_path, fs_path)


def read(path: str) -> BinaryIO:
    """Open a file for sequential reading, decompressing ``.gz`` files automatically."""
    file_system, fs_path = _resolve_filesystem(path)
    return io.BufferedReader(file_system.open_input_stream(fs_path), BUFFER_BYTES)
