"""File system operations missing from the DataFrame API, for any storage that Spark can read."""

from __future__ import annotations

import re

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified, so the catalog and writers resolve the same location."""
    file_system, hadoop_path = _open(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _open(spark, path)
    return file_system.exists(hadoop_path)


def list_committed_folders(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """List folders under ``parent`` that match ``pattern`` and contain ``_SUCCESS``, sorted."""
    escaped_parent = re.sub(r"([*?{}\[\]\\])", r"\\\1", parent)
    file_system, hadoop_path = _open(spark, f"{escaped_parent}/{pattern}/_SUCCESS")
    markers = file_system.globStatus(hadoop_path) or []
    return sorted(marker.getPath().getParent().toString() for marker in markers)


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    file_system, hadoop_path = _open(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def get_commit_time(spark: SparkSession, folder: str) -> int | None:
    """Return the last commit time of ``folder`` in epoch milliseconds, or None if uncommitted."""
    file_system, marker = _open(spark, f"{folder}/_SUCCESS")
    if not file_system.exists(marker):
        return None
    return file_system.getFileStatus(marker).getModificationTime()


def detect_data_format(spark: SparkSession, folder: str) -> str | None:
    """Search ``folder`` recursively and return the first data file's extension, or None."""
    file_system, hadoop_path = _open(spark, folder)
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if entry.isFile():
            return name.rpartition(".")[2]
        if extension := detect_data_format(spark, entry.getPath().toString()):
            return extension
    return None


def write_if_absent(spark: SparkSession, path: str, content: bytes) -> bool:
    """Write a small file if ``path`` does not exist, and return whether it was written."""
    file_system, hadoop_path = _open(spark, path)
    try:
        stream = file_system.create(hadoop_path, False)
    except Py4JJavaError:
        if file_system.exists(hadoop_path):
            return False
        raise
    stream.write(content)
    stream.close()
    return True


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the file's text, or None if it is missing or empty (as after an incomplete write)."""
    file_system, hadoop_path = _open(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode() or None
    finally:
        stream.close()


def delete_on_exit(spark: SparkSession, scratch_folder: str) -> None:
    """Mark a scratch folder created by this application for deletion on exit."""
    file_system, hadoop_path = _open(spark, scratch_folder)
    file_system.deleteOnExit(hadoop_path)


def delete_scratch_path(spark: SparkSession, scratch_path: str) -> None:
    """Delete a scratch file or folder that this application created and no longer needs."""
    file_system, hadoop_path = _open(spark, scratch_path)
    file_system.cancelDeleteOnExit(hadoop_path)
    file_system.delete(hadoop_path, True)
