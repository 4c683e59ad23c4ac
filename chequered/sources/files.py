"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from __future__ import annotations

import json
import posixpath
import uuid

from pyspark.sql import SparkSession


def join(base_path: str, *parts: str) -> str:
    """Join path components onto a base path or URI."""
    return posixpath.join(str(base_path), *parts)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a path or glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return ``path`` if it exists, otherwise raise ``FileNotFoundError`` with ``description`` in the message."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No {description} at {path}")
    return str(path)


def create_temp_dir(spark: SparkSession, parent_dir: str, name: str) -> str:
    """Create a directory that is deleted when the application exits. Fails if it already exists."""
    path = join(parent_dir, name)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def commit_path(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file or directory to its final path, which must not already exist."""
    fs, target_path = _get_filesystem_and_path(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(path)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, staging_path)[1], target_path):
        raise OSError(f"Could not rename {staging_path} to {path}")


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small JSON document."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()


def write_json_atomic(spark: SparkSession, path: str, document: dict) -> None:
    """Write a new JSON document atomically, so readers never see a partial file."""
    staging_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, staging_path, document)
    commit_path(spark, staging_path, path)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON document."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
