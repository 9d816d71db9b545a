"""Helpers to list directories and read or write small control files on any Hadoop-compatible file system."""

import uuid
from typing import Any

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _open(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including its file system scheme."""
    file_system, hadoop_path = _open(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def _list_visible_entries(spark: SparkSession, path: str) -> dict[str, Any]:
    file_system, hadoop_path = _open(spark, path)
    if not file_system.exists(hadoop_path):
        return {}
    entries = (
        (entry.getPath().getName(), entry)
        for entry in file_system.listStatus(hadoop_path)
    )
    return {name: entry for name, entry in entries if not name.startswith(("_", "."))}


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, excluding those Spark treats as hidden. Empty if it is missing."""
    return sorted(_list_visible_entries(spark, folder))


def list_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each file listed by :func:`list_names`."""
    return {
        name: entry.getLen()
        for name, entry in _list_visible_entries(spark, folder).items()
    }


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, hadoop_path = _open(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a small file atomically, raising ``FileExistsError`` instead of overwriting an existing one."""
    file_system, target_path = _open(spark, f"{folder}/{name}")
    _, temp_path = _open(spark, f"{folder}/_draft-{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"{folder}/{name} was already written by another run")
