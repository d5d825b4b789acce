"""Hadoop FileSystem helpers for operations Spark's readers lack. They accept any Hadoop URI."""

from __future__ import annotations

from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file rather than a directory or glob."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
    file_system, hadoop_path = locate(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def find_data_file(spark: SparkSession, directory: str) -> str | None:
    """Return the name of an entry in `directory` that Spark does not treat as hidden, or None."""
    file_system, hadoop_path = locate(spark, directory)
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if not (name := entries.next().getPath().getName()).startswith(("_", ".")):
            return name
    return None


def get_file_count_and_size(spark: SparkSession, directory: str) -> tuple[int, int]:
    """Return the number of files under `directory` and their total size in bytes."""
    file_system, hadoop_path = locate(spark, directory)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, in the format Spark uses in file metadata."""
    file_system, hadoop_path = locate(spark, path)
    _, normalized_path = locate(
        spark, file_system.makeQualified(hadoop_path).toString()
    )
    return normalized_path.toUri().toString().rstrip("/")


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small metadata file, creating parent directories as needed."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
