"""Executor-side file operations using PyArrow filesystems.

Supports shared mounts, HDFS and the common object stores, using the executors' own credentials.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from stayweave.llm.exchange import store

_WINDOW_BYTES = 4 << 20


class FileBytes:
    """A file reader that supports `bytes`-style slicing and buffers only one window in memory."""

    def __init__(self, uri: str) -> None:
        file_system, path = _resolve_filesystem(uri)
        self._file = file_system.open_input_file(path)
        self._size = self._file.size()
        self._start = 0
        self._window = b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, span: slice) -> bytes:
        start, end, _ = span.indices(self._size)
        if start < self._start or end > self._start + len(self._window):
            read_size = min(max(end - start, _WINDOW_BYTES), self._size - start)
            self._start, self._window = start, self._file.read_at(read_size, start)
        return self._window[start - self._start : end - self._start]

    def close(self) -> None:
        self._file.close()


def change_extension(
    spark: SparkSession, directory: str, old_extension: str, new_extension: str
) -> None:
    """Change the extension of matching files in `directory`. Task retries skip renamed files."""

    def rename_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_system, path in map(
                _resolve_filesystem, batch["file_path"].to_pylist()
            ):
                new_path = path.removesuffix(old_extension) + new_extension
                if file_system.get_file_info(path).is_file:
                    file_system.move(path, new_path)
                elif not file_system.get_file_info(new_path).is_file:
                    raise FileNotFoundError(path)
            yield batch

    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{old_extension}")
        .load(directory)
    )
    # Even a metadata-only scan looks up each file, so materialize the paths before renaming any.
    file_paths = store(listing.select("_metadata.file_path"))
    num_partitions = spark.sparkContext.defaultParallelism
    file_paths.repartition(num_partitions).mapInArrow(
        rename_files, file_paths.schema
    ).count()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
