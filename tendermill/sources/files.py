"""List, read and write individual files inside Spark tasks.

Spark's ``binaryFile`` source keeps the whole listing on the driver, skips empty files and is read-only.
A landing folder holds one file per notice and empty files must be reported, so the I/O is done in tasks instead.
"""

import os
import shutil
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_CHUNK = 10_000


def iter_chunks(rows: Iterable) -> Iterator[list]:
    """Yield rows in lists of bounded size, so a task can stream its output."""
    rows = iter(rows)
    while chunk := list(islice(rows, _ROWS_PER_CHUNK)):
        yield chunk


def get_filesystem(uri: str) -> fs.SubTreeFileSystem:
    """Return a filesystem rooted at ``uri``, mapping Hadoop's ``s3a`` scheme to Arrow's ``s3``."""
    scheme, _, rest = uri.partition(":")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{rest}"
    )
    return fs.SubTreeFileSystem(root, filesystem)


def _iter_entries(
    filesystem: fs.SubTreeFileSystem, folder: str
) -> Iterator[fs.FileInfo]:
    """Yield a folder's direct children. Arrow lists eagerly, so local folders are scanned with ``os.scandir``."""
    if isinstance(filesystem.base_fs, fs.LocalFileSystem):
        with os.scandir(filesystem.base_path + folder) as entries:
            yield from (
                filesystem.get_file_info(f"{folder}/{entry.name}") for entry in entries
            )
    else:
        yield from filesystem.get_file_info(fs.FileSelector(folder))


def _files_at(filesystem: fs.SubTreeFileSystem, entry: fs.FileInfo) -> Iterator[dict]:
    if entry.is_file:
        yield {"path": entry.path, "size": entry.size, "modified_at": entry.mtime}
    elif entry.type == fs.FileType.Directory:
        for child in _iter_entries(filesystem, entry.path):
            yield from _files_at(filesystem, child)


def list_files(spark: SparkSession, uri: str, entries: Sequence[str]) -> DataFrame:
    """Recursively list ``path``, ``size`` and ``modified_at`` of the files in ``entries``, relative to ``uri``."""

    def walk_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = get_filesystem(uri)
        roots = (
            entry
            for batch in batches
            for entry in filesystem.get_file_info(batch["entry"].to_pylist())
        )
        return map(
            pa.RecordBatch.from_pylist,
            iter_chunks(file for root in roots for file in _files_at(filesystem, root)),
        )

    entries_df = spark.createDataFrame(
        pa.table({"entry": pa.array(entries, pa.string())})
    )
    return entries_df.mapInArrow(
        walk_entries, "path string, size bigint, modified_at timestamp"
    )


class FileReader:
    """Reads the bytes at a path under ``uri``. Connects lazily, so it can be serialized and sent to executors."""

    def __init__(self, uri: str):
        self.uri = uri
        self._system: fs.FileSystem | None = None

    def __call__(self, path: str) -> bytes:
        self._system = self._system or get_filesystem(self.uri)
        with self._system.open_input_stream(path, compression=None) as stream:
            return stream.read()


class FileWriter:
    """Copies a stream to a path under ``uri``.

    Writes to a temporary file and then renames it, so a retried or killed task never leaves a partial target file.
    """

    def __init__(self, uri: str):
        self._system = get_filesystem(uri)
        self._folders: set[str] = set()

    def __call__(self, path: str, content: BinaryIO) -> None:
        folder = path.rpartition("/")[0]
        if folder not in self._folders:
            self._system.create_dir(folder)
            self._folders.add(folder)
        temp_path = f"{folder}/.draft-{uuid4().hex}"
        with self._system.open_output_stream(temp_path, compression=None) as stream:
            shutil.copyfileobj(content, stream)
        self._system.move(temp_path, path)
