"""List and extract edition packages inside Spark tasks.

Each package is streamed twice: once to validate it and list its members, and once to extract the selected ones.
Each pass holds only the compressed package and a buffer in memory, and member content is never shuffled.
"""

import gzip
import hashlib
import io
import stat
import sys
import tarfile
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from tendermill.sources.files import FileWriter, iter_chunks

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GZIP_MAGIC = b"\x1f\x8b"
_ZIP_MAGICS = (b"PK\x03\x04", b"PK\x05\x06")
_MAX_FILE_NAME_BYTES = 255
_MEMBER_TYPE = pa.struct(
    {
        "position": pa.int64(),
        "member": pa.string(),
        "size": pa.int64(),
        "sha256": pa.string(),
        "fault": pa.string(),
    }
)


def _iter_zip_files(package: bytes) -> Iterator[tuple[str, int, BinaryIO]]:
    archive = zipfile.ZipFile(io.BytesIO(package))
    for entry in archive.infolist():
        if not entry.is_dir() and stat.S_IFMT(entry.external_attr >> 16) in (
            0,
            stat.S_IFREG,
        ):
            yield entry.filename, entry.file_size, archive.open(entry)


def _iter_tar_files(package: bytes) -> Iterator[tuple[str, int, BinaryIO]]:
    stream = (
        gzip.open(io.BytesIO(package))
        if package.startswith(_GZIP_MAGIC)
        else io.BytesIO(package)
    )
    archive = tarfile.TarFile(fileobj=stream, encoding="utf-8", errors="replace")
    for entry in archive:
        if entry.isreg():
            yield entry.name, entry.size, archive.extractfile(entry)
    # tarfile treats a truncated or corrupt header as EOF, so check for the zero-filled end-of-archive block.
    stream.seek(archive.offset)
    if stream.read(tarfile.BLOCKSIZE) != bytes(tarfile.BLOCKSIZE):
        raise tarfile.ReadError("archive breaks off before its end marker")
    # gzip only verifies the checksum at the end of the stream.
    stream.seek(0, io.SEEK_END)


def _files(package: bytes, suffix: str) -> Iterator[tuple[int, str, int, BinaryIO]]:
    """Yield position, name, size and content of regular files with ``suffix``. Others are read to detect corruption."""
    iter_files = _iter_zip_files if package.startswith(_ZIP_MAGICS) else _iter_tar_files
    for position, (name, size, content) in enumerate(iter_files(package)):
        if name.endswith(suffix):
            yield position, name, size, content
        while content.read(io.DEFAULT_BUFFER_SIZE):
            pass


def _get_name_error(member: str) -> str | None:
    basename = member.rpartition("/")[2].encode()
    return (
        "no file can have this name"
        if len(basename) > _MAX_FILE_NAME_BYTES or b"\0" in basename
        else None
    )


def describe_package(package: bytes, suffix: str) -> list[tuple]:
    """Return the :func:`list_members` rows for a single package."""
    try:
        return [
            (
                position,
                name,
                size,
                hashlib.file_digest(content, "sha256").hexdigest(),
                _get_name_error(name),
            )
            for position, name, size, content in _files(package, suffix)
        ]
    except Exception as exc:
        # Corrupt data raises many different exception types, depending on the codec.
        return [(None, None, None, None, f"not a readable tar or zip archive ({exc})")]


def list_members(packages: DataFrame, suffix: str) -> DataFrame:
    """Explode ``archive_bytes`` (tar, gzipped tar or zip) into one row per regular file ending in ``suffix``.

    Each row has the file's ``position`` in the archive, its name as ``member``, its ``size`` and ``sha256``, and a
    ``fault`` if the file name is invalid. A package that can't be fully read produces a single row with only
    ``fault`` set.
    """
    passthrough_schema = packages.drop("archive_bytes").schema
    schema = StructType([*passthrough_schema, *from_arrow_type(_MEMBER_TYPE)])

    def describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            member_lists = (
                describe_package(package.as_py(), suffix)
                for package in batch["archive_bytes"]
            )
            for chunk in iter_chunks(
                (index, member)
                for index, members in enumerate(member_lists)
                for member in members
            ):
                row_indices, members = map(list, zip(*chunk))
                columns = (
                    batch.select(passthrough_schema.names).take(row_indices).columns
                    + pa.array(members, _MEMBER_TYPE).flatten()
                )
                yield pa.record_batch(columns, names=schema.names)

    return packages.mapInArrow(describe_batches, schema)


def extract_members(packages: DataFrame, suffix: str, uri: str) -> None:
    """Extract the files that :func:`list_members` finds in readable packages, flattening their directory paths.

    Files are written to each package's ``folder`` under ``uri``. Positions listed in ``passed_over`` are skipped.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write_file = FileWriter(uri)
        for batch in batches:
            for package, folder, skipped in zip(*batch.columns):
                skipped_positions = set(skipped.as_py() or ())
                for position, name, _, content in _files(package.as_py(), suffix):
                    if position not in skipped_positions:
                        write_file(f"{folder}/{name.rpartition('/')[2]}", content)
            yield batch.select(["folder"])

    extracted_df = packages.select("archive_bytes", "folder", "passed_over").mapInArrow(
        extract_batches, "folder string"
    )
    extracted_df.write.format("noop").mode("append").save()
