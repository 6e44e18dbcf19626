"""Retry-safe writing of binary part files from tasks to a shared folder."""

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple
from uuid import uuid4

import xxhash
from pyspark import TaskContext

from tendermill.sources.files import get_filesystem


class Part(NamedTuple):
    path: str
    size: int
    labels: list


def write_parts(
    records: Iterable[tuple[object, bytes]], uri: str, suffix: str, max_bytes: int
) -> Iterator[Part]:
    """Write a task's labelled records sequentially under ``uri``, rolling over once a file reaches ``max_bytes``.

    Each file is written to a temporary path and renamed once complete, and its final name includes a content digest.
    Another attempt of the same task therefore writes either an identical file or one with a different name, and never
    corrupts a file that an earlier attempt reported.
    """
    fs, records = get_filesystem(uri), iter(records)
    for part_idx, first_record in enumerate(records):
        fs.base_fs.create_dir(fs.base_path)
        temp_path = f".draft-{uuid4().hex}"
        digest = xxhash.xxh3_64()
        size = 0
        labels = []
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for label, data in chain([first_record], records):
                stream.write(data)
                digest.update(data)
                labels.append(label)
                size += len(data)
                if size >= max_bytes:
                    break
        path = f"part-{TaskContext.get().partitionId():06d}-{part_idx:04d}-{digest.hexdigest()}{suffix}"
        fs.move(temp_path, path)
        yield Part(path, size, labels)
