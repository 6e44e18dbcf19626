"""Flat binary token files for training: little-endian token ids, a separator after each document, and no index."""

import os
import re
from base64 import b64decode
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tendermill.llm.parts import write_parts
from tendermill.llm.words import iter_text_batches
from tendermill.sources.folders import Location, materialize

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The tokenizer's regex engine overflows on a run of about a million spaces or letters.
_MAX_RUN_LENGTH = 100_000
_LONG_RUN_PATTERN = re.compile(
    rf"(?<!\s)\s{{{_MAX_RUN_LENGTH},}}|(?<!\S)\S{{{_MAX_RUN_LENGTH},}}"
)


class TokenFormat(NamedTuple):
    """The end-of-document token id and the width of each token id in bytes."""

    separator: int
    width: int = 2

    @property
    def dtype(self) -> str:
        return f"<u{self.width}"


class Vocabulary:
    """A vocabulary loaded from a tiktoken rank file, by default from the ``TOKENIZER_DIR`` directory.

    The id after the highest rank is used as the document separator.
    """

    def __init__(self, path: str | None = None, pattern: str = SPLIT_PATTERN):
        rank_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        entries = map(bytes.split, rank_file.read_bytes().splitlines())
        self.ranks = {b64decode(token): int(rank) for token, rank in entries}
        self.pattern = pattern
        separator = max(self.ranks.values()) + 1
        self.format = TokenFormat(separator, 2 if separator < 1 << 16 else 4)

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


def _split_long_runs(text: str) -> list[str]:
    """Split the text inside runs that are too long to tokenize at once. Other texts yield a single chunk."""
    runs = _LONG_RUN_PATTERN.finditer(text) if len(text) > _MAX_RUN_LENGTH else ()
    offsets = [
        pos
        for run in runs
        for pos in range(run.start() + _MAX_RUN_LENGTH, run.end(), _MAX_RUN_LENGTH)
    ]
    return [text[start:end] for start, end in pairwise([0, *offsets, len(text)])]


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    max_file_bytes: int = 256 << 20,
) -> DataFrame:
    """Tokenize the documents and write them to files in ``output_dir``, without a shuffle.

    Returns ``doc_id``, ``path``, ``size`` (file size) and ``position`` (document index within the file) for every
    input row, including duplicates and rows with a null id. A null or empty text is written as just the separator,
    and no text can encode to the separator id. Long texts are not truncated, but unbroken runs are split every
    100,000 characters and no token spans a split.
    """

    def tokenize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, bytes]]:
        encoding = vocabulary.encoding()
        fmt = vocabulary.format
        separator_bytes = np.array([fmt.separator], fmt.dtype).tobytes()
        for batch in batches:
            for row_slice, texts in iter_text_batches(batch["text"]):
                for doc_id, text in zip(batch["doc_id"][row_slice].to_pylist(), texts):
                    encoded = (
                        encoding.encode_to_numpy(chunk, disallowed_special=())
                        for chunk in _split_long_runs(text)
                    )
                    yield doc_id, b"".join(
                        tokens.astype(fmt.dtype).tobytes() for tokens in encoded
                    ) + separator_bytes

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, size, ids in write_parts(
            tokenize(batches), uri, ".bin", max_file_bytes
        ):
            file_cols = {
                "path": pa.repeat(path, len(ids)),
                "size": pa.repeat(size, len(ids)),
            }
            yield pa.record_batch(
                {
                    "doc_id": pa.array(ids, pa.int64()),
                    **file_cols,
                    "position": np.arange(len(ids)),
                }
            )

    uri = Location(docs_df.sparkSession, output_dir).uri
    texts_df = docs_df.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )
    return materialize(
        texts_df.mapInArrow(
            write_partition, "doc_id long, path string, size long, position long"
        ),
        "token-files",
    )
