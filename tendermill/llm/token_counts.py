"""Per-document token counts for flat token files that have no index.

Files are split into blocks regardless of document boundaries, so one large file parallelises as well as many small
ones. Each block is scanned for separators once. A prefix scan over per-block summaries then gives each block the
number of preceding documents and the start offset of its first document, which may be in any earlier block.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    size,
    when,
)

from tendermill.llm.token_files import TokenFormat
from tendermill.operators.joins import lookup_join
from tendermill.sources.files import get_filesystem
from tendermill.sources.folders import Location, materialize

_BLOCKS_PER_TASK = 8


def _blocks(files: DataFrame, bytes_per_token: int, block_tokens: int) -> DataFrame:
    """Return ``path``, ``file_tokens`` and ``offset`` for each block, repartitioned across the cluster."""
    file_sizes = files.select(
        "path", expr(f"size DIV {bytes_per_token}").alias("file_tokens")
    ).distinct()
    offsets = sequence(lit(0), col("file_tokens") - 1, lit(block_tokens))
    blocks = file_sizes.filter("path IS NOT NULL AND file_tokens > 0").withColumn(
        "offset", explode(offsets)
    )
    n_partitions = max(
        ceil(blocks.count() / _BLOCKS_PER_TASK),
        files.sparkSession.sparkContext.defaultParallelism,
    )
    return blocks.repartition(n_partitions)


def _with_separators(
    blocks: DataFrame, uri: str, token_format: TokenFormat, block_tokens: int
) -> DataFrame:
    """Add ``separators`` (token offsets in the file), ``n_separators`` and ``after_last`` (the last offset plus one)."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = get_filesystem(uri)
        for batch in batches:
            for row_index, block in enumerate(batch.to_pylist()):
                length = min(block_tokens, block["file_tokens"] - block["offset"])
                with filesystem.open_input_file(block["path"]) as file:
                    data = file.read_at(
                        length * token_format.width,
                        block["offset"] * token_format.width,
                    )
                positions = (
                    np.flatnonzero(
                        np.frombuffer(data, token_format.dtype, length)
                        == token_format.separator
                    )
                    + block["offset"]
                )
                yield batch.slice(row_index, 1).append_column(
                    "separators", pa.array([positions], pa.list_(pa.int64()))
                )

    scanned = blocks.mapInArrow(
        scan_blocks,
        "path string, file_tokens long, offset long, separators array<long>",
    )
    return scanned.withColumns(
        {"n_separators": size("separators"), "after_last": array_max("separators") + 1}
    )


def count_tokens(
    files: DataFrame,
    folder: str,
    token_format: TokenFormat,
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Count the tokens of each document in ``files``, which has ``path`` (under ``folder``) and ``size`` (in bytes).

    Returns one row per document with ``path``, ``position`` (document index in the file), ``start`` (token offset),
    ``n_tokens`` (excluding the separator) and ``terminated``, which is false for tokens after a file's last separator.
    Consecutive separators produce a document with 0 tokens, and a document may span any number of blocks. Trailing
    bytes of an incomplete token id are ignored. Files listed more than once are read once. Empty files and rows with a
    null path or size produce no documents. Other columns are ignored. Empty input returns no rows.
    """
    uri = Location(files.sparkSession, folder).uri
    blocks = _with_separators(
        _blocks(files, token_format.width, block_tokens),
        uri,
        token_format,
        block_tokens,
    )
    blocks = materialize(blocks, "separators")

    preceding_window = (
        Window.partitionBy("path")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = blocks.select(
        "path",
        "offset",
        coalesce(F.sum("n_separators").over(preceding_window), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("after_last").over(preceding_window), lit(0)).alias(
            "open_since"
        ),
    )
    blocks = lookup_join(blocks, prefix_stats, ["path", "offset"])

    file_end = col("file_tokens")
    is_unterminated = (col("offset") + block_tokens >= file_end) & ~file_end.eqNullSafe(
        col("after_last")
    )
    ends = when(is_unterminated, array_append("separators", file_end)).otherwise(
        col("separators")
    )
    previous_ends = F.slice(
        array_prepend("separators", col("open_since") - 1), 1, size(ends)
    )
    bounds = arrays_zip(previous_ends.alias("previous"), ends.alias("end"))
    documents = blocks.select(
        "path",
        "file_tokens",
        "documents_before",
        posexplode(bounds).alias("place", "bounds"),
    )
    start = col("bounds.previous") + 1
    end = col("bounds.end")
    return documents.select(
        "path",
        (col("documents_before") + col("place")).alias("position"),
        start.alias("start"),
        (end - start).alias("n_tokens"),
        (end < file_end).alias("terminated"),
    )
