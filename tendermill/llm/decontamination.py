"""Detect and remove documents that contain benchmark test items."""

from collections.abc import Iterator
from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tendermill.llm.edit_matching import PieceIndex
from tendermill.llm.rows import keyed, text_or_empty, unnest_row
from tendermill.llm.words import folded_alphabet, iter_text_batches, split_words
from tendermill.operators.joins import lookup_join
from tendermill.sources.folders import materialize, scratch_folder, write_and_read


class MatchConfig(NamedTuple):
    """Settings for fuzzy matching of benchmark items.

    A document matches if one of its spans equals the item with at most ``error_percent`` of the item's words (rounded
    down) inserted, deleted or replaced, ignoring case, spacing and punctuation. Items with fewer than ``min_words``
    words are skipped, as they would match by chance. The benchmark is processed in blocks of about ``block_chars``
    characters, which bounds the broadcast size; each block costs one pass over the corpus.
    """

    error_percent: int = 20
    min_words: int = 5
    block_chars: int = 16 << 20


def _original_offsets(
    text: str, folded_text: str, start: int, end: int
) -> tuple[int, int]:
    """Map case-folded offsets back to the original text. Folding expands characters such as ß into several."""
    if len(text) == len(folded_text):
        return start, end
    folded_ends = np.cumsum([len(character.casefold()) for character in text])
    return (
        int(folded_ends.searchsorted(start, side="right")),
        int(folded_ends.searchsorted(end)) + 1,
    )


def _match_item_block(
    rows: DataFrame, items: pa.Table, config: MatchConfig
) -> DataFrame:
    """Match one block of items against all rows. The block's index is shipped to every task."""
    item_ids, item_texts = (
        items[name].combine_chunks() for name in ("item_id", "text")
    )
    alphabet, item_texts = folded_alphabet(), [
        text.casefold() for _, texts in iter_text_batches(item_texts) for text in texts
    ]
    index = PieceIndex(
        split_words(item_texts, alphabet), config.error_percent, config.min_words
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = []
            for row_slice, texts in iter_text_batches(batch["text"]):
                folded_texts = [text.casefold() for text in texts]
                words = split_words(folded_texts, alphabet)
                for text_idx, item_idx, distance, start_word, end_word in index.search(
                    words
                ):
                    span = (
                        np.array([words.starts[start_word], words.ends[end_word - 1]])
                        - words.text_starts[text_idx]
                    )
                    start, end = _original_offsets(
                        texts[text_idx], folded_texts[text_idx], *span.tolist()
                    )
                    matches.append(
                        (row_slice.start + text_idx, item_idx, distance, start, end)
                    )
            if matches:
                row_indices, item_indices, *match_columns = map(pa.array, zip(*matches))
                columns = [
                    batch["doc_key"].take(row_indices),
                    item_ids.take(item_indices),
                    *match_columns,
                ]
                yield pa.record_batch(
                    columns, ["doc_key", "item_id", "distance", "start", "end"]
                )

    key_type = rows.schema["doc_key"].dataType.simpleString()
    schema = f"doc_key {key_type}, item_id long, distance long, start long, end long"
    return rows.select("doc_key", "text").mapInArrow(search_batches, schema)


def _find_contaminated_docs(
    rows: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return ``doc_key`` and ``matches`` for each contaminated document."""
    if not 0 <= config.error_percent < 100 or config.min_words < 1:
        raise ValueError(
            f"error_percent must lie in [0, 100), and min_words must be positive: {config}"
        )
    items = benchmark.select(
        col("item_id").cast("long").alias("item_id"), text_or_empty().alias("text")
    ).distinct()
    with scratch_folder(rows.sparkSession, "decontamination") as scratch_dir:
        items = write_and_read(items, scratch_dir / "items")
        n_blocks = ceil(
            (items.agg(F.sum(length("text") + 1)).first()[0] or 1) / config.block_chars
        )
        block_matches = []
        for block in range(n_blocks):
            block_items = items.filter(
                pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
            ).toArrow()
            block_matches.append(
                write_and_read(
                    _match_item_block(rows, block_items, config),
                    scratch_dir / f"block-{block}",
                )
            )
        matches = sort_array(
            collect_set(struct("item_id", "distance", "start", "end"))
        ).alias("matches")
        return materialize(
            reduce(DataFrame.union, block_matches).groupBy("doc_key").agg(matches),
            "leaks",
        )


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag and all ``matches`` against the ``benchmark`` items (``item_id`` and ``text``).

    Each match holds the ``item_id``, the word-level edit ``distance``, and the ``start`` and ``end`` code point offsets
    of the item's closest occurrence. Ties go to the earliest occurrence.

    Null items never match, and duplicate items count once. Null and empty documents are clean, long documents are
    searched in full, and null ids are treated like any other id. Duplicate rows get the same result. Other columns
    pass through unless they share a name with an output column. An empty benchmark marks every document clean, and
    empty input returns no rows.
    """
    rows = keyed(docs)
    marked = lookup_join(
        rows.select("doc_key", "row"),
        _find_contaminated_docs(rows, benchmark, config),
        ["doc_key"],
    )
    return unnest_row(
        marked,
        contaminated=col("matches").isNotNull(),
        matches=coalesce("matches", array()),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that :func:`mark_contamination` flags and return the rest unchanged."""
    rows = keyed(docs)
    contaminated_keys = _find_contaminated_docs(rows, benchmark, config).select(
        "doc_key"
    )
    return unnest_row(
        lookup_join(
            rows.select("doc_key", "row"), contaminated_keys, ["doc_key"], "left_anti"
        )
    )
