"""Shared helpers for substring and line-chunk deduplication.

Texts are scanned once to hash their spans. The first occurrence of each span is chosen from the digests alone, and
the texts are shuffled once to join with the result. Offsets are zero-based code points, and ends are exclusive.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tendermill.llm.bloom import BlockedBloomFilter, filter_duplicate_keys
from tendermill.llm.rows import join_deduplicated_rows, unnest_row
from tendermill.llm.words import iter_text_batches
from tendermill.operators.joins import lookup_join
from tendermill.sources.folders import Location

_CUTS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "first_doc_id": pa.int64()})
)
_REWRITE_RESULT_TYPE = pa.struct({"text": pa.string(), "removed": _CUTS_TYPE})


class Spans(NamedTuple):
    """Spans from a batch of texts, each with the index of its text, its offsets and a 16-byte digest."""

    owners: np.ndarray | list[int]
    starts: np.ndarray | list[int]
    ends: np.ndarray | list[int]
    digests: bytes


class Cut(NamedTuple):
    """A span to remove, with the id of the earliest document known to contain its beginning."""

    start: int
    end: int
    first_doc_id: int | None


SpanFinder = Callable[[list[str]], Spans]
# Takes texts and (text index, start, end) spans, and returns one binary payload per span.
SpanExtractor = Callable[[list[str], list[tuple[int, int, int]]], list[bytes]]


def _hash_spans(keyed_docs: DataFrame, find_spans: SpanFinder) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_batches(batch["text"]):
                spans = find_spans(texts)
                halves = np.frombuffer(spans.digests, np.int64)
                keys = batch["doc_key"][row_slice].take(
                    pa.array(spans.owners, pa.int64())
                )
                offsets = {
                    "start": pa.array(spans.starts, pa.int32()),
                    "end": pa.array(spans.ends, pa.int32()),
                }
                yield pa.record_batch(
                    {
                        "doc_key": keys,
                        **offsets,
                        "digest": halves[::2],
                        "check": halves[1::2],
                    }
                )

    key_type = keyed_docs.schema["doc_key"].dataType.simpleString()
    schema = f"doc_key {key_type}, start int, end int, digest long, check long"
    return keyed_docs.select("doc_key", "text").mapInArrow(hash_batches, schema)


def find_duplicate_spans(
    keyed_docs: DataFrame, find_spans: SpanFinder, work_dir: Location
) -> DataFrame:
    """Return ``doc_key``, ``start`` and ``end`` of each duplicate span, with its first occurrence in ``first``.

    Occurrences are partially aggregated before the shuffle, and Spark can split skewed partitions in the join, so a
    span found in most documents is never collected in one task. The result is backed by files in ``work_dir``.
    """
    spans = filter_duplicate_keys(
        _hash_spans(keyed_docs, find_spans), "digest", work_dir
    )
    occurrence = struct("doc_key", "start", "end")
    first_occurrences = spans.groupBy("digest", "check").agg(
        F.min(occurrence).alias("first")
    )
    # Exclude occurrences that overlap the first (e.g. "a a a a"), since removing them would truncate it.
    is_duplicate = (col("doc_key") != col("first.doc_key")) | (
        col("start") >= col("first.end")
    )
    return (
        lookup_join(spans, first_occurrences, ["digest", "check"], "inner")
        .where(is_duplicate)
        .drop("digest", "check")
    )


def with_originals(
    keyed_docs: DataFrame, duplicates: DataFrame, extract: SpanExtractor
) -> DataFrame:
    """Add an ``original`` column to each duplicate: the result of ``extract`` on its ``first`` occurrence.

    Only texts that may contain a first occurrence are shuffled, and each first occurrence is extracted once
    regardless of how many duplicates it has. ``duplicates`` is evaluated more than once.
    """
    firsts_by_doc = duplicates.groupBy(col("first.doc_key").alias("doc_key")).agg(
        collect_set("first").alias("firsts")
    )
    candidates = BlockedBloomFilter(
        duplicates.select("first.doc_key"), "doc_key"
    ).possible_hits(keyed_docs.select("doc_key", "text"))

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_batches(batch["text"]):
                first_spans = batch["firsts"][row_slice]
                indexed_spans = enumerate(first_spans.to_pylist())
                payloads = extract(
                    texts,
                    [
                        (i, span["start"], span["end"])
                        for i, spans in indexed_spans
                        for span in spans
                    ],
                )
                yield pa.record_batch(
                    {
                        "first": first_spans.flatten(),
                        "original": pa.array(payloads, pa.binary()),
                    }
                )

    schema = (
        f"first {duplicates.schema['first'].dataType.simpleString()}, original binary"
    )
    originals = (
        join_deduplicated_rows(candidates, firsts_by_doc)
        .select("text", "firsts")
        .mapInArrow(extract_batches, schema)
    )
    return lookup_join(duplicates, originals, ["first"], "inner")


def group_repeats_by_document(occurrences: DataFrame, *extra_cols: str) -> DataFrame:
    """Collect each document's duplicate spans into a sorted ``repeats`` array, with at most a few entries per word."""
    repeat = struct(
        "start", "end", col("first.doc_key.doc_id").alias("first_doc_id"), *extra_cols
    )
    return occurrences.groupBy("doc_key").agg(
        sort_array(collect_set(repeat)).alias("repeats")
    )


def remove_repeats(
    keyed_docs: DataFrame,
    repeats: DataFrame,
    choose_cuts: Callable[[str, list], list[Cut]],
) -> DataFrame:
    """Remove repeats from each document's ``text``, and add the ``removed`` spans and ``n_removed_chars``.

    ``choose_cuts`` maps a text and its repeats to sorted, non-overlapping cuts. Texts without repeats
    never leave the JVM.
    """

    def apply_cuts(text: str, doc_repeats: list | None) -> dict:
        cuts = choose_cuts(text, doc_repeats) if doc_repeats else []
        kept_ranges = zip(
            [0, *(cut.end for cut in cuts)], [*(cut.start for cut in cuts), len(text)]
        )
        return {
            "text": (
                "".join(text[start:end] for start, end in kept_ranges) if cuts else None
            ),
            "removed": cuts,
        }

    def rewrite(texts: pa.Array, repeat_lists: pa.Array) -> pa.Array:
        pairs = (
            pair
            for row_slice, batch in iter_text_batches(texts)
            for pair in zip(batch, repeat_lists[row_slice].to_pylist())
        )
        return pa.array([apply_cuts(*pair) for pair in pairs], _REWRITE_RESULT_TYPE)

    # Mark the UDF as nondeterministic so that a downstream filter on its result doesn't evaluate it twice.
    rewrite_udf = arrow_udf(
        rewrite, from_arrow_type(_REWRITE_RESULT_TYPE)
    ).asNondeterministic()
    text = col("row.text").cast("string")
    joined = lookup_join(keyed_docs.select("doc_key", "row"), repeats, ["doc_key"])
    joined = joined.select(
        "row",
        rewrite_udf(when(col("repeats").isNotNull(), text), "repeats").alias("new"),
    )
    n_removed = aggregate(
        "new.removed",
        lit(0).cast("long"),
        lambda acc, cut: acc + cut["end"] - cut["start"],
    )
    return unnest_row(
        joined,
        text=coalesce("new.text", text),
        removed=col("new.removed"),
        n_removed_chars=n_removed,
    )
