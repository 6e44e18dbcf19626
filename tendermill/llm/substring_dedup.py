"""Substring deduplication by hashing normalised lines or paragraphs.

A passage pasted into the middle of a line changes that line's hash, so fixed-length word windows are hashed in
addition to whole units. Window positions are content-defined and prefer sentence starts, so all copies of a passage
select the same windows (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). The outermost matching windows are then
extended for as long as the surrounding words match those around the first occurrence.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from operator import itemgetter
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, get, inline, transform, when
from xxhash import xxh3_128_digest

from tendermill.llm.repeats import (
    Cut,
    Spans,
    find_duplicate_spans,
    group_repeats_by_document,
    with_originals,
    remove_repeats,
)
from tendermill.llm.rows import keyed
from tendermill.llm.words import Words, folded_alphabet, split_words, window_hashes
from tendermill.sources.folders import materialize, scratch_folder, write_and_read

_UNIT_PATTERNS = {
    "line": re.compile(r"[^\n]+"),
    "paragraph": re.compile(r"\S[^\n]*+(?:\n[^\S\n]*+\S[^\n]*+)*+"),
}
_SENTENCE_ENDS = [ord(mark) for mark in ".!?\n。"]
_PUNCTUATION = re.compile(r"[^\w\s]*")
_SPACE = re.compile(r"\s*")
_NO_WORDS = re.compile(r"\W*")


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _sentence_starts(words: Words) -> np.ndarray:
    """Return a mask of the words that follow a sentence or line end, with one extra entry for the end of the input."""
    is_start = np.zeros(len(words.hashes) + 1, bool)
    is_start[
        np.searchsorted(
            words.starts,
            np.flatnonzero(np.isin(words.points, _SENTENCE_ENDS, kind="sort")),
        )
    ] = True
    return is_start


class _UnitFinder:
    """Hashes the units with at least ``min_words`` words in a batch of texts, plus windows that detect copied passages."""

    def __init__(self, unit: str, min_words: int, passage_words: int | None):
        self.unit = _UNIT_PATTERNS[unit]
        self.min_words = min_words
        self.passage_words = passage_words
        self.alphabet = folded_alphabet()

    def _whole_units(self, texts: list[str], words: Words) -> np.ndarray:
        bounds = [
            (offset + match.start(), offset + match.end())
            for text, offset in zip(texts, words.text_starts.tolist())
            for match in self.unit.finditer(text)
        ]
        return np.array(bounds, np.int64).reshape(-1, 2)

    def _stretches(self, words: Words) -> np.ndarray:
        """Select one window per ``passage_words`` consecutive words by winnowing, plus each text's first and last."""
        is_inside_sentence = (~_sentence_starts(words)).astype(np.uint64)
        bigram_hashes = window_hashes(words.hashes, 2)
        ranks = is_inside_sentence[: len(bigram_hashes)] << np.uint64(
            31
        ) | bigram_hashes >> np.uint64(33)
        sort_keys = ranks << np.uint64(32) | np.arange(
            len(bigram_hashes), dtype=np.uint64
        )

        # Skip a passage's first word: its rank depends on the preceding text, which differs between copies.
        selected = _sliding_minimum(
            sort_keys[1:], self.passage_words - self.min_words
        ).astype(np.uint32)
        word_counts = np.diff(words.first_words)
        text_ends = np.repeat(words.first_words[1:], word_counts)[: len(selected)]
        selected = selected[np.arange(len(selected)) + self.passage_words <= text_ends]

        is_start = np.zeros(len(words.hashes), bool)
        long_enough = word_counts >= self.min_words
        for indices in (
            selected,
            words.first_words[:-1][long_enough],
            words.first_words[1:][long_enough] - self.min_words,
        ):
            is_start[indices] = True
        window_starts = np.flatnonzero(is_start)
        return np.column_stack(
            [
                words.starts[window_starts],
                words.ends[window_starts + self.min_words - 1],
            ]
        )

    def __call__(self, texts: list[str]) -> Spans:
        words = split_words(texts, self.alphabet)
        bounds = self._whole_units(texts, words)
        if self.passage_words:
            bounds = np.concatenate([bounds, self._stretches(words)])
        ranges = np.searchsorted(words.starts, bounds)
        long_enough = ranges[:, 1] - ranges[:, 0] >= self.min_words
        bounds, ranges = bounds[long_enough], ranges[long_enough]

        word_hashes = memoryview(words.hashes)
        digests = b"".join(
            [
                xxh3_128_digest(word_hashes[start:end])
                for start, end in zip(*ranges.T.tolist())
            ]
        )
        text_indices = words.owners(ranges[:, 0])
        return Spans(
            text_indices, *(bounds.T - words.text_starts[text_indices]), digests
        )


def _merge_repeats(text: str, repeats: list[dict]) -> list[Cut]:
    """Merge repeats that overlap or have no word between them, including their trailing punctuation."""
    cuts: list[Cut] = []
    for repeat in repeats:
        start = repeat["start"]
        end = _PUNCTUATION.match(text, repeat["end"]).end()
        if cuts and (
            start <= cuts[-1].end or _NO_WORDS.fullmatch(text, cuts[-1].end, start)
        ):
            cuts[-1] = cuts[-1]._replace(end=max(end, cuts[-1].end))
        else:
            cuts.append(Cut(start, end, repeat["first_doc_id"]))
    return cuts


def _extend_cut_over_whitespace(text: str, cut: Cut) -> Cut:
    """Extend a cut over adjacent whitespace, keeping the side with more line breaks, or neither at a text boundary."""
    start = cut.start
    end = _SPACE.match(text, cut.end).end()
    while start and text[start - 1].isspace():
        start -= 1
    if start == 0 or end == len(text):
        return cut._replace(start=start, end=end)
    if end == cut.end or text.count("\n", start, cut.start) > text.count(
        "\n", cut.end, end
    ):
        return cut._replace(end=end)
    return cut._replace(start=start)


def _choose_cuts(text: str, repeats: list[dict]) -> list[Cut]:
    return [
        _extend_cut_over_whitespace(text, cut) for cut in _merge_repeats(text, repeats)
    ]


def _preserve_boundary_words(text: str, words: Words, cuts: list[Cut]) -> Iterator[Cut]:
    """Shrink cuts that would remove only the first or last word of a sentence.

    Unrelated sentences often begin or end with the same word, so such matches are usually coincidental.
    """
    is_start = _sentence_starts(words)
    for cut in cuts:
        start_word, end_word = np.searchsorted(words.starts, [cut.start, cut.end])
        if start_word > 0 and is_start[start_word + 1] and not is_start[start_word]:
            cut = cut._replace(start=int(words.starts[start_word + 1]))
        if is_start[end_word - 1] and not is_start[end_word]:
            cut = cut._replace(
                end=_PUNCTUATION.match(text, words.ends[end_word - 2]).end()
            )
        if cut.start < cut.end:
            yield cut


class _ContextMatcher:
    """Compares ``context_words`` words on each side of a repeat with the context of its first occurrence."""

    def __init__(self, alphabet: np.ndarray, context_words: int):
        self.alphabet = alphabet
        self.reach = context_words

    def _beside(self, words: Words, ranges: np.ndarray) -> np.ndarray:
        """Return the word hashes before and after each range, nearest first, zero-padded at text boundaries."""
        text_indices = words.owners(ranges[:, 0])[:, None, None]
        offsets = np.arange(self.reach)
        positions = np.stack(
            [ranges[:, :1] - 1 - offsets, ranges[:, 1:] + offsets], axis=1
        )
        is_in_text = (words.first_words[text_indices] <= positions) & (
            positions < words.first_words[text_indices + 1]
        )
        return words.hashes.take(positions, mode="clip") * is_in_text

    def quote(self, texts: list[str], spans: list[tuple[int, int, int]]) -> list[bytes]:
        words = split_words(texts, self.alphabet)
        span_array = np.array(spans)
        ranges = np.searchsorted(
            words.starts, span_array[:, 1:] + words.text_starts[span_array[:, :1]]
        )
        return [context.tobytes() for context in self._beside(words, ranges)]

    def _widened(self, words: Words, repeats: list[dict]) -> list[dict]:
        ranges = np.searchsorted(
            words.starts, [(repeat["start"], repeat["end"]) for repeat in repeats]
        )
        contexts = self._beside(words, ranges)
        originals = np.frombuffer(
            b"".join(repeat["original"] for repeat in repeats), np.uint64
        ).reshape(contexts.shape)
        n_before, n_after = (
            np.logical_and.accumulate((contexts == originals) & (contexts != 0), axis=2)
            .sum(axis=2)
            .T
        )
        starts = words.starts[ranges[:, 0] - n_before].tolist()
        ends = words.ends[ranges[:, 1] + n_after - 1].tolist()
        return [
            {**repeat, "start": start, "end": end}
            for repeat, start, end in zip(repeats, starts, ends)
        ]

    def choose_cuts(self, text: str, repeats: list[dict]) -> list[Cut]:
        """Return cuts covering the outermost repeats, the chains between them, and context that matches ``original``."""
        words = split_words([text], self.alphabet)
        chains = [
            {**left, "end": right["end"]}
            for left, right in pairwise(repeats)
            if right["is_chained"]
        ]
        cuts = _merge_repeats(
            text,
            sorted(
                repeats + chains + self._widened(words, repeats),
                key=itemgetter("start", "end"),
            ),
        )
        return [
            _extend_cut_over_whitespace(text, cut)
            for cut in _preserve_boundary_words(text, words, cuts)
        ]


def _drop_interior_occurrences(duplicates: DataFrame) -> DataFrame:
    """Drop duplicates in the interior of a chain of overlapping spans. In a long copy, this is nearly all of them.

    ``is_chained`` marks spans that such a chain connects to the previous remaining span.
    """

    def mark_endpoint(repeat: Column, index: Column) -> Column:
        prev_repeat = get("repeats", index - 1)
        next_repeat = get("repeats", index + 1)
        is_chained = (prev_repeat["end"] > repeat["start"]).eqNullSafe(True)
        is_continued = (
            (next_repeat["start"] < repeat["end"])
            & (repeat["end"] <= next_repeat["end"])
        ).eqNullSafe(True)
        return when(
            ~(is_chained & is_continued), repeat.withField("is_chained", is_chained)
        )

    return group_repeats_by_document(duplicates, "first").select(
        "doc_key", inline(array_compact(transform("repeats", mark_endpoint)))
    )


def remove_repeated_units(
    docs: DataFrame,
    unit: Literal["line", "paragraph"] = "line",
    min_words: int = 30,
    passage_words: int | None = 50,
    rank_by: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate lines or paragraphs of at least ``min_words`` words across the corpus, keeping the first occurrence.

    Units are compared by their words, ignoring case, whitespace and punctuation. Occurrences are ordered by the
    ``rank_by`` columns, then ``doc_id`` (nulls last), text hash and offset. Duplicate passages of at least
    ``passage_words`` words are also removed at any position; pass None to hash whole units only. A cut extends for as
    long as the copy matches the earliest text containing its outermost window, but never removes just one word from a
    sentence. If that text contains only part of the passage, up to ``passage_words - min_words`` words may remain at
    that end.

    Returns every row with its deduplicated ``text``, ``removed`` (``start`` and ``end`` in code points of the original
    text, and ``first_doc_id``) and ``n_removed_chars``. Null and empty texts are unchanged, and long texts are searched
    in full. Rows with the same id and text count as one document and get the same result. Other columns pass through
    unless an output column has the same name. Empty input returns no rows.
    """
    if (
        unit not in _UNIT_PATTERNS
        or min_words < 1
        or (passage_words is not None and not 1 < min_words < passage_words)
    ):
        raise ValueError(
            "unit must be 'line' or 'paragraph', and min_words must lie between 1 and passage_words"
        )
    keyed_docs = keyed(docs, rank_by)
    finder = _UnitFinder(unit, min_words, passage_words)
    with scratch_folder(docs.sparkSession, "units") as work_dir:
        duplicates = find_duplicate_spans(keyed_docs, finder, work_dir)
        if passage_words is None:
            return remove_repeats(
                keyed_docs,
                materialize(group_repeats_by_document(duplicates), "repeated-units"),
                _choose_cuts,
            )
        matcher = _ContextMatcher(finder.alphabet, passage_words - min_words)
        with_context = with_originals(
            keyed_docs,
            write_and_read(
                _drop_interior_occurrences(duplicates), work_dir / "outermost"
            ),
            matcher.quote,
        )
        repeats = materialize(
            group_repeats_by_document(with_context, "is_chained", "original"),
            "repeated-passages",
        )
    return remove_repeats(keyed_docs, repeats, matcher.choose_cuts)
