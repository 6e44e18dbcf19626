"""Deduplicate blocks of lines that recur across a corpus, such as menus, footers and quoted email.

Lines are grouped by content-defined chunking, with boundaries chosen by a rolling hash of the last few lines. A
boundary depends on line content rather than position, so copies of a block produce the same chunks even when lines
were inserted or deleted above them.
"""

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tendermill.llm.repeats import (
    Cut,
    Spans,
    find_duplicate_spans,
    group_repeats_by_document,
    with_originals,
    remove_repeats,
)
from tendermill.llm.rows import keyed
from tendermill.sources.folders import materialize, scratch_folder, write_and_read

_BASE, _MODULUS = 1_000_003, (1 << 61) - 1
_LINE = re.compile(r"^[^\S\n]*+\S[^\n]*", re.MULTILINE)
_UP_TO_NEXT_LINE = re.compile(r"\s*+\Z|\s*\n")


class Chunker(NamedTuple):
    """Split texts into chunks of ``min_lines`` to about ``max_lines`` non-blank lines.

    A chunk ends where the rolling hash of the last ``window`` lines is a strict local minimum among positions fewer
    than ``min_lines`` lines away. This rule is independent of earlier boundaries and gives an average chunk length of
    ``2 * min_lines - 1`` lines.
    """

    window: int = 2
    min_lines: int = 2
    max_lines: int = 32

    def _rolling_hashes(self, lines: list[str]) -> Iterator[int]:
        window_hashes = deque([0] * self.window)
        outgoing_factor = pow(_BASE, self.window, _MODULUS)
        rolling_hash = 0
        for line in lines:
            window_hashes.append(xxh3_64_intdigest(line.encode()))
            rolling_hash = (
                rolling_hash * _BASE
                + window_hashes[-1]
                - window_hashes.popleft() * outgoing_factor
            ) % _MODULUS
            yield rolling_hash

    def chunks(self, text: str) -> list[tuple[int, int]]:
        """Return each chunk's start and end offsets. Chunks cover all lines, unless there are too few to form one."""
        lines = list(_LINE.finditer(text))
        radius = self.min_lines - 1
        hashes = list(self._rolling_hashes([line[0] for line in lines]))
        chunks = []
        first_line = 0
        for last_line in range(radius, len(lines) - self.min_lines):
            neighbors = (
                hashes[last_line - radius : last_line]
                + hashes[last_line + 1 : last_line + 1 + radius]
            )
            is_boundary = (
                all(hashes[last_line] < neighbor for neighbor in neighbors)
                or last_line - first_line + 1 >= self.max_lines
            )
            if is_boundary and last_line - first_line >= radius:
                chunks.append((lines[first_line].start(), lines[last_line].end()))
                first_line = last_line + 1
        return (
            [*chunks, (lines[first_line].start(), lines[-1].end())]
            if len(lines) >= self.min_lines
            else []
        )

    def digest(self, chunk: str) -> bytes:
        return xxh3_128_digest(chunk.encode())

    def __call__(self, texts: list[str]) -> Spans:
        spans = [
            (text_idx, start, end)
            for text_idx, text in enumerate(texts)
            for start, end in self.chunks(text)
        ]
        digests = b"".join(
            self.digest(texts[text_idx][start:end]) for text_idx, start, end in spans
        )
        return Spans(*([span[field] for span in spans] for field in range(3)), digests)


def _extract_chunks(
    texts: list[str], chunks: list[tuple[int, int, int]]
) -> list[bytes]:
    return [texts[text_idx][start:end].encode() for text_idx, start, end in chunks]


def _choose_cuts(text: str, repeats: list[dict]) -> list[Cut]:
    """Return a cut for each chunk identical to its original, including the trailing line break and blank lines."""
    return [
        Cut(
            chunk["start"],
            _UP_TO_NEXT_LINE.match(text, chunk["end"]).end(),
            chunk["first_doc_id"],
        )
        for chunk in repeats
        if text[chunk["start"] : chunk["end"]].encode() == chunk["original"]
    ]


def remove_repeated_chunks(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Deduplicate multi-line chunks across the corpus, keeping the earliest occurrence of each.

    Occurrences are ordered by ``doc_id`` (nulls last), text hash and offset. Digests only identify candidates: a chunk
    is removed only after a byte-for-byte comparison with the earliest occurrence. Single repeated lines are kept.

    Returns every row with its deduplicated ``text``, the ``removed`` spans (``start`` and ``end`` code point offsets in
    the original text, and ``first_doc_id``) and ``n_removed_chars``. Null, empty and single-line texts are unchanged,
    and long texts are searched in full. Rows with the same id and text count as one document and get the same result.
    Other columns pass through unless they share a name with an output column. Empty input returns no rows.
    """
    rows = keyed(docs)
    with scratch_folder(docs.sparkSession, "chunks") as scratch_dir:
        duplicate_spans = write_and_read(
            find_duplicate_spans(rows, chunker, scratch_dir), scratch_dir / "later"
        )
        spans_with_originals = with_originals(rows, duplicate_spans, _extract_chunks)
        repeats = materialize(
            group_repeats_by_document(spans_with_originals, "original"),
            "repeated-chunks",
        )
    return remove_repeats(rows, repeats, _choose_cuts)
