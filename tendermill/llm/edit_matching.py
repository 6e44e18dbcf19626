"""Word-level approximate matching of test items against texts, run within a single task.

By the pigeonhole principle, an item that occurs with at most ``k`` edits has at least one of its ``k + 1`` pieces
intact. Exact hits on the pieces therefore identify all candidate spans, and only those are verified with Myers'
algorithm ("A fast bit-vector algorithm for approximate string matching based on dynamic programming", 1999), using
words as symbols.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tendermill.llm.words import Words, positions_within_runs, window_hashes

# Longer pieces are looked up by a prefix of this many words, which can add candidates but never miss a match.
_PROBE_WORDS = 8
_PREFILTER_BITS = 22


def edit_distances(pattern: Sequence[int], text: Sequence[int]) -> list[int]:
    """Return, for each text position, the minimum edit distance between the pattern and any span ending there."""
    symbol_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    # vp/vn and hp/hn mark the +1/-1 vertical and horizontal deltas of the DP matrix; d0 marks zero diagonal deltas.
    vp = full_mask
    vn = 0
    distance = len(pattern)
    distances = []
    for symbol in text:
        eq = symbol_masks.get(symbol, 0)
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        distances.append(distance)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
    return distances


class Match(NamedTuple):
    """An occurrence of the item at index ``item`` in the text at index ``owner``, spanning words ``[first, last)``."""

    owner: int
    item: int
    distance: int
    first: int
    last: int


class PieceIndex:
    """Index of the pieces of items with at least ``min_words`` words, allowing edits to ``error_percent`` of them."""

    def __init__(self, items: Words, error_percent: int, min_words: int):
        self.hashes = items.hashes
        self.first_words = items.first_words
        lengths = np.diff(items.first_words)
        self.budgets = lengths * error_percent // 100

        piece_counts = np.where(lengths >= min_words, self.budgets + 1, 0)
        item_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_indices = positions_within_runs(piece_counts)
        offsets, ends = (
            (piece_indices + step) * lengths[item_indices] // piece_counts[item_indices]
            for step in (0, 1)
        )
        widths = np.minimum(ends - offsets, _PROBE_WORDS)
        probes = np.zeros(len(item_indices), np.uint64)
        self.widths = np.unique(widths).tolist()
        for width in self.widths:
            starts = (items.first_words[item_indices] + offsets)[widths == width]
            probes[widths == width] = window_hashes(items.hashes, width)[starts]

        # Deduplicate identical pieces within an item, keeping the widest verification window needed on each side.
        entries, entry_indices = np.unique(
            np.column_stack([probes, item_indices.astype(np.uint64)]),
            axis=0,
            return_inverse=True,
        )
        self.probes = entries[:, 0].copy()
        self.items = entries[:, 1].astype(np.int64)
        self.reaches = np.zeros((len(entries), 2), np.int64)
        window_extents = (
            np.column_stack([offsets, lengths[item_indices] - offsets])
            + self.budgets[item_indices, None]
        )
        np.maximum.at(self.reaches, entry_indices.ravel(), window_extents)
        self.sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self.sieve[self._mesh(probes)] = True

    @staticmethod
    def _mesh(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)

    def _hits(self, words: Words) -> list[tuple[int, np.uint64]]:
        """Return the position and hash of each window that matches a piece's prefix, sorted by position."""
        hits = []
        for width in self.widths:
            windows = window_hashes(words.hashes, width)
            positions = np.flatnonzero(self.sieve[self._mesh(windows)])
            nearest_probes = self.probes.take(
                np.searchsorted(self.probes, windows[positions]), mode="clip"
            )
            positions = positions[nearest_probes == windows[positions]]
            hits += zip(positions.tolist(), windows[positions])
        return sorted(hits)

    def _suspects(self, words: Words) -> dict[tuple[int, int], list[list[int]]]:
        """Return the candidate word spans around piece hits, keyed by text and item, with overlapping spans merged."""
        candidates = defaultdict(list)
        for position, probe in self._hits(words):
            text_idx = int(words.owners(position))
            text_start, text_end = words.first_words[text_idx : text_idx + 2].tolist()
            entry_slice = slice(
                self.probes.searchsorted(probe),
                self.probes.searchsorted(probe, side="right"),
            )
            for item_idx, (words_before, words_after) in zip(
                self.items[entry_slice].tolist(), self.reaches[entry_slice].tolist()
            ):
                start = max(position - words_before, text_start)
                end = min(position + words_after, text_end)
                spans = candidates[text_idx, item_idx]
                if spans and start <= spans[-1][1]:
                    spans[-1] = [min(start, spans[-1][0]), max(end, spans[-1][1])]
                else:
                    spans.append([start, end])
        return candidates

    def search(self, words: Words) -> Iterator[Match]:
        """Yield each item's closest occurrence in each text, if within its edit budget. Ties go to the earliest."""
        for (text_idx, item_idx), spans in self._suspects(words).items():
            pattern = self.hashes[
                self.first_words[item_idx] : self.first_words[item_idx + 1]
            ].tolist()
            distance, match_end, span_start = min(
                (distance, end, start)
                for start, stop in spans
                for end, distance in enumerate(
                    edit_distances(pattern, words.hashes[start:stop].tolist()),
                    start + 1,
                )
            )
            if distance <= self.budgets[item_idx]:
                window = words.hashes[
                    max(span_start, match_end - len(pattern) - distance) : match_end
                ].tolist()
                match_length = (
                    edit_distances(pattern[::-1], window[::-1]).index(distance) + 1
                )
                yield Match(
                    text_idx, item_idx, distance, match_end - match_length, match_end
                )
