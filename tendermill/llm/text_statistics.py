"""Language-independent, document-level features for separating prose from low-quality text."""

from collections.abc import Sequence
from itertools import pairwise
from unicodedata import category

import numpy as np

from tendermill.llm.words import (
    CASED_CODE_POINTS,
    CODE_POINTS,
    whitespace_alphabet,
    split_words,
    window_hashes,
)

_CHAR_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "full_stop",
    "comma",
    "exclamation",
    "bar",
    "symbol",
    "other",
)
_CHAR_CLASS_BY_CATEGORY = {
    "Lu": "capital",
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "Z": "space",
    "S": "symbol",
}
_CHAR_CLASS_BY_CHARACTERS = {
    "\t\n\v\f\r": "space",
    ".。": "full_stop",
    ",;:、，": "comma",
    "!?！？": "exclamation",
    "|»›·•": "bar",
    "#*%&@/\\": "symbol",
}
_LINE_ENDINGS = tuple('.!?。！？"”')
_SHORT_LINE_CHARS = 30

STATISTICS = (
    *(f"{char_class}_share" for char_class in _CHAR_CLASSES),
    "n_words",
    "mean_word_length",
    "longest_word",
    "distinct_word_share",
    "commonest_word_share",
    "stutter_share",
    "distinct_triple_share",
    "commonest_triple_share",
    "n_lines",
    "mean_line_length",
    "distinct_line_share",
    "distinct_line_char_share",
    "ended_line_share",
    "short_line_share",
)


def _diversity_stats(hashes: np.ndarray) -> tuple[float, float]:
    """Return the fraction of distinct values and the relative frequency of the most common value."""
    if not len(hashes):
        return 1.0, 0.0
    counts = np.unique(hashes, return_counts=True)[1]
    return len(counts) / len(hashes), counts.max() / len(hashes)


def _word_stats(hashes: np.ndarray, lengths: np.ndarray) -> tuple[float, ...]:
    count = max(len(hashes), 1)
    n_consecutive_repeats = np.count_nonzero(hashes[1:] == hashes[:-1])
    size_stats = len(hashes), lengths.sum() / count, lengths.max(initial=0)
    return (
        *size_stats,
        *_diversity_stats(hashes),
        n_consecutive_repeats / count,
        *_diversity_stats(window_hashes(hashes, 3)),
    )


def _line_stats(text: str) -> tuple[float, ...]:
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    distinct_lines = set(lines)
    count = max(len(lines), 1)
    n_chars = sum(map(len, lines))
    return (
        len(lines),
        n_chars / count,
        len(distinct_lines) / count,
        sum(map(len, distinct_lines)) / max(n_chars, 1),
        sum(line.endswith(_LINE_ENDINGS) for line in lines) / count,
        sum(len(line) < _SHORT_LINE_CHARS for line in lines) / count,
    )


class TextStatistics:
    """Computes a feature matrix with one row per text and one column per entry in ``STATISTICS``."""

    def __init__(self):
        self.alphabet = whitespace_alphabet()
        categories = map(category, map(chr, range(CASED_CODE_POINTS)))
        char_classes = (
            _CHAR_CLASS_BY_CATEGORY.get(name)
            or _CHAR_CLASS_BY_CATEGORY.get(name[0], "other")
            for name in categories
        )
        self.kinds = np.full(CODE_POINTS, _CHAR_CLASSES.index("letter"), np.uint8)
        self.kinds[:CASED_CODE_POINTS] = list(map(_CHAR_CLASSES.index, char_classes))
        for characters, char_class in _CHAR_CLASS_BY_CHARACTERS.items():
            self.kinds[list(map(ord, characters))] = _CHAR_CLASSES.index(char_class)

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        words = split_words(texts, self.alphabet)
        char_classes = self.kinds[words.points]
        lengths = words.ends - words.starts
        features = np.empty((len(texts), len(STATISTICS)))
        for row, text, start, (start_word, end_word) in zip(
            features, texts, words.text_starts, pairwise(words.first_words)
        ):
            shares = np.bincount(
                char_classes[start : start + len(text)], minlength=len(_CHAR_CLASSES)
            ) / max(len(text), 1)
            row[:] = (
                *shares,
                *_word_stats(
                    words.hashes[start_word:end_word], lengths[start_word:end_word]
                ),
                *_line_stats(text),
            )
        return features
