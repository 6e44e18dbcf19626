"""Vectorized word tokenization and hashing for batches of texts within a task."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CODE_POINTS = 0x110000
# Beyond the first two Unicode planes there are only ideographs and private-use characters, which have no case.
CASED_CODE_POINTS = 0x20000

# Small enough for NumPy's temporary arrays to fit in the CPU cache.
_BYTES_PER_BATCH = 1 << 18
_WORDS_PER_BATCH = 1 << 13

# Constants from the SplitMix64 generator, used as hash multipliers.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class Words(NamedTuple):
    """Word offsets and hashes for a batch of texts, concatenated with a newline after each text."""

    points: np.ndarray
    """The code points of the concatenated text."""
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    text_starts: np.ndarray
    """The code point offset of each text, followed by the total code point count."""
    first_words: np.ndarray
    """The word offset of each text, followed by the total word count."""

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains the word at each position."""
        return np.searchsorted(self.first_words, positions, side="right") - 1


def whitespace_alphabet() -> np.ndarray:
    """Build a lookup table that splits words on ASCII whitespace and lowercases only A-Z."""
    alphabet = np.arange(1, CODE_POINTS + 1, dtype=np.uint32)
    alphabet[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    alphabet[list(b" \t\n\v\f\r")] = 0
    return alphabet


def folded_alphabet() -> np.ndarray:
    """Build a lookup table that lowercases letters, marks and digits of any script and splits on everything else."""
    alphabet = np.arange(CODE_POINTS, dtype=np.uint32)
    characters = map(chr, range(CASED_CODE_POINTS))
    alphabet[:CASED_CODE_POINTS] = [
        ord(char.lower()[0]) if category(char)[0] in "LMN" else 0 for char in characters
    ]
    return alphabet


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, e.g. lengths ``[2, 3]`` give ``[0, 1, 0, 1, 2]``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def split_words(texts: Sequence[str], alphabet: np.ndarray) -> Words:
    """Split texts into hashed words. ``alphabet`` maps a code point to its normalized value, or 0 for a separator."""
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    normalized = alphabet[code_points]
    boundaries = np.flatnonzero(np.diff(normalized != 0, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]

    hashes = np.empty(len(starts), np.uint64)
    for offset in range(0, len(starts), _WORDS_PER_BATCH):
        batch = slice(offset, offset + _WORDS_PER_BATCH)
        lengths = ends[batch] - starts[batch]
        chars = normalized[starts[offset] : ends[batch][-1]]
        packed = (positions_within_runs(lengths) << 32 | chars[chars != 0]).view(
            np.uint64
        )
        hashes[batch] = mix64(
            np.add.reduceat(mix64(packed), np.cumsum(lengths) - lengths)
        )

    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return Words(
        code_points,
        starts,
        ends,
        hashes,
        text_starts,
        np.searchsorted(starts, text_starts),
    )


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return one hash per sliding window (n-gram) of ``window_size`` consecutive words."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    ngram_hashes = hashes[:num_windows].copy()
    for shift in range(1, window_size):
        ngram_hashes *= _GOLDEN
        ngram_hashes += hashes[shift : shift + num_windows]
    return ngram_hashes


def iter_text_batches(texts: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    """Yield a text column as size-bounded (row slice, texts) batches. An oversized text gets its own batch.

    Nulls are read as empty strings, and invalid UTF-8 is decoded to the replacement character.
    """
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.cumsum(np.append(0, pc.binary_length(encoded).to_numpy() + 1))
    start = 0
    while start < len(encoded):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    offsets, offsets[start] + _BYTES_PER_BATCH, side="right"
                )
            )
            - 1,
        )
        yield slice(start, stop), [
            data.decode(errors="replace") for data in encoded[start:stop].to_pylist()
        ]
        start = stop
