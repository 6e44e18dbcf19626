"""Task-local helpers for shingling, MinHash signatures and exact Jaccard comparison of a bounded number of sets."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np

from tendermill.llm.words import mix64, split_words, window_hashes

N_TOKENS = 128
_SHINGLES_PER_BATCH = 1 << 10
_CELLS_AT_ONCE = 1 << 22


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


def shingle_sets(
    texts: Sequence[str], alphabet: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    words = split_words(texts, alphabet)
    shingle_hashes = window_hashes(words.hashes, width)
    return [
        (
            _deduplicate_sorted(shingle_hashes[start : end - width + 1])
            if end - start >= width
            else window_hashes(words.hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(words.first_words.tolist())
    ]


def minwise_tokens(sets: Sequence[np.ndarray], seed: int) -> np.ndarray:
    """Compute each set's MinHash signature: one 16-bit token for each of ``N_TOKENS`` random permutations.

    The probability that two sets have the same token in a column approximates their Jaccard similarity.
    """
    multipliers = np.random.default_rng(seed).integers(
        1 << 32, size=(N_TOKENS, 1), dtype=np.uint32
    ) | np.uint32(1)
    min_hashes = np.full((len(sets), N_TOKENS), np.iinfo(np.uint32).max, np.uint32)
    for row, shingles in zip(min_hashes, sets):
        high_bits = (shingles >> np.uint64(32)).astype(np.uint32)
        for start in range(0, len(high_bits), _SHINGLES_PER_BATCH):
            np.minimum(
                row,
                (multipliers * high_bits[start : start + _SHINGLES_PER_BATCH]).min(
                    axis=1
                ),
                out=row,
            )
    return mix64(min_hashes.astype(np.uint64)).astype(np.uint16)


def _pairwise_intersection_sizes(
    sets: Sequence[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each pair of different sets, using an incidence matrix of shared shingles."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order]
    equals_previous = np.append(False, shingles[1:] == shingles[:-1])
    is_shared = equals_previous | np.append(equals_previous[1:], False)
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~equals_previous[is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = int(columns.max(initial=-1)) + 1
    step = max(_CELLS_AT_ONCE // len(sets), 1)
    for start in range(0, n_columns, step):
        batch = slice(*np.searchsorted(columns, [start, start + step]))
        incidence = np.zeros((len(sets), min(step, n_columns - start)), np.float32)
        incidence[set_indices[batch], columns[batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def cluster_by_similarity(
    sets: Sequence[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Label each set with the lowest index in its connected component.

    Two sets are connected if their Jaccard similarity is at least ``threshold``. All sets must be non-empty.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = _pairwise_intersection_sizes(sets, sizes)
    adjacency = (
        intersections * threshold.denominator
        >= (sizes[:, None] + sizes - intersections) * threshold.numerator
    )
    labels = np.full(len(sets), -1)
    for root in range(len(sets)):
        frontier = [root] if labels[root] < 0 else []
        while len(frontier):
            labels[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
