"""Chosen-path trees (Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join", 2018).

Each node samples ``1 / threshold`` MinHash positions on average and routes each of its sets to one child per sample,
keyed by the set's token at that position. Two sets at the similarity threshold therefore share one child on average,
while less similar sets separate quickly. Samples are derived from the node id, so each set is routed independently.
"""

from math import comb
from typing import NamedTuple

import numpy as np

from tendermill.llm.shingles import N_TOKENS
from tendermill.llm.words import positions_within_runs, mix64

_MAX_TREES = 1_000


class Forest(NamedTuple):
    threshold: float
    n_trees: int
    seed: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, depth: int, seed: int
    ) -> "Forest":
        """Return the smallest forest that reaches ``recall`` at ``depth`` for pairs at the similarity threshold."""
        for n_trees in range(1, _MAX_TREES):
            if (forest := cls(threshold, n_trees, seed)).recall(
                threshold, depth
            ) >= recall:
                return forest
        raise ValueError(f"no forest of a sensible size reaches a recall of {recall}")

    def recall(self, similarity: float, depth: int) -> float:
        """Return the probability that two sets with this similarity share a node at ``depth`` in at least one tree."""
        n_matches = np.arange(N_TOKENS + 1)
        binomial_coeffs = np.array(
            [float(comb(N_TOKENS, count)) for count in n_matches]
        )
        match_pmf = (
            binomial_coeffs
            * similarity**n_matches
            * (1 - similarity) ** (N_TOKENS - n_matches)
        )
        min_branches, p_extra_branch = divmod(1 / self.threshold, 1)
        p_tree_miss = np.zeros(len(n_matches))
        for _ in range(depth):
            p_branch_miss = 1 - n_matches / N_TOKENS * (1 - p_tree_miss)
            p_tree_miss = p_branch_miss**min_branches * (
                1 - p_extra_branch + p_extra_branch * p_branch_miss
            )
        return float(1 - match_pmf @ p_tree_miss**self.n_trees)

    def nodes_per_set(self, depth: int) -> float:
        return self.n_trees / self.threshold**depth

    @property
    def roots(self) -> list[int]:
        return (
            np.random.default_rng([self.seed, 1])
            .integers(1 << 63, size=self.n_trees)
            .tolist()
        )

    def descend(
        self,
        tokens: np.ndarray,
        set_indices: np.ndarray,
        nodes: np.ndarray,
        levels: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route each set from its node to all its nodes ``levels`` below. ``set_indices`` indexes rows of ``tokens``."""
        nodes = nodes.view(np.uint64)
        for _ in range(levels):
            n_branches = (
                1 / self.threshold + (mix64(nodes) >> np.uint64(11)) / 2**53
            ).astype(np.int64)
            set_indices = np.repeat(set_indices, n_branches)
            branch_hashes = mix64(
                np.repeat(nodes, n_branches)
                + (positions_within_runs(n_branches) + 1).view(np.uint64)
            )
            nodes = mix64(
                branch_hashes
                + tokens[
                    set_indices, (branch_hashes % np.uint64(N_TOKENS)).view(np.int64)
                ]
            )
        return set_indices, nodes.view(np.int64)
