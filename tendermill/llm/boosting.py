"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

All trees are complete and have the same depth, with the children of node ``i`` at ``2i + 1`` and ``2i + 2``. Scoring
is therefore vectorized over all rows and trees, with one array operation per level.
"""

from typing import NamedTuple

import numpy as np


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


class BoostedTrees(NamedTuple):
    """A fitted ensemble with one array row per tree. A sample goes right if its feature exceeds the node threshold."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of the feature matrix."""
        n_trees, n_internal = self.features.shape
        rows = np.arange(len(samples))[:, None]
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    samples[rows, self.features[trees, nodes]]
                    > self.thresholds[trees, nodes]
                )
            )
        return _logistic(
            self.prior + self.leaves[trees, nodes - n_internal].sum(axis=1)
        )


class BoostingConfig(NamedTuple):
    """Hyperparameters for Newton boosting on the log loss, with features discretized into ``n_bins`` quantile bins."""

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.15
    n_bins: int = 256
    l2: float = 3.0
    min_gain: float = 1.0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit a model to a feature matrix and 0/1 labels. With no training rows, the model always predicts 0.5."""
        edges = self._edges(samples)
        bins = np.array(
            [
                np.searchsorted(feature_edges, column)
                for feature_edges, column in zip(edges, samples.T)
            ]
        )
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margins, trees = np.full(len(labels), prior), []
        for _ in range(self.n_trees):
            probabilities = _logistic(margins)
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            features, split_bins, nodes = self._grow(bins, residuals, hessians)
            residual_sum, hessian_sum = (
                np.bincount(nodes, weights, 1 << self.depth)
                for weights in (residuals, hessians)
            )
            leaves = self.learning_rate * residual_sum / (hessian_sum + self.l2)
            margins += leaves[nodes]
            trees.append((features, edges[features, split_bins], leaves))
        return BoostedTrees(prior, *map(np.array, zip(*trees)))

    def _edges(self, samples: np.ndarray) -> np.ndarray:
        """Compute each feature's upper bin edges, midway between observed values. The last edge is infinite."""
        edges = np.full((samples.shape[1], self.n_bins), np.inf)
        for feature_edges, column in zip(edges, np.sort(samples.T)):
            values = np.append(column, np.inf)
            quantiles = values[np.arange(1, self.n_bins) * len(column) // self.n_bins]
            feature_edges[:-1] = (
                quantiles + values[np.searchsorted(column, quantiles, side="right")]
            ) / 2
        return edges

    def _grow(
        self, bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Grow one tree level-wise; return each internal node's feature and last left bin, and each row's leaf."""
        rows = np.arange(bins.shape[1])
        nodes = np.zeros_like(rows)
        features = []
        split_bins = []
        for level in range(self.depth):
            flat_bins, n_flat_bins = bins + nodes * self.n_bins, self.n_bins << level
            histograms = [
                [np.bincount(indices, weights, n_flat_bins) for indices in flat_bins]
                for weights in (residuals, hessians)
            ]
            left = np.reshape(
                histograms, (2, len(bins), 1 << level, self.n_bins)
            ).cumsum(axis=3)
            total = left[..., -1:]
            gains = (
                self._worth(*left) + self._worth(*(total - left)) - self._worth(*total)
            )
            gains = gains.transpose(1, 0, 2).reshape(1 << level, -1)
            feature, split_bin = np.divmod(gains.argmax(axis=1), self.n_bins)
            # A node whose best gain doesn't exceed min_gain sends all rows to its left child.
            split_bin[gains.max(axis=1) <= self.min_gain] = self.n_bins - 1
            nodes = 2 * nodes + (bins[feature[nodes], rows] > split_bin[nodes])
            features.append(feature)
            split_bins.append(split_bin)
        return np.concatenate(features), np.concatenate(split_bins), nodes

    def _worth(self, residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + self.l2)
