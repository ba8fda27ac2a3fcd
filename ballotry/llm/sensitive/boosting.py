"""Gradient-boosted decision trees for binary classification, small enough to serialize with every task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ballotry.llm.common.logistic import sigmoid


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees over small non-negative integer features, one tree per row of each array.

    The root is node 1. Node ``n`` branches to ``2n + 1`` if its feature exceeds the split threshold in ``cuts``,
    and to ``2n`` otherwise.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
        l2_penalty: float = 1.0,
    ) -> BoostedTrees:
        """Fit each tree as a Newton step on the log loss, choosing splits from gradient histograms."""
        n_features = samples.shape[1]
        n_bins = int(samples.max()) + 1
        bin_indices = samples + n_bins * np.arange(n_features)
        model = cls(
            *(
                np.zeros((trees, 1 << depth), dtype)
                for dtype in (np.int64, np.int64, float)
            )
        )
        scores = np.zeros(len(samples))
        row_indices = np.arange(len(samples))
        for features, thresholds, leaves in zip(
            model.features, model.cuts, model.leaves
        ):
            probs = sigmoid(scores)
            derivatives = probs - labels, probs * (1 - probs)
            hist_weights = [np.repeat(values, n_features) for values in derivatives]
            nodes = np.ones(len(samples), np.int64)
            for n_nodes in 1 << np.arange(depth):
                hist_indices = (
                    bin_indices + ((nodes - n_nodes) * n_features * n_bins)[:, None]
                ).ravel()
                grad, hess = (
                    np.bincount(hist_indices, values, n_nodes * n_features * n_bins)
                    .reshape(n_nodes, n_features, n_bins)
                    .cumsum(axis=2)
                    for values in hist_weights
                )
                right_grad = grad[..., -1:] - grad
                right_hess = hess[..., -1:] - hess
                gain = grad**2 / (hess + l2_penalty) + right_grad**2 / (
                    right_hess + l2_penalty
                )
                best_splits = gain.reshape(n_nodes, -1).argmax(axis=1)
                features[n_nodes : 2 * n_nodes], thresholds[n_nodes : 2 * n_nodes] = (
                    np.divmod(best_splits, n_bins)
                )
                nodes = 2 * nodes + (
                    samples[row_indices, features[nodes]] > thresholds[nodes]
                )
            grad, hess = (
                np.bincount(nodes - len(leaves), values, len(leaves))
                for values in derivatives
            )
            leaves[:] = -learning_rate * grad / (hess + l2_penalty)
            scores += leaves[nodes - len(leaves)]
        return model

    def scores(self, samples: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds for each sample."""
        n_trees, n_leaves = self.leaves.shape
        tree_indices = np.arange(n_trees)[:, None]
        row_indices = np.arange(len(samples))
        nodes = np.ones((n_trees, len(samples)), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            nodes = 2 * nodes + (
                samples[row_indices, self.features[tree_indices, nodes]]
                > self.cuts[tree_indices, nodes]
            )
        return self.leaves[tree_indices, nodes - n_leaves].sum(axis=0)
