"""Gradient-boosted trees for binary classification on byte-valued features, with Platt scaling for calibration.

Samples are weighted by count, so Spark can aggregate identical ones before training.
"""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 256
_L2_PENALTY = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row, in 1-based heap order. Values above a threshold in ``cuts`` go right."""

    split_features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row of ``features``."""
        tree_ids = np.arange(len(self.leaves))
        num_leaves = self.leaves.shape[1]
        nodes = np.ones((len(features), len(tree_ids)), np.int64)
        for _ in range(num_leaves.bit_length() - 1):
            values = np.take_along_axis(
                features, self.split_features[tree_ids, nodes], axis=1
            )
            nodes = 2 * nodes + (values > self.cuts[tree_ids, nodes])
        return self.leaves[tree_ids, nodes - num_leaves].sum(axis=1)


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, growing each one level-wise from histograms."""
    num_leaves = 2**depth
    num_bins = min(_NUM_BINS, int(features.max(initial=0)) + 1)
    model = BoostedTrees(
        *np.zeros((2, trees, num_leaves), np.int64), np.zeros((trees, num_leaves))
    )
    num_samples, num_features = features.shape
    feature_bins = np.arange(num_features) * num_bins + features
    margins = np.zeros(num_samples)
    for tree in range(trees):
        probabilities = sigmoid(margins)
        residuals, hessians = counts * (
            labels - probabilities
        ), counts * probabilities * (1 - probabilities)
        nodes = np.zeros(num_samples, np.int64)
        for num_nodes in 2 ** np.arange(depth):
            histogram_indices = (
                nodes[:, None] * num_features * num_bins + feature_bins
            ).ravel()
            cum_residual, cum_hessian = (
                np.bincount(
                    histogram_indices,
                    np.repeat(values, num_features),
                    num_nodes * num_features * num_bins,
                )
                .reshape(num_nodes, num_features, num_bins)
                .cumsum(axis=2)
                for values in (residuals, hessians)
            )
            right_gains = (cum_residual[..., -1:] - cum_residual) ** 2 / (
                cum_hessian[..., -1:] - cum_hessian + _L2_PENALTY
            )
            gains = cum_residual**2 / (cum_hessian + _L2_PENALTY) + right_gains
            best_features, thresholds = np.divmod(
                gains.reshape(num_nodes, -1).argmax(axis=1), num_bins
            )
            (
                model.split_features[tree, num_nodes : 2 * num_nodes],
                model.cuts[tree, num_nodes : 2 * num_nodes],
            ) = (best_features, thresholds)
            nodes = 2 * nodes + (
                features[np.arange(num_samples), best_features[nodes]]
                > thresholds[nodes]
            )
        leaf_sums = (
            np.bincount(nodes, residuals, num_leaves),
            np.bincount(nodes, hessians, num_leaves) + _L2_PENALTY,
        )
        model.leaves[tree] = learning_rate * leaf_sums[0] / leaf_sums[1]
        margins += model.leaves[tree][nodes]
    return model


def fit_calibration(
    margins: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling on held-out margins and return the slope and intercept, or (1, 0) for empty input."""
    num_positives = counts[labels].sum()
    num_negatives = counts[~labels].sum()
    targets = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    design = np.stack([margins, np.ones(len(margins))], axis=1)
    prior = np.array([1.0, 0.0])
    # Start at 0, where the loss has maximum curvature, so Newton's method never overshoots.
    coefs = np.zeros(2)
    for _ in range(30):
        probabilities = sigmoid(design @ coefs)
        gradient = design.T @ (counts * (probabilities - targets)) + coefs - prior
        coefs -= np.linalg.solve(
            design.T * (counts * probabilities * (1 - probabilities)) @ design
            + np.eye(2),
            gradient,
        )
    return float(coefs[0]), float(coefs[1])
