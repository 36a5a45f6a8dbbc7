"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. Split gain must exceed ``min_gain``; ``ridge`` is the L2 leaf penalty."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    ridge: float = 1.0
    min_gain: float = 1.0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row of each array, with nodes in breadth-first order.

    Node ``n`` routes a sample to ``2n + 2`` if its feature value exceeds the threshold and to
    ``2n + 1`` otherwise. A node that does not split has an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1. Each level is vectorised over samples and trees."""
        num_trees, num_internal_nodes = self.features.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(samples), num_trees), dtype=np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return _sigmoid(
            self.prior + self.leaves[tree, node - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit trees by Newton boosting on logistic loss. With no samples, the model predicts 0.5."""
    num_internal_nodes = 2**params.depth - 1
    forest = Forest(
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((params.trees, num_internal_nodes), dtype=np.intp),
        thresholds=np.full((params.trees, num_internal_nodes), np.inf),
        leaves=np.zeros((params.trees, num_internal_nodes + 1)),
    )
    if not len(samples):
        return forest
    bin_edges = np.array(
        [_compute_bin_edges(values, params.bins) for values in samples.T]
    )
    binned = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T, strict=True)]
    )
    margins = np.full(len(samples), forest.prior)
    for tree in range(params.trees):
        probabilities = _sigmoid(margins)
        neg_gradients, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        node = np.zeros(len(samples), dtype=np.intp)
        for level_size in 2 ** np.arange(params.depth):
            histograms = _build_histograms(
                binned, node, (neg_gradients, hessians), level_size, params.bins
            )
            feature, split_bin = _find_best_splits(*histograms, params)
            forest.features[tree, level_size - 1 : 2 * level_size - 1] = feature
            forest.thresholds[tree, level_size - 1 : 2 * level_size - 1] = bin_edges[
                feature, split_bin
            ]
            node = 2 * node + (
                binned[feature[node], np.arange(len(samples))] > split_bin[node]
            )
        neg_gradient_sum, hessian_sum = (
            np.bincount(node, weights, num_internal_nodes + 1)
            for weights in (neg_gradients, hessians)
        )
        forest.leaves[tree] = (
            params.learning_rate * neg_gradient_sum / (hessian_sum + params.ridge)
        )
        margins += forest.leaves[tree, node]
    return forest


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return inclusive upper bin edges, halfway between each quantile and the next larger value."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(
        values, np.arange(1, num_bins + 1) / num_bins, method="lower"
    )
    return (
        quantiles + distinct[np.searchsorted(distinct, quantiles, side="right")]
    ) / 2


def _build_histograms(
    binned: np.ndarray,
    node: np.ndarray,
    weights: tuple[np.ndarray, ...],
    num_nodes: int,
    num_bins: int,
) -> np.ndarray:
    """Sum each weight array by node, feature and bin."""
    flat_indices = binned + node * num_bins
    sums = [
        [np.bincount(indices, weight, num_nodes * num_bins) for indices in flat_indices]
        for weight in weights
    ]
    return np.reshape(sums, (len(weights), len(binned), num_nodes, num_bins)).swapaxes(
        1, 2
    )


def _find_best_splits(
    neg_gradient_hist: np.ndarray, hessian_hist: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin assigned to its left child."""

    def score_leaf(neg_gradient_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return neg_gradient_sum**2 / (hessian_sum + params.ridge)

    left_sums = np.cumsum([neg_gradient_hist, hessian_hist], axis=-1)
    totals = left_sums[..., -1:]
    gains = (
        score_leaf(*left_sums) + score_leaf(*(totals - left_sums)) - score_leaf(*totals)
    ).reshape(len(neg_gradient_hist), -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), params.bins)
    return feature, np.where(
        gains.max(axis=1) > params.min_gain, split_bin, params.bins - 1
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
