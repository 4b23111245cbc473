"""Histogram-based gradient-boosted decision trees for binary classification."""

from dataclasses import dataclass

import numpy as np

from starloom.llm.arrays import sigmoid


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees of equal depth, concatenated in three flat arrays.

    Within a tree, node ``n`` has children ``2n + 1`` and ``2n + 2``. A sample goes to the right
    child if its value for the split feature exceeds the node's threshold. Nodes that do not split
    have an infinite threshold, so traversal can be vectorized across all samples and trees.
    """

    prior: float
    depth: int
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of a feature matrix."""
        roots = np.arange(0, len(self.values), 2 ** (self.depth + 1) - 1)
        nodes = np.zeros((len(samples), len(roots)), np.int64)
        for _ in range(self.depth):
            flat_indices = roots + nodes
            feature_values = np.take_along_axis(
                samples, self.features[flat_indices], axis=1
            )
            nodes = 2 * nodes + 1 + (feature_values > self.thresholds[flat_indices])
        return sigmoid(self.prior + self.values[roots + nodes].sum(axis=1))


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for training a :class:`Forest`.

    Attributes:
        bins: The maximum number of quantile bins per feature.
        min_leaf_rows: The minimum number of training rows on each side of a split.
        shrinkage: The L2 penalty on leaf values.
    """

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 128
    min_leaf_rows: int = 3
    shrinkage: float = 1.0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Minimize log loss with one Newton step per tree. With no data, the model predicts 0.5."""
        binned = np.empty(samples.shape, np.int64)
        bin_edges = np.full((samples.shape[1], self.bins), np.inf)
        for feature, values in enumerate(samples.T):
            feature_edges = _compute_bin_edges(values, self.bins)
            bin_edges[feature, : len(feature_edges)] = feature_edges
            binned[:, feature] = np.searchsorted(feature_edges, values)

        prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        logits = np.full(len(labels), prior)
        trees = []
        for _ in range(self.trees):
            probs = sigmoid(logits)
            *tree, leaves = self._grow(
                binned, bin_edges, probs - labels, probs * (1 - probs)
            )
            logits += tree[-1][leaves]
            trees.append(tree)
        return Forest(prior, self.depth, *map(np.concatenate, zip(*trees)))

    def _grow(
        self,
        binned: np.ndarray,
        bin_edges: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Grow one tree level by level; return features, thresholds, values and each row's leaf."""
        tree_size = 2 ** (self.depth + 1) - 1
        features = np.zeros(tree_size, np.int64)
        thresholds = np.full(tree_size, np.inf)
        nodes = np.zeros(len(binned), np.int64)
        for level in range(self.depth):
            first_node, num_nodes = 2**level - 1, 2**level
            node_offsets = nodes - first_node
            feature, split_bin = self._best_splits(
                binned, node_offsets, num_nodes, gradients, hessians
            )
            features[first_node : first_node + num_nodes] = feature
            thresholds[first_node : first_node + num_nodes] = bin_edges[
                feature, split_bin
            ]
            sample_bins = binned[np.arange(len(binned)), feature[node_offsets]]
            nodes = 2 * nodes + 1 + (sample_bins > split_bin[node_offsets])
        grad_sums, hess_sums = (
            np.bincount(nodes, weights, tree_size) for weights in (gradients, hessians)
        )
        return (
            features,
            thresholds,
            -self.learning_rate * grad_sums / (hess_sums + self.shrinkage),
            nodes,
        )

    def _best_splits(
        self,
        binned: np.ndarray,
        node_offsets: np.ndarray,
        num_nodes: int,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split feature and the left child's last bin for each node in a level."""
        num_features = binned.shape[1]
        flat_indices = (
            (node_offsets[:, None] * num_features + np.arange(num_features)) * self.bins
            + binned
        ).ravel()
        histograms = [
            np.bincount(
                flat_indices,
                np.repeat(weights, num_features),
                num_nodes * num_features * self.bins,
            )
            for weights in (gradients, hessians, np.ones(len(binned)))
        ]
        left = np.reshape(histograms, (3, num_nodes, num_features, self.bins)).cumsum(
            axis=-1
        )
        parent = left[..., -1:]
        right = parent - left

        def score_node(stats: np.ndarray) -> np.ndarray:
            return stats[0] ** 2 / (stats[1] + self.shrinkage)

        is_valid = np.minimum(left[2], right[2]) >= self.min_leaf_rows
        gains = np.where(
            is_valid, score_node(left) + score_node(right) - score_node(parent), 0
        ).reshape(num_nodes, -1)
        feature, split_bin = np.divmod(gains.argmax(axis=1), self.bins)
        return feature, np.where(gains.max(axis=1) > 1e-9, split_bin, self.bins - 1)


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return fewer than ``bins`` edges near the quantiles, each midway between observed values."""
    distinct, counts = np.unique(values, return_counts=True)
    lower_indices = np.arange(max(len(distinct) - 1, 0))
    if len(distinct) > bins:
        quantiles = np.searchsorted(
            np.cumsum(counts), np.arange(1, bins) * len(values) / bins
        )
        lower_indices = np.unique(quantiles.clip(max=len(distinct) - 2))
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2
