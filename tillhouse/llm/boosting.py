"""Histogram-based gradient-boosted decision trees for binary classification."""

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import sigmoid

_BINS = 32
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree. Node ``i`` routes a sample to ``2i``, or to ``2i + 1`` if it exceeds the threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        sample_indices = np.arange(features.shape[1])
        nodes = np.ones_like(sample_indices)
        for _ in range(len(self.leaves).bit_length() - 1):
            nodes += nodes + (
                features[self.features[nodes], sample_indices] > self.thresholds[nodes]
            )
        return self.leaves[nodes - len(self.leaves)]


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble for feature matrices of shape ``(num_features, num_samples)``."""

    trees: tuple[Tree, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        rounds: int = 90,
        depth: int = 6,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Minimize logistic loss, using gradient-based sampling with inverse probability weighting for each tree."""
        rng = np.random.default_rng(0)
        bin_edges = np.quantile(
            features, np.arange(_BINS - 1) / (_BINS - 1), axis=1, method="lower"
        ).T
        bins = np.array(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(bin_edges, features)
            ],
            np.uint8,
        )
        logits, trees = np.zeros(len(labels)), []
        for _ in range(rounds):
            predictions = sigmoid(logits)
            errors = predictions - labels
            sample_probs = np.clip(
                0.1 * np.abs(errors) / (np.abs(errors).mean() + 1e-9), 0.02, 1
            )
            mask = rng.random(len(labels)) < sample_probs
            gradients = (errors / sample_probs)[mask]
            hessians = (predictions * (1 - predictions) / sample_probs)[mask]
            trees.append(
                _grow_tree(
                    bins[:, mask], bin_edges, learning_rate * gradients, hessians, depth
                )
            )
            logits += trees[-1].predict(features)
        return cls(tuple(trees))

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each sample."""
        return sum(tree.predict(features) for tree in self.trees)


def _grow_tree(
    bins: np.ndarray,
    bin_edges: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> Tree:
    """Grow a tree level by level, choosing the split with the highest second-order gain at each node."""
    features = np.zeros(1 << depth, np.intp)
    thresholds = np.zeros(1 << depth, np.float32)
    sample_indices = np.arange(len(gradients))
    nodes = np.zeros_like(sample_indices)
    for level in range(depth):
        width = 1 << level
        hist_indices = nodes * _BINS + bins
        grad_left, hess_left = (
            np.array([np.bincount(idx, weights, width * _BINS) for idx in hist_indices])
            .reshape(-1, width, _BINS)
            .cumsum(2)
            for weights in (gradients, hessians)
        )
        grad_right = grad_left[..., -1:] - grad_left
        hess_right = hess_left[..., -1:] - hess_left
        gains = grad_left**2 / (hess_left + _L2_PENALTY) + grad_right**2 / (
            hess_right + _L2_PENALTY
        )
        split_feature, split_bin = np.divmod(
            gains[..., :-1].swapaxes(0, 1).reshape(width, -1).argmax(axis=1), _BINS - 1
        )
        features[width : 2 * width], thresholds[width : 2 * width] = (
            split_feature,
            bin_edges[split_feature, split_bin],
        )
        nodes += nodes + (bins[split_feature[nodes], sample_indices] > split_bin[nodes])
    leaves = -np.bincount(nodes, gradients, 1 << depth) / (
        np.bincount(nodes, hessians, 1 << depth) + _L2_PENALTY
    )
    return Tree(features, thresholds, leaves)
