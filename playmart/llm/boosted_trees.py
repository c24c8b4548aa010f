"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete and stored in level order: node i has children 2i + 1 and 2i + 2. Prediction is
therefore vectorized over all rows and trees, with one step per tree level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Boosting:
    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    # L2 regularization added to each leaf's Hessian sum, which shrinks the values of small leaves toward 0.
    ridge: float = 1.0
    min_leaf_rows: int = 2
    # Minimum loss reduction for a split, which prevents overfitting to individual mislabeled rows.
    min_gain: float = 0.25


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble with one array row per tree. A sample goes right if its feature exceeds the node's threshold."""

    base_margin: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, params: Boosting
    ) -> BoostedTrees:
        """Minimize logistic loss on finite-valued `samples` and 0/1 `labels`. With no samples, the model predicts 0.5."""
        edges = _compute_bin_edges(samples, params.bins)
        binned = np.column_stack(
            [
                np.searchsorted(feature_edges, values)
                for feature_edges, values in zip(edges, samples.T, strict=True)
            ]
        )
        base_margin = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        margins = np.full(len(labels), base_margin)
        trees = []
        for _ in range(params.trees):
            predicted = _sigmoid(margins)
            features, bins, leaves, leaf_ids = _grow_tree(
                binned, labels - predicted, predicted * (1 - predicted), params
            )
            margins += leaves[leaf_ids]
            trees.append((features, edges[features, bins], leaves))
        return cls(base_margin, *map(np.stack, zip(*trees, strict=True)))

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each sample."""
        tree_count, internal_node_count = self.features.shape
        trees = np.arange(tree_count)
        nodes = np.zeros((len(samples), tree_count), np.int64)
        for _ in range(internal_node_count.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.base_margin
            + self.leaves[trees, nodes - internal_node_count].sum(axis=1)
        )


def _compute_bin_edges(samples: np.ndarray, bin_count: int) -> np.ndarray:
    """Return the upper edges of each feature's quantile bins, midway between values. The last edge is infinite."""
    edges = np.full((samples.shape[1], bin_count), np.inf)
    for feature_edges, values in zip(edges, samples.T, strict=True):
        sorted_values = np.append(np.sort(values), np.inf)
        quantiles = sorted_values[np.arange(1, bin_count) * len(values) // bin_count]
        feature_edges[:-1] = (
            quantiles
            + sorted_values[np.searchsorted(sorted_values[:-1], quantiles, "right")]
        ) / 2
    return edges


def _grow_tree(
    binned: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, params: Boosting
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree. Return each internal node's split feature and last left bin, the leaf values, and each sample's leaf."""
    sample_count, feature_count = binned.shape
    cells_per_node = feature_count * params.bins
    cells = binned + np.arange(feature_count) * params.bins
    node_ids, features, bins = np.zeros(sample_count, np.int64), [], []
    for level in range(params.depth):
        histogram_indices = (cells + node_ids[:, None] * cells_per_node).ravel()
        weights = (
            np.repeat(residuals, feature_count),
            np.repeat(hessians, feature_count),
            None,
        )
        histograms = np.stack(
            [
                np.bincount(histogram_indices, weight, 2**level * cells_per_node)
                for weight in weights
            ]
        )
        feature, split_bin = _find_best_splits(
            histograms.reshape(3, 2**level, feature_count, params.bins), params
        )
        node_ids = 2 * node_ids + (
            binned[np.arange(sample_count), feature[node_ids]] > split_bin[node_ids]
        )
        features.append(feature)
        bins.append(split_bin)
    residual_sums, hessian_sums = (
        np.bincount(node_ids, weight, 2**params.depth)
        for weight in (residuals, hessians)
    )
    leaves = params.learning_rate * residual_sums / (hessian_sums + params.ridge)
    return np.concatenate(features), np.concatenate(bins), leaves, node_ids


def _find_best_splits(
    histograms: np.ndarray, params: Boosting
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left bin of each node's highest-gain split.

    `histograms` holds residual sums, Hessian sums and sample counts by node, feature and bin.
    If no split qualifies, all of the node's samples go left.
    """

    def compute_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.ridge) / 2

    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left
    is_allowed = np.minimum(left[2], right[2]) >= params.min_leaf_rows
    gains = np.where(
        is_allowed,
        compute_score(left) + compute_score(right) - compute_score(parent),
        0,
    ).reshape(histograms.shape[1], -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), params.bins)
    return feature, np.where(
        gains.max(axis=1) > params.min_gain, split_bin, params.bins - 1
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
