"""Gradient-boosted trees that are fitted on a small sample and applied as a column expression."""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, exp, lit, size

from tideway.llm.core.expressions import nested_literal

_LEARNING_RATE = 0.3
_L2_REGULARIZATION = 1.0
# Features are integers; only split thresholds below this value are considered.
_NUM_BINS = 64
_NEWTON_STEPS = 50


class Tree(NamedTuple):
    """A full binary tree in level order.

    Node ``n`` branches right if the feature at index ``features[n]`` exceeds ``cuts[n]``.
    """

    features: list[int]
    cuts: list[int]
    leaves: list[float]


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the log odds of the positive class."""

    trees: list[Tree]
    depth: int

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 60,
        depth: int = 4,
    ) -> Self:
        """Fit trees sequentially, each taking one Newton step on the ensemble's logistic loss."""
        binned_features = np.clip(features, 0, _NUM_BINS - 1)
        trees, margins = [], np.zeros(len(labels))
        for _ in range(num_trees):
            predicted = _sigmoid(margins)
            trees.append(
                _grow_tree(
                    binned_features,
                    labels - predicted,
                    predicted * (1 - predicted),
                    depth,
                )
            )
            margins += cls(trees[-1:], depth).margins(features)
        return cls(trees, depth)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy calibrated on held-out rows using Platt scaling (Platt, 1999)."""
        positives = labels.sum()
        negatives = (~labels).sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        design = np.column_stack([self.margins(features), np.ones(len(labels))])
        coefficients = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            predicted = _sigmoid(design @ coefficients)
            hessian = (design.T * (predicted * (1 - predicted))) @ design + np.eye(2)
            coefficients += np.linalg.solve(hessian, design.T @ (targets - predicted))
        slope = coefficients[0]
        intercept_per_tree = coefficients[1] / len(self.trees)
        scaled_trees = [
            tree._replace(
                leaves=(slope * np.array(tree.leaves) + intercept_per_tree).tolist()
            )
            for tree in self.trees
        ]
        return BoostedTrees(scaled_trees, self.depth)

    def margins(self, features: np.ndarray) -> np.ndarray:
        row_indices = np.arange(len(features))
        total = np.zeros(len(features))
        for tree in self.trees:
            node = np.zeros(len(features), np.int64)
            for _ in range(self.depth):
                value = features[row_indices, np.take(tree.features, node)]
                node = 2 * node + 1 + (value > np.take(tree.cuts, node))
            total += np.take(tree.leaves, node - len(tree.cuts))
        return total

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.margins(features))

    def probability(self, features: Column) -> Column:
        """Build the column expression equivalent of ``probabilities``.

        ``features`` should be an array column that is cheap to evaluate, as it is read repeatedly.
        """

        def add_leaf_value(acc: Column, tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                go_right = features[tree["features"][node]] > tree["cuts"][node]
                return 2 * node + 1 + go_right.cast("int")

            leaf = aggregate(lit(list(range(self.depth))), lit(0), descend)
            return acc + tree["leaves"][leaf - size(tree["cuts"])]

        schema = (
            "array<struct<features array<int>, cuts array<int>, leaves array<double>>>"
        )
        trees = nested_literal([tree._asdict() for tree in self.trees], schema)
        return 1 / (1 + exp(-aggregate(trees, lit(0.0), add_leaf_value)))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _grow_tree(
    values: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Tree:
    """Grow a tree level by level, choosing the histogram split with the highest gain per node."""
    num_features = values.shape[1]
    feature_bins = values + np.arange(num_features) * _NUM_BINS
    node, features, thresholds = np.zeros(len(values), np.int64), [], []
    for level in range(depth):
        shape = (1 << level, num_features, _NUM_BINS)
        bins = (feature_bins + node[:, None] * num_features * _NUM_BINS).ravel()
        residual_sum, hessian_sum = (
            np.bincount(bins, weights.repeat(num_features), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for weights in (residuals, hessians)
        )
        gain = residual_sum**2 / (hessian_sum + _L2_REGULARIZATION)
        gain += (residual_sum[..., -1:] - residual_sum) ** 2 / (
            hessian_sum[..., -1:] - hessian_sum + _L2_REGULARIZATION
        )
        best_split = gain[..., :-1].reshape(len(gain), -1).argmax(axis=1)
        feature, threshold = np.divmod(best_split, _NUM_BINS - 1)
        node = 2 * node + (
            values[np.arange(len(values)), feature[node]] > threshold[node]
        )
        features = features + feature.tolist()
        thresholds = thresholds + threshold.tolist()
    residual_sum, hessian_sum = (
        np.bincount(node, weights, 1 << depth) for weights in (residuals, hessians)
    )
    return Tree(
        features,
        thresholds,
        (_LEARNING_RATE * residual_sum / (hessian_sum + _L2_REGULARIZATION)).tolist(),
    )
