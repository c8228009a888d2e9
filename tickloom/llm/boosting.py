"""Gradient-boosted trees that are fitted on a small table and evaluated as a Spark expression."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

LEARNING_RATE = 0.4
L2_REGULARIZATION = 1.0

_TREES_SCHEMA = (
    "array<struct<feature: array<int>, cut: array<int>, leaf: array<double>>>"
)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, each stored in level order.

    From node ``n`` a row goes to ``2n + 2`` if its ``feature[n]`` exceeds ``cut[n]``, else to
    ``2n + 1``. A row's log odds are the sum of its leaf values across all trees.
    """

    depth: int
    trees: tuple[dict[str, list], ...]

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
    ) -> BoostedTrees:
        """Fit by Newton boosting on log loss. Features must be small non-negative integers."""
        log_odds, trees = np.zeros(len(labels)), []
        for _ in range(n_trees):
            probability = 1 / (1 + np.exp(-log_odds))
            residuals = labels - probability
            hessians = probability * (1 - probability)
            tree, predictions = _grow_tree(features, residuals, hessians, depth)
            trees.append(tree)
            log_odds += predictions
        return cls(depth, tuple(trees))

    def probability(self, features: Column) -> Column:
        """Predict the probability of label 1. The ``features`` array should be bound by ``let``."""

        def predict_tree(tree: Column) -> Column:
            def descend(node: Column, _level: Column) -> Column:
                exceeds_threshold = features[tree["feature"][node]] > tree["cut"][node]
                return 2 * node + 1 + exceeds_threshold.cast("int")

            node = F.aggregate(
                F.sequence(F.lit(1), F.lit(self.depth)), F.lit(0), descend
            )
            return tree["leaf"][node - (2**self.depth - 1)]

        trees = F.from_json(F.lit(json.dumps(self.trees)), _TREES_SCHEMA)
        log_odds = F.aggregate(
            trees, F.lit(0.0), lambda acc, tree: acc + predict_tree(tree)
        )
        return 1 / (1 + F.exp(-log_odds))


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[dict[str, list], np.ndarray]:
    """Grow one tree level-wise from histograms, and return it with its per-row predictions."""
    n_rows, n_features = features.shape
    n_bins = features.max(initial=0) + 1
    tree = {"feature": [], "cut": []}
    node = np.zeros(n_rows, np.int64)
    for level in range(depth):
        shape = (2**level, n_features, n_bins)
        bins = (
            (node[:, None] * n_features + np.arange(n_features)) * n_bins + features
        ).ravel()
        left_resid, left_hess = (
            np.bincount(bins, values.repeat(n_features), np.prod(shape))
            .reshape(shape)
            .cumsum(2)
            for values in (residuals, hessians)
        )
        gain = left_resid**2 / (left_hess + L2_REGULARIZATION)
        gain += (left_resid[:, :, -1:] - left_resid) ** 2 / (
            left_hess[:, :, -1:] - left_hess + L2_REGULARIZATION
        )
        feature, threshold = np.divmod(
            gain.reshape(2**level, -1).argmax(axis=1), n_bins
        )
        tree["feature"] += feature.tolist()
        tree["cut"] += threshold.tolist()
        node = 2 * node + (features[np.arange(n_rows), feature[node]] > threshold[node])
    leaf_resid, leaf_hess = (
        np.bincount(node, values, 2**depth) for values in (residuals, hessians)
    )
    leaf_values = LEARNING_RATE * leaf_resid / (leaf_hess + L2_REGULARIZATION)
    return tree | {"leaf": leaf_values.tolist()}, leaf_values[node]
