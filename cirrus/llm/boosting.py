"""Histogram gradient-boosted trees in numpy, kept as flat arrays.

Feature values are binned once; a split is chosen from sums of gradients by bin. All trees
are complete binary trees of one depth, so a model is three arrays and rows walk down all
trees together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """``feature`` and ``threshold`` by tree and inner node, ``value`` by tree and leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(rows), self.base)
        inner = self.feature.shape[1]
        every = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < inner:  # all rows are at the same depth
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    bins: int = 64,
    rate: float = 0.15,
    ridge: float = 5.0,
) -> Trees:
    """Boost logistic loss. Without rows, or with one class only, every row gets the base rate."""
    positive = float((weights * labels).sum() + 0.5) / float(weights.sum() + 1)
    base = float(np.log(positive / (1 - positive)))
    inner = 2**depth - 1
    features = np.zeros((trees, inner), np.int64)
    thresholds = np.full((trees, inner), np.inf)
    values = np.zeros((trees, inner + 1))
    if not len(rows):
        return Trees(features, thresholds, values, base)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(edge, column) for edge, column in zip(edges, rows.T, strict=True)])
    score = np.full(len(rows), base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        gradient, curvature = weights * (labels - chance), weights * chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            best = np.zeros(count)
            for feature, edge in enumerate(edges):
                if not len(edge):
                    continue
                cell = (node - first) * bins + binned[feature]
                up = np.bincount(cell, gradient, count * bins).reshape(count, bins).cumsum(1)
                bend = np.bincount(cell, curvature, count * bins).reshape(count, bins).cumsum(1)
                all_up, all_bend = up[:, -1:], bend[:, -1:]
                gain = up**2 / (bend + ridge) + (all_up - up) ** 2 / (all_bend - bend + ridge) - all_up**2 / (all_bend + ridge)
                gain = gain[:, : len(edge)]
                at = gain.argmax(1)
                better = np.flatnonzero(gain.max(1) > best + 1e-9)
                best[better] = gain[better, at[better]]
                features[tree, first + better] = feature
                thresholds[tree, first + better] = edge[at[better]]
            # A value on an edge belongs to the bin below it, as in "value > threshold".
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[tree, node]] > thresholds[tree, node])
        leaf = node - inner
        up, bend = np.bincount(leaf, gradient, inner + 1), np.bincount(leaf, curvature, inner + 1)
        values[tree] = rate * up / (bend + ridge)
        score += values[tree][leaf]
    return Trees(features, thresholds, values, base)
