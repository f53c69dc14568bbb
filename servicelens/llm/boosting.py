"""Gradient-boosted regression trees for a yes-or-no target, in numpy."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth; `predict` gives log-odds."""

    start: float = 0.0
    depth: int = 4
    features: list[np.ndarray] = field(default_factory=list)
    limits: list[np.ndarray] = field(default_factory=list)
    leaves: list[np.ndarray] = field(default_factory=list)

    def _leaf(self, values: np.ndarray, features: np.ndarray, limits: np.ndarray) -> np.ndarray:
        node, rows = np.zeros(len(values), np.int64), np.arange(len(values))
        for _ in range(self.depth):
            node = 2 * node + 1 + (values[rows, features[node]] > limits[node])
        return node - (2**self.depth - 1)

    def predict(self, values: np.ndarray) -> np.ndarray:
        total = np.full(len(values), self.start)
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            total += leaves[self._leaf(values, features, limits)]
        return total


def fit(values: np.ndarray, target: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, ridge: float = 1.0) -> BoostedTrees:
    """Fit on rows of features and a 0 or 1 for each; splits are sought among 32 quantiles of each feature."""
    share = np.clip(target.mean(), 0.01, 0.99)
    model = BoostedTrees(float(np.log(share / (1 - share))), depth)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[:-1], method="lower")) for column in values.T]
    bins = np.stack([np.searchsorted(cut, column, side="left") for cut, column in zip(cuts, values.T)])
    scores = np.full(len(target), model.start)
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-scores))
        slope, bend = target - chance, chance * (1 - chance)
        features, limits = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, np.inf)
        node = np.zeros(len(target), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            slot = (node - first) * 33
            for feature, (cut, own) in enumerate(zip(cuts, bins)):
                left = np.bincount(slot + own, slope, width * 33).reshape(width, 33).cumsum(axis=1)
                weight = np.bincount(slot + own, bend, width * 33).reshape(width, 33).cumsum(axis=1)
                both, all_weight = left[:, -1:], weight[:, -1:]
                gain = left**2 / (weight + ridge) + (both - left) ** 2 / (all_weight - weight + ridge) - both**2 / (all_weight + ridge)
                gain = gain[:, : len(cut)]
                top = gain.argmax(axis=1)
                better = gain[np.arange(width), top] > best
                best[better] = gain[better, top[better]]
                features[first : first + width][better] = feature
                limits[first : first + width][better] = cut[top[better]]
            node = 2 * node + 1 + (values[np.arange(len(values)), features[node]] > limits[node])
        leaf = node - (2**depth - 1)
        leaves = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, bend, 2**depth) + ridge)
        scores += leaves[leaf]
        model.features.append(features)
        model.limits.append(limits)
        model.leaves.append(leaves)
    return model
