"""Gradient-boosted trees and isotonic calibration in numpy, for models fitted on a bounded sample."""

from __future__ import annotations

import numpy as np

BINS = 64


class BoostedTrees:
    """Binary classifier: regression trees of a fixed depth on the gradients of the log loss.

    A tree is stored as a complete binary tree: node ``i`` has the children ``2i+1`` and ``2i+2``.
    Features are cut at quantiles, so a split costs one histogram per feature.
    """

    def __init__(self, trees: int = 60, depth: int = 4, rate: float = 0.2, least: float = 3.0, ridge: float = 1.0):
        self.trees, self.depth, self.rate, self.least, self.ridge = trees, depth, rate, least, ridge
        self.start = 0.0
        self.features = np.zeros((0, 2 ** depth - 1), dtype=np.int64)
        self.cuts = np.zeros((0, 2 ** depth - 1))
        self.leaves = np.zeros((0, 2 ** depth))

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        if not len(y):
            return self
        share = (y.sum() + 0.5) / (len(y) + 1)
        self.start = float(np.log(share / (1 - share)))
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)], axis=1)
        logits = np.full(len(y), self.start)
        grown = [self._grow(binned, edges, y, logits) for _ in range(self.trees)]
        self.features, self.cuts, self.leaves = (np.stack(part) for part in zip(*grown))
        return self

    def _grow(self, binned, edges, y, logits):
        """One tree; ``logits`` takes up its output.  A node that gains nothing sends all rows left."""
        p = 1 / (1 + np.exp(-logits))
        gradient, curve = y - p, p * (1 - p)
        n_features = binned.shape[1]
        features, cuts = np.zeros(2 ** self.depth - 1, dtype=np.int64), np.full(2 ** self.depth - 1, np.inf)
        node = np.zeros(len(y), dtype=np.int64)  # within its level
        offsets = np.arange(n_features) * BINS
        for level in range(self.depth):
            nodes = 2 ** level
            flat = (node[:, None] * n_features * BINS + offsets + binned).ravel()
            size = nodes * n_features * BINS
            g, h = (np.bincount(flat, np.repeat(v, n_features), size).reshape(nodes, n_features, BINS).cumsum(axis=2)
                    for v in (gradient, curve))
            total_g, total_h = g[:, :, -1:], h[:, :, -1:]
            gain = (g ** 2 / (h + self.ridge) + (total_g - g) ** 2 / (total_h - h + self.ridge)
                    - total_g ** 2 / (total_h + self.ridge))
            gain[np.minimum(h, total_h - h) < self.least / 10] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            split = gain.reshape(nodes, -1).max(axis=1) > 1e-9
            feature, cut = best // BINS, best % BINS
            at = nodes - 1 + np.arange(nodes)
            features[at] = feature
            for n in np.flatnonzero(split):
                if cut[n] < len(edges[feature[n]]):
                    cuts[at[n]] = edges[feature[n]][cut[n]]
            right = split[node] & (binned[np.arange(len(y)), feature[node]] > cut[node])
            node = node * 2 + right
        g, h = np.bincount(node, gradient, 2 ** self.depth), np.bincount(node, curve, 2 ** self.depth)
        leaves = self.rate * g / (h + self.ridge)
        logits += leaves[node]
        return features, cuts, leaves

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row."""
        logits = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, features[node]] > cuts[node])
            logits += leaves[node - (2 ** self.depth - 1)]
        return 1 / (1 + np.exp(-logits))


class Isotonic:
    """Least-squares rising step function from scores to probabilities (pool adjacent violators)."""

    def __init__(self):
        self.scores, self.values = np.array([0.0, 1.0]), np.array([0.0, 1.0])

    def fit(self, scores: np.ndarray, y: np.ndarray) -> Isotonic:
        if not len(y):
            return self
        levels, inverse = np.unique(scores, return_inverse=True)
        weights = np.bincount(inverse).astype(float)
        blocks: list[list[float]] = []  # sum of labels, weight, lowest score, highest score
        for level, ones, weight in zip(levels, np.bincount(inverse, y), weights):
            blocks.append([ones, weight, level, level])
            while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
                ones, weight, _, high = blocks.pop()
                blocks[-1] = [blocks[-1][0] + ones, blocks[-1][1] + weight, blocks[-1][2], high]
        self.scores = np.array([s for b in blocks for s in (b[2], b[3])])
        self.values = np.repeat([b[0] / b[1] for b in blocks], 2)
        return self

    def predict(self, scores: np.ndarray) -> np.ndarray:
        """Values between two steps lie on the line that joins them."""
        return np.interp(scores, self.scores, self.values)
