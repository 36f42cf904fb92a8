"""Gradient-boosted trees for two classes on a small table of features."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


def _fit_tree(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int, least: int) -> tuple:
    """A leaf (value,) or a split (feature, limit, tree for values up to the limit, tree for the rest)."""
    leaf = (float(gradient.sum() / (weight.sum() + 1.0)),)
    best, chosen = 1e-6, None
    if depth and len(x) >= 2 * least:
        for feature in range(x.shape[1]):
            order = np.argsort(x[:, feature], kind="stable")
            values = x[order, feature]
            g, w = np.cumsum(gradient[order]), np.cumsum(weight[order])
            cut = np.flatnonzero(values[1:] > values[:-1])
            cut = cut[(cut + 1 >= least) & (cut + 1 <= len(x) - least)]
            if not len(cut):
                continue
            gain = g[cut] ** 2 / (w[cut] + 1) + (g[-1] - g[cut]) ** 2 / (w[-1] - w[cut] + 1) - g[-1] ** 2 / (w[-1] + 1)
            if gain.max() > best:
                at = cut[gain.argmax()]
                best, chosen = float(gain.max()), (feature, float((values[at] + values[at + 1]) / 2))
    if chosen is None:
        return leaf
    low = x[:, chosen[0]] <= chosen[1]
    return *chosen, *(_fit_tree(x[s], gradient[s], weight[s], depth - 1, least) for s in (low, ~low))


def _values(tree: tuple, x: np.ndarray) -> np.ndarray:
    if len(tree) == 1:
        return np.full(len(x), tree[0])
    low = x[:, tree[0]] <= tree[1]
    out = np.empty(len(x))
    out[low], out[~low] = _values(tree[2], x[low]), _values(tree[3], x[~low])
    return out


@dataclass
class BoostedTrees:
    """Trees whose summed values are the log odds of the positive class."""

    rate: float = 0.3
    start: float = 0.0
    trees: list[tuple] = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 3, least: int = 5) -> BoostedTrees:
        share = (y.sum() + 1) / (len(y) + 2)
        self.start, self.trees = float(np.log(share / (1 - share))), []
        odds = np.full(len(y), self.start)
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-odds))
            self.trees.append(_fit_tree(x, y - p, p * (1 - p), depth, least))
            odds += self.rate * _values(self.trees[-1], x)
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class."""
        odds = np.full(len(x), self.start)
        for tree in self.trees:
            odds += self.rate * _values(tree, x)
        return 1 / (1 + np.exp(-odds))
