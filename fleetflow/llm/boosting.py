"""Gradient-boosted trees for two classes, over a bounded table of numbers."""

import numpy as np


class BoostedTrees:
    """A sum of small regression trees fitted to the slope of the log loss.

    ``predict`` gives probabilities, calibrated so that ``threshold`` is the least
    one at which the wanted share of the rows kept aside for it is right.
    """

    def __init__(self, trees: int = 30, depth: int = 3, rate: float = 0.3, cuts: int = 16):
        self.trees, self.depth, self.rate, self.cuts = trees, depth, rate, cuts
        self.grown: list[list[tuple]] = []
        self.base, self.threshold = 0.0, 1.0

    def fit(self, x: np.ndarray, y: np.ndarray, precision: float = 0.99) -> "BoostedTrees":
        """Learn from rows ``x`` with labels ``y``; every fifth row sets the threshold."""
        aside = np.arange(len(y)) % 5 == 4
        own, label = x[~aside], y[~aside].astype(float)
        if not label.any() or label.all():
            return self
        self.base = float(np.log(label.mean() / (1 - label.mean())))
        edges = [np.unique(np.quantile(own[:, j], np.linspace(0, 1, self.cuts + 1)[:-1])) for j in range(own.shape[1])]
        total = np.full(len(label), self.base)
        for _ in range(self.trees):
            chance = 1 / (1 + np.exp(-total))
            tree: list[tuple] = []
            total += self.rate * self._grow(tree, own, edges, label - chance, chance * (1 - chance), np.arange(len(label)), self.depth)
            self.grown.append(tree)
        chance, right = self.predict(x[aside]), y[aside].astype(float)
        order = np.argsort(-chance, kind="stable")
        good = np.cumsum(right[order]) / np.arange(1, len(order) + 1) >= precision
        self.threshold = max(0.5, float(chance[order][good].min())) if good.any() else 1.0
        return self

    def _grow(self, tree, x, edges, slope, curve, rows, depth) -> np.ndarray:
        """Add the subtree for ``rows`` to ``tree`` as (feature, cut, left, right) or (None, value); return its values for all rows."""
        out, at = np.zeros(len(x)), len(tree)
        whole = slope[rows].sum() ** 2 / (curve[rows].sum() + 1)
        best = (1e-6, None, None)
        for j in range(x.shape[1]) if depth and len(rows) > 10 else ():
            side = np.searchsorted(edges[j], x[rows, j], "left")
            g = np.cumsum(np.bincount(side, slope[rows], len(edges[j]) + 1))
            h = np.cumsum(np.bincount(side, curve[rows], len(edges[j]) + 1))
            gain = (g ** 2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - whole)[:-1]
            if len(gain) and gain.max() > best[0]:
                best = (float(gain.max()), j, float(edges[j][gain.argmax()]))
        _, j, cut = best
        if j is None:
            value = float(slope[rows].sum() / (curve[rows].sum() + 1))
            tree.append((None, value))
            out[rows] = value
            return out
        tree.append(())
        low = x[rows, j] <= cut
        left = len(tree)
        out += self._grow(tree, x, edges, slope, curve, rows[low], depth - 1)
        right = len(tree)
        out += self._grow(tree, x, edges, slope, curve, rows[~low], depth - 1)
        tree[at] = (j, cut, left, right)
        return out

    def predict(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for tree in self.grown:
            at = np.zeros(len(x), int)
            for _ in range(self.depth):
                for node in np.unique(at):
                    if tree[node][0] is not None:
                        j, cut, left, right = tree[node]
                        here = at == node
                        at[here] = np.where(x[here, j] <= cut, left, right)
            total += self.rate * np.array([tree[node][1] for node in at])
        return 1 / (1 + np.exp(-total))
