"""Gradient-boosted trees with monotonic constraints, kept as flat numpy arrays.

Trees have one fixed depth, so node ``i`` has its children at ``2 i + 1`` and ``2 i + 2`` and a
whole batch of rows walks all trees at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TREES = 60
DEPTH = 3
BINS = 32
RATE = 0.2
SMOOTHING = 5.0


@dataclass
class Trees:
    """``feature`` and ``threshold`` per tree and inner node, ``value`` per tree and leaf."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The log odds of label 1 for every row."""
        tree, line = np.arange(len(self.feature)), np.arange(len(rows))[:, None]
        node = np.zeros((len(rows), len(tree)), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (rows[line, self.feature[tree, node]] > self.threshold[tree, node])
        return self.start + self.value[tree, node - (2**DEPTH - 1)].sum(axis=1)


def fit_trees(rows: np.ndarray, labels: np.ndarray, trend: np.ndarray) -> Trees:
    """Fit to 0/1 ``labels``. Where ``trend`` is 1 or -1, scores never fall or never rise with that feature.

    Each split takes the best gain among those whose two sides keep the order their feature asks for;
    below it, the middle between the sides bounds the values, so the order holds for the whole tree.
    """
    n, width = rows.shape
    share = (labels.sum() + 1) / (n + 2)
    inner = 2**DEPTH - 1
    out = Trees(float(np.log(share / (1 - share))), np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1)))
    if not n:
        return out
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for f in range(width)]
    binned = np.stack([np.searchsorted(c, rows[:, f]) for f, c in enumerate(cuts)], axis=1)
    score = np.full(n, out.start)
    for t in range(TREES):
        chance = 1 / (1 + np.exp(-score))
        gradient, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for at in range(inner):
            here = np.flatnonzero(node == at)
            best = (1e-6, 0, None, 0.0)
            for f in range(width) if len(here) else ():
                g, h = (np.cumsum(np.bincount(binned[here, f], x[here], len(cuts[f]) + 1)) for x in (gradient, weight))
                left, right = (np.clip(a / (b + SMOOTHING), low[at], high[at]) for a, b in ((g, h), (g[-1] - g, h[-1] - h)))
                whole = np.clip(g[-1] / (h[-1] + SMOOTHING), low[at], high[at])
                gain = sum(2 * a * v - (b + SMOOTHING) * v**2 for a, b, v in ((g, h, left), (g[-1] - g, h[-1] - h, right)))
                gain = gain - (2 * g[-1] * whole - (h[-1] + SMOOTHING) * whole**2)
                gain[(trend[f] * (right - left) < 0)] = 0
                if len(cuts[f]) and gain[:-1].max() > best[0]:
                    k = int(gain[:-1].argmax())
                    best = (float(gain[k]), f, k, float(left[k] + right[k]) / 2)
            _, f, k, middle = best
            children = (2 * at + 1, 2 * at + 2)
            low[list(children)], high[list(children)] = low[at], high[at]
            if k is None:
                node[here] = children[0]
                continue
            out.feature[t, at], out.threshold[t, at] = f, cuts[f][k]
            node[here] = np.where(binned[here, f] > k, children[1], children[0])
            if trend[f]:
                rising = trend[f] > 0
                high[children[0] if rising else children[1]] = middle
                low[children[1] if rising else children[0]] = middle
        g, h = (np.bincount(node - inner, x, inner + 1) for x in (gradient, weight))
        out.value[t] = RATE * np.clip(g / (h + SMOOTHING), low[inner:], high[inner:])
        score += out.value[t, node - inner]
    return out
