"""Generalised additive model with pairwise interactions, for two classes.

Every feature is cut into bins and owns a table with one number per bin; chosen
pairs of features own a table over both.  A row's score is the sum of the
numbers it hits, put through the logistic function, so each feature's effect can
be read off its table.  The tables are learned by cyclic boosting: in turn each
takes a small step along a shallow tree fitted to what the others leave open.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 32
PAIR_BINS = 8
ROUNDS = 200
PAIRS = 6
LEAVES = 4
RATE = 0.1
RIDGE = 2.0     # pulls the step of small leaves towards 0
MIN_ROWS = 10


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1])) if len(values) else np.empty(0)


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + RIDGE)


def _tree(g: np.ndarray, h: np.ndarray, n: np.ndarray) -> np.ndarray:
    """A step per bin: up to LEAVES runs of bins, split where the fit gains most."""
    sums = [np.concatenate([[0.0], np.cumsum(x)]) for x in (g, h, n)]
    between = lambda a, b: [s[b] - s[a] for s in sums]
    leaves = [(0, len(g))]
    while len(leaves) < LEAVES:
        best = (1e-6, None)
        for leaf in leaves:
            cuts = np.arange(leaf[0] + 1, leaf[1])
            if len(cuts):
                (gl, hl, nl), (gr, hr, nr) = between(leaf[0], cuts), between(cuts, leaf[1])
                gain = _gain(gl, hl) + _gain(gr, hr) - _gain(gl + gr, hl + hr)
                gain[(nl < MIN_ROWS) | (nr < MIN_ROWS)] = 0
                at = int(np.argmax(gain))
                best = max(best, (float(gain[at]), (leaf, int(cuts[at]))), key=lambda x: x[0])
        if best[1] is None:
            break
        leaf, cut = best[1]
        leaves.remove(leaf)
        leaves += [(leaf[0], cut), (cut, leaf[1])]
    step = np.zeros(len(g))
    for a, b in leaves:
        gl, hl, _ = between(a, b)
        step[a:b] = gl / (hl + RIDGE)
    return step


def _quarters(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The cut of both features that fits best, as (gain, step per cell)."""
    def four(x: np.ndarray) -> np.ndarray:
        c = np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
        a = c[1:-1, 1:-1]
        top, left = c[1:-1, -1:] - a, c[-1:, 1:-1] - a
        return np.stack([a, top, left, c[-1, -1] - a - top - left])
    if min(g.shape) < 2:
        return 0.0, np.zeros(g.shape)
    gs, hs = four(g), four(h)
    total = _gain(gs, hs).sum(axis=0)
    i, j = np.unravel_index(int(np.argmax(total)), total.shape)
    values = gs[:, i, j] / (hs[:, i, j] + RIDGE)
    step = np.empty(g.shape)
    step[:i + 1, :j + 1], step[:i + 1, j + 1:], step[i + 1:, :j + 1], step[i + 1:, j + 1:] = values
    return float(total[i, j]), step


@dataclass
class AdditiveModel:
    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of the positive class, one per row."""
        total = np.full(len(features), self.base)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[k], features[:, k], side="right")]
        coarse = [np.searchsorted(e, features[:, k], side="right") for k, e in enumerate(self.pair_edges)]
        for (a, b), table in self.pairs.items():
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(features: np.ndarray, target: np.ndarray) -> AdditiveModel:
    """Learn from rows of finite ``features`` and a ``target`` between 0 and 1.

    Without rows, or with one class only, the score is the same for all rows:
    0.5, or close to that class.
    """
    n = len(target)
    share = (target.sum() + 0.5) / (n + 1)
    width = features.shape[1]
    edges = [_edges(features[:, k], BINS) for k in range(width)]
    pair_edges = [_edges(features[:, k], PAIR_BINS) for k in range(width)]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges,
                          [np.zeros(len(e) + 1) for e in edges], pair_edges, {})
    if n == 0 or target.min() == target.max():
        return model
    bins = [np.searchsorted(e, features[:, k], side="right") for k, e in enumerate(edges)]
    coarse = [np.searchsorted(e, features[:, k], side="right") for k, e in enumerate(pair_edges)]
    total = np.full(n, model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return target - p, p * (1 - p)

    def cells(a: int, b: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = (len(pair_edges[a]) + 1, len(pair_edges[b]) + 1)
        return coarse[a] * shape[1] + coarse[b], shape

    def two_way(a: int, b: int) -> tuple[float, np.ndarray]:
        g, h = slopes()
        at, shape = cells(a, b)
        size = shape[0] * shape[1]
        return _quarters(np.bincount(at, g, size).reshape(shape), np.bincount(at, h, size).reshape(shape))

    for _ in range(ROUNDS):
        for k, at in enumerate(bins):
            g, h = slopes()
            size = len(edges[k]) + 1
            step = RATE * _tree(np.bincount(at, g, size), np.bincount(at, h, size),
                                np.bincount(at, minlength=size))
            model.tables[k] += step
            total += step[at]
    ranked = sorted(combinations(range(width), 2), key=lambda p: -two_way(*p)[0])
    for pair in ranked[:PAIRS]:
        model.pairs[pair] = np.zeros(cells(*pair)[1])
    for _ in range(ROUNDS // 4):
        for (a, b), table in model.pairs.items():
            step = RATE * two_way(a, b)[1]
            table += step
            total += step[coarse[a], coarse[b]]
    return model
