"""Random forests whose tasks count classes by node, column and bin.

Columns are cut into bins once.  Every tree sees its own draw of rows, with
replacement, and every node its own draw of columns.  Tasks count the classes of
their rows tree by tree, so that the counts of one level stay small and quick to
reach; each then adds up the counts of some nodes over all tasks and splits those
where the Gini impurity falls most.  Only these splits go back to all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.operators.boosting import BoostedTrees, bin_edges, hashed
from riskfold.operators.together import Together, task_count, train_together

BINS = 32
#: Trees that grow side by side, so that tasks exchange counts less often.
TREES_AT_ONCE = 10
TREE = "tree int, columns array<int>, thresholds array<double>, shares array<double>, falls array<double>"
#: Chance that a row is drawn at most 0, 1, 2, ... times when as many rows are drawn as there are.
_DRAWN = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


@dataclass
class Forest(BoostedTrees):
    """Trees as arrays of nodes, whose leaves hold the share of class 1 divided by the number of trees.

    ``importances`` are each column's part in the fall of impurity, the mean over trees; they sum to 1.
    """

    importances: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.margins(x), 0.0, 1.0)


def best_splits(counts: np.ndarray, class_weights: np.ndarray) -> np.ndarray:
    """Per node: drawn column, last bin on the left, class 1's share in the node, on the left and on the right, and the fall.

    ``counts`` are rows by node, drawn column, bin and class.  The column is -1 where no split helps.
    """
    left = np.cumsum(counts * class_weights, 2)
    whole = left[:, :1, -1:]
    left = left[:, :, :-1]
    right = whole - left
    size = lambda c: np.maximum(c.sum(-1), 1e-300)
    purity = lambda c: (c * c).sum(-1) / size(c)
    gain = (purity(left) + purity(right) - purity(whole)) / size(whole)
    gain[(left.sum(-1) <= 0) | (right.sum(-1) <= 1e-9 * size(whole))] = 0
    # Rounding must not let reruns prefer another of two equal splits.
    flat = np.round(gain.reshape(len(counts), -1), 12)
    best, nodes = flat.argmax(1), np.arange(len(counts))
    column, cut = np.divmod(best, gain.shape[2])
    share = lambda c: c[..., 1] / size(c)
    return np.stack([np.where(flat[nodes, best] > 0, column, -1), cut, share(whole)[:, 0, 0],
                     share(left[nodes, column, cut]), share(right[nodes, column, cut]),
                     flat[nodes, best] * size(whole)[:, 0, 0]], 1)


def grow_trees(bins: np.ndarray, y: np.ndarray, draws: list[np.ndarray], class_weights: np.ndarray, edges: list[np.ndarray],
               depth: int, draw: np.random.Generator, together: Together) -> tuple[np.ndarray, ...]:
    """Columns, thresholds and shares of class 1 by tree and node, and the fall of impurity by tree and column.

    ``draws`` says how often each tree sees each row.
    """
    trees, size, width = len(draws), 2 ** (depth + 1) - 1, max(map(len, edges)) + 1
    some, flat = math.ceil(math.sqrt(len(edges))), bins.ravel()
    limits = np.full((len(edges), width), np.inf)
    for column, values in enumerate(edges):
        limits[column, :len(values)] = values
    columns, thresholds, shares = np.full((trees, size), -1), np.zeros((trees, size)), np.zeros((trees, size))
    falls = np.zeros((trees, len(edges)))
    rows = [np.flatnonzero(d) for d in draws]
    times = [d[r].astype(np.float64) for d, r in zip(draws, rows)]
    at = [np.zeros(len(r), np.int64) for r in rows]  # each row's place among its tree's open nodes
    tree, node = np.arange(trees), np.zeros(trees, np.int64)  # the open nodes, in order of trees
    for level in range(depth):
        if not len(tree):
            break
        drawn = draw.random((len(tree), len(edges))).argpartition(some - 1, 1)[:, :some]
        first = np.searchsorted(tree, np.arange(trees + 1))
        counts = np.zeros((len(tree), some, width * 2))
        for t in range(trees):
            own, start, nodes = drawn[first[t]:first[t + 1]], rows[t] * len(edges), first[t + 1] - first[t]
            place = at[t] * (2 * width) + y[rows[t]]
            for k in range(some if nodes else 0):
                found = np.bincount(place + 2 * flat[start + own[at[t], k]].astype(np.int64), times[t], nodes * width * 2)
                counts[first[t]:first[t + 1], k] = found.reshape(nodes, -1)
        split = together.by_part(counts, lambda part: best_splits(part.reshape(len(part), some, width, 2), class_weights))
        column, cut = split[:, 0].astype(int), split[:, 1].astype(int)
        splits, column = column >= 0, drawn[np.arange(len(tree)), np.maximum(column, 0)]
        shares[tree, node] = split[:, 2]
        columns[tree[splits], node[splits]] = column[splits]
        thresholds[tree[splits], node[splits]] = limits[column, cut][splits]
        np.add.at(falls, (tree[splits], column[splits]), split[splits, 5])
        for side in (1, 2):
            shares[tree[splits], 2 * node[splits] + side] = split[splits, 2 + side]
        # Nodes with one class only stay as they are.
        opens = splits[:, None] & (split[:, 3:5] > 0) & (split[:, 3:5] < 1)
        number = np.where(opens, np.cumsum(opens).reshape(-1, 2) - 1, -1)
        before = np.append(0, np.cumsum(opens.sum(1)))[first]
        for t in range(trees):
            here = at[t] + first[t]
            right = flat[rows[t] * len(edges) + column[here]] > cut[here]
            following = number[here, right.astype(int)]
            stays = following >= 0
            rows[t], times[t], at[t] = rows[t][stays], times[t][stays], following[stays] - before[t]
        tree, node = np.repeat(tree, 2)[opens.ravel()], (2 * node[:, None] + [1, 2])[opens]
    return columns, thresholds, shares, falls


def fit_forest(train: DataFrame, label: str, id_col: str, trees: int = 200, depth: int = 10, seed: int = 42,
               balanced: bool = False, features_col: str = "features") -> Forest:
    """A forest for ``label`` (0 or 1); if ``balanced``, both classes weigh the same in all."""
    rows = {int(r[0]): r[1] for r in train.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    total = sum(rows.values())
    class_weights = np.array([total / (len(rows) * rows[c]) if balanced and c in rows else 1.0 for c in (0, 1)])
    edges = bin_edges(train, features_col, BINS)

    def step(ids: np.ndarray, x: np.ndarray, y: np.ndarray, together: Together) -> Iterator[pa.RecordBatch]:
        bins = np.zeros((len(x), len(edges)), np.uint8)
        for i in range(len(edges) if len(x) else 0):
            bins[:, i] = np.searchsorted(edges[i], x[:, i])
        for first in range(0, trees, TREES_AT_ONCE):
            numbers = range(first, min(trees, first + TREES_AT_ONCE))
            draws = [np.searchsorted(_DRAWN, hashed(ids, seed * 100_003 + n), "right").astype(np.uint8) for n in numbers]
            grown = grow_trees(bins, y.astype(np.int64), draws, class_weights, edges, depth,
                               np.random.default_rng([seed, first]), together)
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(list(grown[0]), pa.list_(pa.int32())),
                                              *[pa.array(list(values)) for values in grown[1:]]],
                                             ["tree", "columns", "thresholds", "shares", "falls"])

    found = sorted(train_together(train, label, id_col, features_col, task_count(train, total), TREE, step).collect(),
                   key=lambda r: r["tree"])
    columns, thresholds, shares, falls = (np.array([r[k] for r in found]) for k in ("columns", "thresholds", "shares", "falls"))
    parts = (falls / np.maximum(falls.sum(1, keepdims=True), 1e-300)).sum(0)
    return Forest(0.0, columns, thresholds, shares / trees, parts / max(parts.sum(), 1e-300))
