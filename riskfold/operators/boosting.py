"""Gradient-boosted trees with second-order steps on the logistic loss.

Columns are cut into bins once.  For each level of a tree, tasks add up the
gradients of their rows by node, column and bin, and split every node where the
total says that the loss falls most.  Every tree sees its own draw of rows and
columns.  Rounds are stored in groups as they finish; a fit that was stopped goes
on after the last one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.functions.columns import col
from riskfold.operators.together import Together, task_count, train_together
from riskfold.sources.sinks import save_table, saved_table, versions

BINS = 64
#: Penalty on leaf weights, and least curvature that a leaf must hold.
PENALTY, LEAST_CURVATURE = 1.0, 1.0
#: Rounds that are stored together, and rows whose bins are counted in one go.
STORED_ROUNDS, SLICE = 100, 50_000
TREE = "round int, columns array<int>, thresholds array<double>, weights array<double>"


@dataclass
class BoostedTrees:
    """Trees as arrays of nodes: node i's children are 2i + 1 and 2i + 2, and a leaf's column is -1."""

    start: float
    columns: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of class 1, summed over all trees."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for columns, thresholds, weights in zip(self.columns, self.thresholds, self.weights):
            node = np.zeros(len(x), np.int64)
            for _ in range(len(columns).bit_length() - 1):
                column = columns[node]
                down = 2 * node + 1 + (x[rows, column] > thresholds[node])
                node = np.where(column >= 0, down, node)
            total += weights[node]
        return total

    def predict(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margins(x)))


def bin_edges(train: DataFrame, features_col: str = "features", bins: int = BINS) -> list[np.ndarray]:
    """Per column, the distinct values that separate its bins: quantiles, so that bins hold about equally many rows."""
    values = train.select(F.posexplode(vector_to_array(F.col(features_col), "float32")).alias("column", "value"))
    cuts = F.percentile_approx("value", [i / bins for i in range(1, bins)], 10 * bins)
    found = {r["column"]: np.unique(r["cuts"]) for r in values.groupBy("column").agg(cuts.alias("cuts")).collect()}
    return [found[i].astype(np.float32) for i in range(len(found))]


def hashed(ids: np.ndarray, seed: int) -> np.ndarray:
    """A random number from 0 to 1 for each row that depends on nothing but its id."""
    mixed = (ids.view(np.uint64) ^ np.uint64(xxhash.xxh3_64_intdigest(str(seed)))) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(11)) / (1 << 53)


def _drawn(ids: np.ndarray, share: float, seed: int) -> np.ndarray:
    """A random ``share`` of rows."""
    return hashed(ids, seed) < share


def _sums(bins: np.ndarray, node: np.ndarray, gradients: np.ndarray, nodes: int, width: int) -> np.ndarray:
    """(2, nodes, columns, bins): gradients and curvatures by node, column and bin; ``bins`` has a row per column."""
    total = np.zeros((2, nodes, len(bins), width))
    for at in range(0, len(node), SLICE):
        part = slice(at, at + SLICE)
        first = node[part] * width
        for column, values in enumerate(bins[:, part]):
            place = first + values
            for k in range(2):
                total[k, :, column] += np.bincount(place, gradients[k, part], nodes * width).reshape(nodes, width)
    return total


def grow_tree(bins: np.ndarray, gradients: np.ndarray, columns: np.ndarray, edges: list[np.ndarray], depth: int,
              together: Together) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One tree's columns, thresholds and leaf weights, from the drawn rows of all tasks."""
    size, width = 2 ** (depth + 1) - 1, max((len(e) for e in edges), default=0) + 1
    chosen, thresholds, weights = np.full(size, -1), np.zeros(size), np.zeros(size)
    node, used = np.zeros(len(bins), np.int64), np.ascontiguousarray(bins[:, columns].T)
    worth = lambda g, h: g * g / (h + PENALTY)
    for level in range(depth + 1):
        first, nodes = 2 ** level - 1, 2 ** level
        if level == depth:
            sums = together.total(np.stack([np.bincount(node[node >= 0], g[node >= 0], nodes) for g in gradients]))
            weights[first:] = -sums[0] / (sums[1] + PENALTY)
            break
        open_rows = node >= 0
        g, h = together.total(_sums(used[:, open_rows], node[open_rows], gradients[:, open_rows], nodes, width))
        whole_g, whole_h = g[:, 0].sum(1), h[:, 0].sum(1)
        left_g, left_h = np.cumsum(g, 2)[:, :, :-1], np.cumsum(h, 2)[:, :, :-1]
        right_g, right_h = whole_g[:, None, None] - left_g, whole_h[:, None, None] - left_h
        gain = worth(left_g, left_h) + worth(right_g, right_h) - worth(whole_g, whole_h)[:, None, None]
        gain[(left_h < LEAST_CURVATURE) | (right_h < LEAST_CURVATURE)] = 0
        # Rounding must not let tasks or reruns prefer another of two equal splits.
        best = np.round(gain.reshape(nodes, -1), 9).argmax(1) if gain.size else np.zeros(nodes, int)
        splits = gain.reshape(nodes, -1)[np.arange(nodes), best] > 1e-9 if gain.size else np.zeros(nodes, bool)
        column, cut = np.divmod(best, max(1, width - 1))
        for i in range(nodes):
            if splits[i]:
                chosen[first + i] = columns[column[i]]
                thresholds[first + i] = edges[columns[column[i]]][cut[i]]
            else:
                weights[first + i] = -whole_g[i] / (whole_h[i] + PENALTY)
        goes_on = open_rows & splits[np.maximum(node, 0)]
        down = 2 * node + (used[column[node], np.arange(len(node))] > cut[node])
        node = np.where(goes_on, down, -1)
    return chosen, thresholds, weights


def fit_boosted_trees(train: DataFrame, label: str, id_col: str, rounds: int = 500, rate: float = 0.05, depth: int = 6,
                      rows: float = 0.8, columns: float = 0.8, seed: int = 42, features_col: str = "features",
                      progress: str | None = None) -> BoostedTrees:
    """Fit ``rounds`` trees; each sees a random share of ``rows`` and of ``columns``.

    With ``progress``, finished rounds are stored as results of that name, and
    those found there are not fitted again.
    """
    spark = train.sparkSession
    mean, count = train.where(F.col(label).isNotNull()).agg(F.avg(F.col(label).cast("double")), F.count(F.lit(1))).first()
    odds = min(max(mean or 0.0, 1e-6), 1 - 1e-6)
    edges, tasks = bin_edges(train, features_col), task_count(train, count)
    size = 2 ** (depth + 1) - 1
    model = BoostedTrees(float(np.log(odds / (1 - odds))), np.empty((0, size), int), np.empty((0, size)), np.empty((0, size)))

    def more_trees(done: BoostedTrees, last: int):
        def step(ids: np.ndarray, x: np.ndarray, y: np.ndarray, together: Together) -> Iterator[pa.RecordBatch]:
            bins = np.zeros((len(x), len(edges)), np.uint8)
            for i in range(len(edges) if len(x) else 0):
                bins[:, i] = np.searchsorted(edges[i], x[:, i])
            margins = done.margins(x) if len(x) else np.zeros(0)
            for number in range(len(done.columns), last):
                p = 1 / (1 + np.exp(-margins))
                drawn = _drawn(ids, rows, seed * 100_003 + number)
                some = np.sort(np.random.default_rng([seed, number]).permutation(len(edges))[:max(1, round(columns * len(edges)))])
                tree = grow_tree(bins[drawn], np.stack([p - y, p * (1 - p)])[:, drawn], some, edges, depth, together)
                tree = (tree[0], tree[1], rate * tree[2])
                if len(x):
                    margins += BoostedTrees(0.0, *[t[None] for t in tree]).margins(x)
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([tree[0].tolist()], pa.list_(pa.int32())),
                                                  pa.array([tree[1].tolist()]), pa.array([tree[2].tolist()])],
                                                 ["round", "columns", "thresholds", "weights"])
        return step

    while edges and len(model.columns) < rounds:
        last = min(rounds, len(model.columns) + STORED_ROUNDS)
        name = f"{progress}/rounds-{last:05d}"
        if progress and versions(spark, name):
            trees = saved_table(spark, name)
        else:
            trees = train_together(train, label, id_col, features_col, tasks, TREE, more_trees(model, last))
            trees = save_table(spark, trees, name) if progress else trees
        found = sorted(trees.collect(), key=lambda r: r["round"])
        model = BoostedTrees(model.start, *[np.concatenate([old, np.array([r[k] for r in found])]) for k, old in (
            ("columns", model.columns), ("thresholds", model.thresholds), ("weights", model.weights))])
    return model


def score_boosted_trees(model: BoostedTrees, df: DataFrame, id_col: str, features_col: str = "features") -> DataFrame:
    """``(id, TARGET)`` with TARGET the probability of class 1."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield pd.DataFrame({id_col: rows["id"], "TARGET": shared.value.predict(np.stack(rows["x"]))})

    rows = df.select(col(id_col).alias("id"), vector_to_array(F.col(features_col), "float32").alias("x"))
    return rows.mapInPandas(run, f"{id_col} {rows.schema['id'].dataType.simpleString()}, TARGET double")
