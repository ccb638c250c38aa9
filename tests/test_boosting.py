"""Boosted trees and the mini-batch network, each trained by several tasks at once.  All rows are made up."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector

from riskfold.operators import boosting, models
from riskfold.operators.models import fit_minibatch_network
from riskfold.operators.together import train_together


def planted(rows: int = 3000):
    draw = np.random.default_rng(3)
    x = np.column_stack([draw.normal(size=(rows, 4)), draw.integers(0, 3, rows)]).astype(np.float32)
    odds = 2 * (x[:, 0] > 0) * (x[:, 1] > 0) - 2 + (x[:, 4] == 1)
    return x, (draw.random(rows) < 1 / (1 + np.exp(-odds))).astype(float)


@pytest.fixture(scope="module")
def train(spark):
    x, y = planted()
    rows = [(i, float(t), [float(a) for a in v]) for i, (t, v) in enumerate(zip(y, x))]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET double, x array<double>")
    return df.select("SK_ID_CURR", "TARGET", array_to_vector("x").alias("features")).persist()


class Alone:
    """One task that holds all rows."""

    total = staticmethod(lambda values: values)


def test_sums_by_node_column_and_bin(monkeypatch):
    draw = np.random.default_rng(5)
    bins, node, g = draw.integers(0, 4, (3, 50), np.uint8), draw.integers(0, 2, 50), draw.integers(0, 9, (2, 50)).astype(float)
    monkeypatch.setattr(boosting, "SLICE", 20)
    expected = [[[[g[k, (node == n) & (bins[c] == b)].sum() for b in range(4)] for c in range(3)] for n in range(2)] for k in range(2)]
    assert boosting._sums(bins, node, g, 2, 4).tolist() == expected


def test_total_moves_each_sum_about_twice(spark, train):
    """What a task reads must not grow with the number of tasks."""
    def step(ids, x, y, together):
        read, seen = together._read, []
        together._read = lambda *place: seen.append(read(*place)) or seen[-1]
        totals = [together.total(np.arange(n, dtype=float) + together.task) for n in (1, 3, 6000)]
        right = all(np.array_equal(t, 4 * np.arange(len(t)) + 6) for t in totals)
        yield pa.RecordBatch.from_arrays([pa.array([right]), pa.array([sum(map(len, seen))])], ["right", "read"])

    found = train_together(train, "TARGET", "SK_ID_CURR", "features", 4, "right boolean, read long", step).collect()[0]
    assert found["right"] and found["read"] <= 2.1 * 8 * 6004


def test_best_split_against_all_splits():
    x, y = planted(400)
    edges = [np.unique(np.quantile(c, np.arange(1, 8) / 8)).astype(np.float32) for c in x.T]
    bins = np.column_stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)])
    g = np.stack([0.5 - y, np.full(len(y), 0.25)])
    chosen, thresholds, weights = boosting.grow_tree(bins, g, np.arange(5), edges, 1, Alone())
    worth = lambda side: g[0, side].sum() ** 2 / (g[1, side].sum() + 1)
    gains = {(c, t): worth(x[:, c] <= t) + worth(x[:, c] > t) for c in range(5) for t in edges[c]}
    best = max(gains, key=gains.get)
    assert (chosen[0], thresholds[0]) == pytest.approx(best)
    left = x[:, best[0]] <= best[1]
    assert weights[1:] == pytest.approx([-g[0, s].sum() / (g[1, s].sum() + 1) for s in (left, ~left)])


def test_stopped_fit_goes_on_where_it_ended(spark, train, monkeypatch):
    monkeypatch.setattr(boosting, "STORED_ROUNDS", 10)
    fit = lambda rounds, **more: boosting.fit_boosted_trees(train, "TARGET", "SK_ID_CURR", rounds, 0.1, 3, **more)
    first, whole = fit(10, progress="test_boosting"), fit(30)
    calls = []
    monkeypatch.setattr(boosting, "train_together", lambda *a: calls.append(1) or train_together(*a))
    resumed = fit(30, progress="test_boosting")
    assert len(calls) == 2 and len(resumed.columns) == 30
    assert np.array_equal(resumed.weights[:10], first.weights) and np.allclose(resumed.weights, whole.weights)
    x, y = planted()
    scores = {r["SK_ID_CURR"]: r["TARGET"] for r in boosting.score_boosted_trees(resumed, train, "SK_ID_CURR").collect()}
    p = np.array([scores[i] for i in range(len(y))])
    assert np.allclose(p, resumed.predict(x)) and p[y == 1].mean() > p[y == 0].mean() + 0.1


def test_trees_see_most_rows_and_columns_but_not_all(train):
    ids = np.random.default_rng(1).integers(-(1 << 63), 1 << 63, 100_000)
    draws = [boosting._drawn(ids, 0.8, s) for s in (1, 2)]
    assert all(d.mean() == pytest.approx(0.8, abs=0.01) for d in draws)
    assert (draws[0] & draws[1]).mean() == pytest.approx(0.64, abs=0.01)
    model = boosting.fit_boosted_trees(train, "TARGET", "SK_ID_CURR", 5, columns=0.4)
    assert all(len(set(c[c >= 0])) <= 2 for c in model.columns)


def test_network_of_several_tasks_equals_that_of_one(train):
    """Without dropout and with all rows in a batch, it does not matter which task has which row."""
    fit = lambda tasks: fit_minibatch_network(train, "TARGET", 5, (8, 4), epochs=15, batch=5000, rate=0.02, dropout=0.0, tasks=tasks)
    (one, losses), (three, same) = fit(1), fit(3)
    assert np.allclose(losses, same) and losses[-1] < losses[0]
    assert all(np.allclose(a, b, atol=1e-6) for a, b in zip(one.params(), three.params()))


def test_network_learns_from_batches(train):
    net, losses = fit_minibatch_network(train, "TARGET", 5, (16, 8), epochs=10, batch=64, rate=0.01)
    assert len(losses) == 10 and np.isfinite(losses).all() and losses[-1] < losses[0]
    x, y = planted()
    p = net.predict(x)
    assert p[y == 1].mean() > p[y == 0].mean() + 0.1


def test_tasks_exchange_the_network_once_an_epoch_not_once_a_batch(monkeypatch):
    x, y = planted(1000)
    sent = {}

    class Counted:
        task, tasks = 0, 1
        hand_on = staticmethod(sent.__setitem__)
        take_over = staticmethod(sent.get)
        gather = total = staticmethod(lambda values: sent.setdefault(len(sent), values))

    def here(*arguments):
        rows = [r for batch in arguments[-1](np.arange(len(y)), x, y, Counted) for r in batch.to_pylist()]
        return SimpleNamespace(collect=lambda: rows)

    monkeypatch.setattr(models, "train_together", here)
    net, losses = fit_minibatch_network(None, "TARGET", 5, (4,), epochs=3, batch=10, tasks=1)
    assert net.step == 300 and len(losses) == 3
    assert len(sent) == 4
