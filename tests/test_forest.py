"""Random forests trained by several tasks at once.  All rows are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from riskfold.operators import forest
from riskfold.operators.boosting import score_boosted_trees


def planted(rows: int = 3000):
    draw = np.random.default_rng(3)
    x = np.column_stack([draw.normal(size=(rows, 4)), draw.integers(0, 3, rows)]).astype(np.float32)
    odds = 3 * (x[:, 0] > 0) * (x[:, 1] > 0) - 2 + (x[:, 4] == 1)
    return x, (draw.random(rows) < 1 / (1 + np.exp(-odds))).astype(float)


@pytest.fixture(scope="module")
def train(spark):
    x, y = planted()
    rows = [(i, float(t), [float(a) for a in v]) for i, (t, v) in enumerate(zip(y, x))]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET double, x array<double>")
    # All rows lie in one partition, as those of a small file do.
    return df.select("SK_ID_CURR", "TARGET", array_to_vector("x").alias("features")).coalesce(1).persist()


def test_best_split_against_all_splits():
    counts = np.random.default_rng(1).integers(0, 9, (6, 3, 5, 2)).astype(float)
    counts[:, 1:] = counts[:, 1:] * 0 + counts[:, :1, ::-1]
    weights = np.array([1.0, 3.0])
    gini = lambda c: c.sum() * (1 - ((c / c.sum()) ** 2).sum()) if c.sum() else 0.0
    for node, found in zip(counts * weights, forest.best_splits(counts, weights)):
        falls = np.array([[gini(c.sum(0)) - gini(c[:i].sum(0)) - gini(c[i:].sum(0)) for i in range(1, 5)] for c in node])
        column, cut = int(found[0]), int(found[1])
        assert falls[column, cut] == pytest.approx(falls.max()) == pytest.approx(found[5])
        left, right = node[column, :cut + 1].sum(0), node[column, cut + 1:].sum(0)
        assert found[2:5] == pytest.approx([c[1] / c.sum() for c in (left + right, left, right)])


def test_forest_does_not_depend_on_how_rows_are_dealt_out(train, monkeypatch):
    grown = []
    for tasks in (1, 3):
        monkeypatch.setattr(forest, "task_count", lambda *_: tasks)
        grown.append(forest.fit_forest(train, "TARGET", "SK_ID_CURR", 12, 5, balanced=True))
    one, three = grown
    assert (one.columns == three.columns).all() and np.allclose(one.weights, three.weights)
    assert one.importances.sum() == pytest.approx(1) and set(one.importances.argsort()[-2:]) == {0, 1}


def test_forest_scores_are_shares_and_separate_the_classes(train):
    model = forest.fit_forest(train, "TARGET", "SK_ID_CURR", 20, 6, balanced=True)
    scores = score_boosted_trees(model, train, "SK_ID_CURR").toPandas().sort_values("SK_ID_CURR")["TARGET"].to_numpy()
    _, y = planted()
    assert ((scores >= 0) & (scores <= 1)).all() and scores[y == 1].mean() > scores[y == 0].mean() + 0.15


def test_forest_of_one_class_is_a_single_leaf(train):
    model = forest.fit_forest(train.where("TARGET = 0"), "TARGET", "SK_ID_CURR", 3, 4)
    assert (model.columns == -1).all() and (model.predict(planted(50)[0]) == 0).all()
