"""The full-batch network, trained by several tasks at once.  All rows are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from riskfold.operators import models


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


def test_one_fit_gives_the_networks_of_all_lengths(train):
    """A shorter fit is the beginning of a longer one, however rows are dealt out."""
    networks = models.fit_networks(train, "TARGET", "SK_ID_CURR", 5, (5, 30), (8, 4), tasks=3)
    alone = models.fit_networks(train, "TARGET", "SK_ID_CURR", 5, (5,), (8, 4), tasks=1)
    x, y = planted()
    short, long = networks[5].predict(x), networks[30].predict(x)
    assert np.allclose(short, alone[5].predict(x), atol=1e-3)
    loss = lambda p: -np.mean(np.log(np.where(y == 1, p, 1 - p)))
    assert loss(long) < loss(short) and long[y == 1].mean() > long[y == 0].mean() + 0.1
    assert models.Network.from_bytes(networks[5].to_bytes()).smooth


def test_descent_reaches_the_minimum():
    scale = np.array([1.0, 10.0, 100.0])
    points = list(models.descend(lambda p: (float(scale @ (p - 1) ** 2), 2 * scale * (p - 1)), np.zeros(3), 50))
    assert np.allclose(points[-1], 1, atol=1e-5)
