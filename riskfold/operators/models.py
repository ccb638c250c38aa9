"""Binary classifiers over a vector column, and their scores.

Logistic regression (exact L2 optimum) is an MLlib estimator.  One feed-forward
network takes L-BFGS steps along the gradient of all rows, which tasks add up.
The mini-batch recipe (ReLU, dropout, Adam, reshuffled 512-row batches) takes
many small steps, so there the network goes from task to task, and each trains it
on its own rows.  Trees are in ``boosting`` and ``forest``.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.functions.columns import col
from riskfold.operators.together import Together, task_count, train_together


def positive_probability(probability: str = "probability") -> Column:
    """Probability of class 1 from an MLlib probability vector."""
    return vector_to_array(F.col(probability))[1]


def fit_logistic(train: DataFrame, label: str, c: float = 1.0, max_iter: int = 1000,
                 features_col: str = "features", tol: float = 1e-6):
    """Minimise ``0.5 * |w|^2 + C * sum(log-loss)`` with an unpenalised intercept.

    MLlib minimises ``mean(log-loss) + regParam / 2 * |w|^2``; dividing the
    target objective by ``C * n`` gives ``regParam = 1 / (C * n)``.  Features
    are used as given (no internal standardisation of the penalty).  A small
    ``tol`` (1e-10) reaches the optimum to reporting precision.
    """
    n = train.count()
    lr = LogisticRegression(
        featuresCol=features_col, labelCol=label, regParam=1.0 / (c * n), elasticNetParam=0.0,
        standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol,
    )
    return lr.fit(train.select(F.col(label).cast("double").alias(label), features_col))


def score(model, df: DataFrame, id_col: str, features_col: str = "features") -> DataFrame:
    """``(id, TARGET)`` with TARGET the probability of class 1."""
    out = model.transform(df.select(col(id_col), features_col))
    return out.select(col(id_col), positive_probability().alias("TARGET"))


# ---------------------------------------------------------------------------
# Feed-forward networks.

#: Rows whose gradient is computed in one go.
SLICE = 4096


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -60, 60)))


@dataclass
class Network:
    """Weights and Adam state of a network with one sigmoid output; hidden units are ReLU or, if ``smooth``, sigmoid."""

    weights: list[np.ndarray]
    biases: list[np.ndarray]
    m: list[np.ndarray] = field(default_factory=list)
    v: list[np.ndarray] = field(default_factory=list)
    step: int = 0
    smooth: bool = False

    @staticmethod
    def init(dimension: int, hidden: tuple[int, ...], seed: int, smooth: bool = False) -> "Network":
        rng = np.random.default_rng(seed)
        sizes = [dimension, *hidden, 1]
        weights, biases = [], []
        for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
            bound = 2.4 / fan_in if smooth else 1.0 / math.sqrt(fan_in)
            weights.append(rng.uniform(-bound, bound, size=(fan_in, fan_out)).astype(np.float32))
            biases.append(rng.uniform(-bound, bound, size=fan_out).astype(np.float32))
        net = Network(weights, biases, smooth=smooth)
        net.m = [np.zeros_like(p) for p in net.params()]
        net.v = [np.zeros_like(p) for p in net.params()]
        return net

    def params(self) -> list[np.ndarray]:
        return [*self.weights, *self.biases]

    def set_params(self, params: list[np.ndarray]) -> None:
        k = len(self.weights)
        self.weights, self.biases = list(params[:k]), list(params[k:])

    def to_bytes(self) -> bytes:
        buf = io.BytesIO()
        arrays = {f"p{i}": p for i, p in enumerate(self.params())}
        arrays.update({f"m{i}": p for i, p in enumerate(self.m)})
        arrays.update({f"v{i}": p for i, p in enumerate(self.v)})
        np.savez(buf, step=np.array(self.step), layers=np.array(len(self.weights)), smooth=np.array(self.smooth), **arrays)
        return buf.getvalue()

    @staticmethod
    def from_bytes(blob: bytes) -> "Network":
        z = np.load(io.BytesIO(blob))
        k = int(z["layers"])
        n = 2 * k
        params = [z[f"p{i}"] for i in range(n)]
        net = Network(params[:k], params[k:], [z[f"m{i}"] for i in range(n)], [z[f"v{i}"] for i in range(n)],
                      int(z["step"]), bool(z["smooth"]))
        return net

    def predict(self, x: np.ndarray) -> np.ndarray:
        h = x
        for i, (w, b) in enumerate(zip(self.weights, self.biases)):
            h = h @ w + b
            if i < len(self.weights) - 1:
                h = _sigmoid(h) if self.smooth else np.maximum(h, 0.0)
        return _sigmoid(h[:, 0])

    def gradients(self, x: np.ndarray, y: np.ndarray, rng: np.random.Generator, dropout: float,
                  dropout_layers: int) -> np.ndarray:
        """Gradients of the cross-entropy summed over rows, and that sum itself at the end; dropout is for ReLU units."""
        acts, masks, h = [x], [], x
        last = len(self.weights) - 1
        for i, (w, b) in enumerate(zip(self.weights[:last], self.biases)):
            z = h @ w + b
            if self.smooth:
                h = _sigmoid(z)
                masks.append(h * (1 - h))
                acts.append(h)
                continue
            keep = z > 0
            if i < dropout_layers and dropout > 0:
                keep &= rng.random(z.shape, np.float32) >= dropout
            masks.append(keep * z.dtype.type(1 / (1 - dropout) if i < dropout_layers else 1))
            h = z * masks[-1]
            acts.append(h)
        p = 1.0 / (1.0 + np.exp(-np.clip((h @ self.weights[last] + self.biases[last])[:, 0].astype(np.float64), -60, 60)))
        sure = np.clip(p, 1e-12, 1 - 1e-12)
        loss = -np.sum(y * np.log(sure) + (1 - y) * np.log(1 - sure))
        grad = (p - y)[:, None].astype(h.dtype)
        gw, gb = [], []
        for i in range(last, -1, -1):
            gw.insert(0, acts[i].T @ grad)
            gb.insert(0, grad.sum(axis=0))
            if i:
                grad = grad @ self.weights[i].T * masks[i - 1]
        return np.concatenate([*[g.ravel() for g in (*gw, *gb)], [loss]])

    def update(self, gradient: np.ndarray, rate: float, beta1: float = 0.9, beta2: float = 0.999, eps: float = 1e-8) -> None:
        """One Adam step along the mean gradient of a batch."""
        self.step += 1
        params = self.params()
        # The corrections for the first steps are numbers, so they need no arrays of their own.
        slow, first = math.sqrt(1 - beta2 ** self.step), 1 - beta1 ** self.step
        for j, g in enumerate(np.split(gradient, np.cumsum([p.size for p in params])[:-1])):
            g = g.reshape(params[j].shape).astype(params[j].dtype)
            self.m[j] = beta1 * self.m[j] + (1 - beta1) * g
            self.v[j] = beta2 * self.v[j] + (1 - beta2) * g * g
            params[j] = params[j] - (rate * slow / first) * self.m[j] / (np.sqrt(self.v[j]) + eps * slow)
        self.set_params(params)


def descend(measure: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray, iterations: int,
            memory: int = 10) -> Iterator[np.ndarray]:
    """The point after each L-BFGS iteration; ``measure`` gives loss and gradient.  Ends early where no step helps."""
    loss, slope = measure(point)
    moves: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(iterations):
        direction, parts = -slope, []
        for moved, turned in reversed(moves):
            parts.append(moved @ direction / (moved @ turned))
            direction = direction - parts[-1] * turned
        if moves:
            moved, turned = moves[-1]
            direction = direction * (moved @ turned / (turned @ turned))
        for (moved, turned), part in zip(moves, reversed(parts)):
            direction = direction + (part - turned @ direction / (moved @ turned)) * moved
        step, fall = 1.0 if moves else 1 / max(1.0, float(np.linalg.norm(slope))), slope @ direction
        following, (lower, level) = point + step * direction, measure(point + step * direction)
        while not lower <= loss + 1e-4 * step * fall:
            step /= 2
            if step < 1e-9:
                return
            following, (lower, level) = point + step * direction, measure(point + step * direction)
        if (following - point) @ (level - slope) > 1e-12:
            moves = [*moves, (following - point, level - slope)][-memory:]
        point, loss, slope = following, lower, level
        yield point


def fit_networks(train: DataFrame, label: str, id_col: str, dimension: int, iterations: tuple[int, ...],
                 hidden: tuple[int, ...] = (128, 64, 32), seed: int = 42, features_col: str = "features",
                 tasks: int | None = None) -> dict[int, Network]:
    """A network of sigmoid units after each of these numbers of L-BFGS iterations on the mean cross-entropy of all rows."""

    def step(ids: np.ndarray, x: np.ndarray, y: np.ndarray, together: Together) -> Iterator[pa.RecordBatch]:
        net = Network.init(dimension, hidden, seed, smooth=True)
        edges, shapes = np.cumsum([p.size for p in net.params()]), [p.shape for p in net.params()]

        def place(point: np.ndarray) -> None:
            net.set_params([p.reshape(s).astype(np.float32) for p, s in zip(np.split(point, edges[:-1]), shapes)])

        def measure(point: np.ndarray) -> tuple[float, np.ndarray]:
            place(point)
            sums = np.zeros(len(point) + 2)
            for at in range(0, len(y), SLICE):
                part = slice(at, at + SLICE)
                sums[:-1] += net.gradients(x[part], y[part], np.random.default_rng(seed), 0.0, 0)
            sums[-1] = len(y)
            sums = together.total(sums)
            mean = sums[:-1] / max(1.0, sums[-1])
            return float(mean[-1]), mean[:-1]

        point = np.concatenate([p.ravel() for p in net.params()]).astype(np.float64)
        done, kept = 0, {}
        for point in descend(measure, point, max(iterations)):
            done += 1
            kept[done] = point if done in iterations else None
        for count in iterations:
            place(point if count > done else kept[count])
            yield pa.RecordBatch.from_arrays([pa.array([count], pa.int32()), pa.array([net.to_bytes()], pa.binary())],
                                             ["iterations", "network"])

    results = train_together(train, label, id_col, features_col, tasks or task_count(train, train.count()),
                             "iterations int, network binary", step)
    return {r["iterations"]: Network.from_bytes(bytes(r["network"])) for r in results.collect()}


def fit_minibatch_network(
    train: DataFrame,
    label: str,
    dimension: int,
    hidden: tuple[int, ...] = (128, 64, 32),
    epochs: int = 20,
    batch: int = 512,
    rate: float = 0.001,
    dropout: float = 0.3,
    seed: int = 42,
    features_col: str = "features",
    id_col: str = "SK_ID_CURR",
    tasks: int | None = None,
) -> tuple[Network, list[float]]:
    """Train the recipe; returns the network and the mean batch loss of every epoch.

    Rows are dealt out to the tasks at random.  In every epoch the network visits
    all tasks in a new order, and each trains it on its own reshuffled rows, so
    that only the network travels, not a gradient after every batch.  Rows that
    do not fill a batch go on with it: every batch has ``batch`` rows, only the
    last of an epoch may have fewer.
    """
    tasks = tasks or task_count(train, train.count())

    def step(ids: np.ndarray, x: np.ndarray, y: np.ndarray, together: Together) -> Iterator[pa.RecordBatch]:
        x, turns = x.reshape(len(y), dimension), epochs * together.tasks
        orders = [np.random.default_rng([seed, epoch]).permutation(together.tasks) for epoch in range(epochs)]
        if together.task == orders[0][0]:
            nothing = (np.zeros((0, dimension), np.float32), np.zeros(0))
            together.hand_on(0, (Network.init(dimension, hidden, seed), nothing, [[] for _ in range(epochs)]))
        for turn in range(turns):
            epoch, place = divmod(turn, together.tasks)
            if together.task != orders[epoch][place]:
                continue
            net, (left_x, left_y), losses = together.take_over(turn)
            rng = np.random.default_rng([seed, epoch, together.task])
            order, ahead = rng.permutation(len(y)), len(left_y)
            ends_epoch = place == together.tasks - 1
            total = ahead + len(y)
            until = total if ends_epoch else total - total % batch
            for first in range(0, until, batch):
                own = order[max(0, first - ahead):max(0, min(first + batch, until) - ahead)]
                bx, by = np.concatenate([left_x[first:first + batch], x[own]]), np.concatenate([left_y[first:first + batch], y[own]])
                mean = net.gradients(bx, by, rng, dropout, min(2, len(hidden))) / len(by)
                net.update(mean[:-1], rate)
                losses[epoch].append(float(mean[-1]))
            rest = order[max(0, until - ahead):]
            left = (np.concatenate([left_x[until:], x[rest]]), np.concatenate([left_y[until:], y[rest]]))
            if ends_epoch:
                losses[epoch] = float(np.mean(losses[epoch] or [0.0]))
            together.hand_on(turn + 1, (net, left, losses))
        if together.task == 0:
            net, _, losses = together.take_over(turns)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(1, epochs + 1), pa.int32()), pa.array(losses, pa.float64()),
                 pa.array([None] * (epochs - 1) + [net.to_bytes()], pa.binary())], ["epoch", "loss", "network"])

    results = train_together(train, label, id_col, features_col, tasks, "epoch int, loss double, network binary", step)
    found = sorted(results.collect(), key=lambda r: r["epoch"])
    return Network.from_bytes(bytes(found[-1]["network"])), [r["loss"] for r in found]


def score_network(net: Network, df: DataFrame, id_col: str, features_col: str = "features") -> DataFrame:
    """``(id, TARGET)`` from a forward pass with dropout off, in Arrow batches."""
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(net.to_bytes())

    def run(batches):
        local = Network.from_bytes(shared.value)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["x"].to_numpy()).astype(np.float64)
            yield pd.DataFrame({id_col: pdf["id"].to_numpy(), "TARGET": local.predict(x)})

    data = df.select(col(id_col).alias("id"), vector_to_array(F.col(features_col), "float32").alias("x"))
    return data.mapInPandas(run, f"{id_col} long, TARGET double")
