"""Training loops whose tasks stay up together and exchange sums or models between steps.

Gradient training takes thousands of short steps, too many for a Spark job each.
Spark's barrier mode starts all tasks of one job at once, and all again if one is
lost.  Each task keeps its share of the rows in memory.  Where a step needs all
rows, all tasks add up their sums and take the same decision from the total, so the
result is that of one task that holds all rows, up to rounding.  Where a step needs
few rows, the model goes from task to task instead, and each takes many steps.

Messages are small files in the shared checkpoint folder.  Spark's own exchange
between barrier tasks takes a second each time, a file some milliseconds.
"""

from __future__ import annotations

import math
import pickle
import time
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import BarrierTaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.functions.columns import col
from riskfold.sources.sinks import checkpoint_dir

#: Rows that keep a task busy between two exchanges, and tasks beyond which exchanging takes longer than it saves.
ROWS_PER_TASK, MOST_TASKS = 5_000, 64


class Together:
    """A task's link to the others, by way of a ``folder`` that all can write to."""

    def __init__(self, context: BarrierTaskContext, folder: str):
        self.task, self.tasks, self.step = context.partitionId(), len(context.getTaskInfos()), 0
        self.files, path = fs.FileSystem.from_uri(folder)
        # If Spark starts the tasks again, they must not find the messages of before.
        self.path = f"{path}/{context.allGather(uuid.uuid4().hex)[0]}"
        self.files.create_dir(self.path)

    def _write(self, name: str, message: bytes) -> None:
        place = f"{self.path}/{name}"
        with self.files.open_output_stream(f"{place}.part") as out:
            out.write(message)
        self.files.move(f"{place}.part", place)

    def _read(self, name: str, start: int = 0, size: int | None = None) -> bytes:
        """The message ``name``, or ``size`` bytes of it, as soon as it is there; the longer it takes, the less often this looks."""
        place, pause = f"{self.path}/{name}", 0.001
        while self.files.get_file_info(place).type == fs.FileType.NotFound:
            time.sleep(pause)
            pause = min(0.05, 1.05 * pause)
        with self.files.open_input_file(place) as message:
            message.seek(start)
            return message.read(size)

    def hand_on(self, turn: int, state: object) -> None:
        """Leave ``state`` to the task whose turn it is next."""
        self._write(f"turn-{turn}", pickle.dumps(state))

    def take_over(self, turn: int) -> object:
        """What the task before handed on for ``turn``; only one task may take it."""
        state = pickle.loads(self._read(f"turn-{turn}"))
        self.files.delete_file(f"{self.path}/turn-{turn}")
        return state

    def _exchange(self, values: np.ndarray, start: int = 0, size: int | None = None) -> list[np.ndarray]:
        """The ``values`` that every task sends, or ``size`` of them, in order of tasks."""
        self._write(f"{self.step}-{self.task}", values.tobytes())
        length = None if size is None else 8 * size
        found = [np.frombuffer(self._read(f"{self.step}-{task}", 8 * start, length)) for task in range(self.tasks)]
        # All tasks have read a message once they have sent the next one.
        if self.step:
            self.files.delete_file(f"{self.path}/{self.step - 1}-{self.task}")
        self.step += 1
        return found

    def total(self, values: np.ndarray) -> np.ndarray:
        """The sum of all tasks' ``values``: each task adds up one part of them, and all take the parts from there."""
        flat = np.ascontiguousarray(values, np.float64).ravel()
        edges = [len(flat) * task // self.tasks for task in range(self.tasks + 1)]
        start, end = edges[self.task:self.task + 2]
        part = np.stack(self._exchange(flat, start, end - start)).sum(0)
        return np.concatenate(self._exchange(part)).reshape(values.shape)

    def by_part(self, values: np.ndarray, decide: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """``decide``'s row for each row of the tasks' summed ``values``: each task decides on a part, and all take the results."""
        flat = np.ascontiguousarray(values, np.float64).reshape(len(values), -1)
        start, end = (len(flat) * task // self.tasks for task in (self.task, self.task + 1))
        width = flat.shape[1]
        part = np.stack(self._exchange(flat.ravel(), start * width, (end - start) * width)).sum(0).reshape(-1, width)
        decided = self._exchange(decide(part).ravel() if len(part) else np.zeros(0))
        return np.concatenate(decided).reshape(len(flat), -1)


def task_count(df: DataFrame, rows: int) -> int:
    """Tasks that can run at once and have enough to do; more than one wherever possible."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    return max(1, min(slots, MOST_TASKS, max(2, math.ceil(rows / ROWS_PER_TASK))))


def train_together(train: DataFrame, label: str, id_col: str, features_col: str, tasks: int, schema: str,
                   step: Callable[[np.ndarray, np.ndarray, np.ndarray, Together], Iterator[pa.RecordBatch]]) -> DataFrame:
    """What ``step(ids, features, labels, together)`` yields in the first of ``tasks`` tasks; all of them run it.

    Rows are dealt out by id and ordered by it, so the same rows give the same result.
    """
    rows = train.select(F.xxhash64(col(id_col)).alias("id"), vector_to_array(F.col(features_col), "float32").alias("x"),
                        F.col(label).cast("double").alias("y")).where("y IS NOT NULL")

    folder = f"{checkpoint_dir(train.sparkSession)}/together"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b["id"].to_numpy(), b["x"].flatten().to_numpy(), b["y"].to_numpy()) for b in batches if len(b)]
        ids, x, y = map(np.concatenate, zip(*parts)) if parts else (np.zeros(0, np.int64), np.zeros(0, np.float32), np.zeros(0))
        together = Together(BarrierTaskContext.get(), folder)
        for result in step(ids, x.reshape(len(ids), -1) if len(ids) else x.reshape(0, 0), y, together):
            if together.task == 0:
                yield result

    return rows.repartition(tasks, "id").sortWithinPartitions("id").mapInArrow(run, schema, barrier=True)
