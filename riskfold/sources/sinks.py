"""Result tables, CSV files, predictions and the checkpoint folder.

Result tables go under one root: the session setting ``riskfold.tables.dir``
when present, otherwise the session's warehouse folder.  On a cluster both
name shared storage, so any executor can read what another wrote.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold import presets
from riskfold.functions.columns import col

TABLES_DIR_SETTING = "riskfold.tables.dir"


def _tables_root(spark: SparkSession) -> str:
    root = spark.conf.get(TABLES_DIR_SETTING, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    """Location of the result table ``name``."""
    return f"{_tables_root(spark)}/{name}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none, a folder under the result-table root is
    registered, so lineage can still be cut on shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{_tables_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store the path names; other errors are raised."""
    place, store = _file(spark, path)
    return store.exists(place)


def _file(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def mark_complete(spark: SparkSession, path: str) -> None:
    """Commit a version: from now on readers find it."""
    place, store = _file(spark, f"{path}/_SUCCESS")
    store.create(place, True).close()


def new_version(spark: SparkSession, name: str) -> str:
    """A folder for one more version of the result ``name``, which no other job writes to."""
    return f"{output_path(spark, name)}/saved-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def versions(spark: SparkSession, name: str) -> list[str]:
    """Committed versions of the result ``name``, oldest first.

    All but the last are superseded.  They are kept, since a result returned
    earlier may still be read from one; a retention job may delete them.
    """
    root, store = _file(spark, output_path(spark, name))
    if not store.exists(root):
        return []
    found = sorted(f.getPath().toString() for f in store.listStatus(root) if f.getPath().getName().startswith("saved-"))
    return [v for v in found if exists(spark, f"{v}/_SUCCESS")]


def save_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as the current version of the result table ``name`` and read it back.

    A version is written once and never changed, so jobs may run side by side
    and earlier results stay readable.  Spark marks a table complete when all of
    it is written, which commits the version.  Reading back cuts the lineage.
    """
    path = new_version(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def saved_table(spark: SparkSession, name: str) -> DataFrame:
    """The current version of the result table ``name``."""
    return spark.read.parquet(versions(spark, name)[-1])


def input_files(spark: SparkSession, path: str) -> list[tuple[str, int, str]]:
    """Path, size and modification time of every file of a table; nothing in them is read."""
    files = spark.read.format("binaryFile").load(path).select(
        "path", "length", F.col("modificationTime").cast("string").alias("modified"))
    return sorted(tuple(r) for r in files.collect())


@cache
def code_signature(folder: Path = Path(__file__).parents[1]) -> str:
    """Fingerprint of a package's source files, or of the archive it is imported from."""
    files = sorted(folder.rglob("*.py")) or [p for p in folder.parents if p.is_file()]
    digest = hashlib.sha1()
    for f in files:
        digest.update(f"{f.name} {f.stat().st_size} ".encode() + f.read_bytes())
    return digest.hexdigest()


def input_signature(spark: SparkSession, tables_dir: str, names: tuple[str, ...]) -> str:
    """Fingerprint of everything a stored result depends on: its input files, the settings and the library's code."""
    settings = {k: repr(v) for k, v in vars(presets).items() if k.isupper()}
    files = [input_files(spark, f"{tables_dir.rstrip('/')}/{name}.parquet") for name in names]
    return hashlib.sha1(json.dumps([code_signature(), settings, files], sort_keys=True).encode()).hexdigest()


def stored_for_inputs(spark: SparkSession, name: str, signature: str,
                      build: Callable[[], dict[str, DataFrame]]) -> dict[str, DataFrame]:
    """The tables ``name`` made from inputs with this signature; built and stored together if there are none.

    Jobs that find none at the same time each build a version of their own;
    later ones read the first that was completed.
    """
    own = f"{name}/inputs-{signature}"
    path = next(iter(versions(spark, own)), None)
    if path is None:
        path, tables = new_version(spark, own), build()
        for part, df in tables.items():
            df.write.parquet(f"{path}/{part}")
        mark_complete(spark, path)
    root, store = _file(spark, path)
    parts = [f.getPath().getName() for f in store.listStatus(root) if f.isDirectory()]
    return {part: spark.read.parquet(f"{path}/{part}") for part in parts}


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV files in a new folder; padding, quotes, commas and line breaks survive reading them back."""
    has_text = any(isinstance(f.dataType, T.StringType) for f in df.schema.fields)
    df.write.option("header", True).option("escape", '"').option("quoteAll", has_text).option(
        "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def write_predictions(
    scored: DataFrame, path: str, id_col: str = "SK_ID_CURR", score_col: str = "TARGET"
) -> None:
    """One ``(id, probability)`` table per model, replacing earlier predictions."""
    scored.select(col(id_col), col(score_col).cast("double").alias("TARGET")).write.mode(
        "overwrite"
    ).parquet(path)


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove an intermediate table; only for folders that the calling function made itself in this run."""
    place, store = _file(spark, path)
    store.delete(place, True)
