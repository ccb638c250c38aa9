"""A local Spark session for trying the jobs and for tests.

On a cluster, use the session the platform provides; the jobs only read
settings from it.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "riskfold", memory: str = "8g") -> SparkSession:
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    # Local runs only: fresh scratch folders stand in for the cluster's shared ones,
    # each only where the session names none.
    scratch = None
    if not spark.sparkContext.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
        else:
            scratch = tempfile.mkdtemp(prefix="riskfold-")
            spark.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    if not spark.conf.get("riskfold.tables.dir", None):
        scratch = scratch or tempfile.mkdtemp(prefix="riskfold-")
        spark.conf.set("riskfold.tables.dir", f"{scratch}/tables")
    return spark
