"""Streaming jobs: final state equals the batch result across batches, restarts and late files."""

from __future__ import annotations

import tempfile

import pytest
from oracle import assert_matches
from riskfold.plans import previous
from riskfold.sources.tables import read_table
from riskfold.streaming import lateness


def _split(df, folder: str, parts: int, offset: int = 0) -> None:
    """Write ``df`` as ``parts`` files into ``folder``, one write per file so arrival order is fixed."""
    import pyspark.sql.functions as F

    tagged = df.withColumn("__part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        tagged.where(F.col("__part") == i).drop("__part").coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="riskfold-stream-")


def test_lateness_stream_equals_batch_after_restart(spark, odd_dir, scratch):
    raw = read_table(spark, odd_dir, "installments_payments", keep_nan=True)
    first, rest = raw.randomSplit([0.5, 0.5], seed=1)
    source, table, cp = f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp"
    _split(first, source, 3)
    lateness.run_lateness_stream(spark, source, table, cp)
    _split(rest, source, 2)
    lateness.run_lateness_stream(spark, source, table, cp)
    lateness.run_lateness_stream(spark, source, table, cp)
    got = lateness.lateness_table(spark, table).toPandas()
    expected = previous.instalment_lateness(spark, odd_dir).toPandas()
    assert_matches(got, expected, ["SK_ID_PREV"])


def _versions(df) -> set[str]:
    """Change-table versions behind ``df``, one for each batch written."""
    return {f.rpartition("version=")[2].partition("/")[0] for f in df.inputFiles()}


def test_small_files_of_payments_share_a_batch(spark, odd_dir, scratch):
    _split(read_table(spark, odd_dir, "installments_payments", keep_nan=True), f"{scratch}/installments_payments.parquet", 4)
    got = lateness.stream_instalment_lateness(spark, scratch)
    assert len(_versions(got)) == 1
    assert_matches(got.toPandas(), previous.instalment_lateness(spark, odd_dir).toPandas(), ["SK_ID_PREV"])
