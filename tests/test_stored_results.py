"""Stored results follow their inputs, and tables are read as they are.

All rows are made up for these tests.
"""

from __future__ import annotations

import os
import shutil
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from riskfold.operators.encode import fit_standardizer
from riskfold.plans import applications, assemble, cleaning
from riskfold.sources import sinks
from riskfold.sources.tables import read_csv, read_table
from riskfold.streaming import lateness


def _replace(df, path: str) -> None:
    """Write ``df`` as the single file ``path``."""
    df.coalesce(1).write.mode("overwrite").parquet(f"{path}-new")
    part = next(f for f in os.listdir(f"{path}-new") if f.startswith("part-"))
    shutil.copyfile(f"{path}-new/{part}", path)


def _copy(source: str, folder, *tables: str) -> str:
    for t in tables:
        shutil.copyfile(f"{source}/{t}.parquet", f"{folder}/{t}.parquet")
    return str(folder)


def test_changed_input_gives_a_new_result_and_keeps_the_old(spark, tiny_dir, tmp_path):
    folder = _copy(tiny_dir, tmp_path, "pos_cash_balance")
    total = lambda df: df.agg(F.sum("SK_DPD")).first()[0]
    first = cleaning.clean_pos_cash_balance(spark, folder)
    before = total(first)
    raw = spark.read.parquet(f"{tiny_dir}/pos_cash_balance.parquet")
    _replace(raw.withColumn("SK_DPD", F.col("SK_DPD") + 1), f"{folder}/pos_cash_balance.parquet")
    assert total(cleaning.clean_pos_cash_balance(spark, folder)) == before + raw.count()
    assert total(first) == before


def test_interrupted_tables_are_written_anew(spark):
    path = sinks.new_version(spark, "interrupted/inputs-x")
    spark.range(99).write.parquet(f"{path}/part")
    stored = lambda n: sinks.stored_for_inputs(spark, "interrupted", "x", lambda: {"part": spark.range(n)})["part"].count()
    assert stored(3) == 3 and stored(4) == 3


def test_jobs_side_by_side_keep_their_files(spark):
    start = Barrier(2)

    def build(n: int):
        start.wait(60)
        return {"part": spark.range(n)}

    run = lambda n: sinks.stored_for_inputs(spark, "together", "x", lambda: build(n))["part"]
    with ThreadPoolExecutor(2) as pool:
        results = list(pool.map(run, (3, 5)))
    assert [r.count() for r in results] == [3, 5]
    assert sinks.stored_for_inputs(spark, "together", "x", dict)["part"].count() in (3, 5)


def test_changed_code_gives_new_results(tmp_path):
    (tmp_path / "a.py").write_text("x = 1")
    before = sinks.code_signature(tmp_path)
    sinks.code_signature.cache_clear()
    assert sinks.code_signature(tmp_path) == before
    (tmp_path / "a.py").write_text("x = 2")
    sinks.code_signature.cache_clear()
    assert sinks.code_signature(tmp_path) != before


def test_stream_starts_anew_when_a_known_file_changes(spark, tiny_dir, tmp_path):
    folder = _copy(tiny_dir, tmp_path, "installments_payments")
    paid = lambda: lateness.stream_instalment_lateness(spark, folder).agg(F.sum("amount_paid")).first()[0]
    before = paid()
    raw = spark.read.parquet(f"{tiny_dir}/installments_payments.parquet")
    _replace(raw.withColumn("AMT_PAYMENT", 2 * F.col("AMT_PAYMENT")), f"{folder}/installments_payments.parquet")
    assert paid() == pytest.approx(2 * before)


def test_tables_keep_unknown_columns_and_gain_none(spark, tiny_dir, tmp_path):
    train = spark.read.parquet(f"{tiny_dir}/application_train.parquet")
    _replace(train.withColumn("EXTRA", F.lit(1.5)).drop("AMT_ANNUITY"), f"{tmp_path}/application_train.parquet")
    columns = read_table(spark, str(tmp_path), "application_train").columns
    assert "EXTRA" in columns and "AMT_ANNUITY" not in columns


def test_column_absent_from_the_rows_to_score_is_zero(spark, tiny_dir, tmp_path):
    folder = _copy(tiny_dir, tmp_path, "application_train")
    test = spark.read.parquet(f"{tiny_dir}/application_test.parquet")
    _replace(test.drop("AMT_CREDIT"), f"{folder}/application_test.parquet")
    filled = cleaning.fill_test_with_train_stats(spark, folder)
    assert filled.agg(F.min("AMT_CREDIT"), F.max("AMT_CREDIT")).first() == (0, 0)


def test_csv_numbers_with_missing_tokens_stay_numbers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,x,s\n1,NA,a\nNA,2.5,NA\n3,4,b\n")
    df = read_csv(spark, str(tmp_path / "a.csv"))
    assert dict(df.dtypes) == {"n": "bigint", "x": "double", "s": "string"}
    assert [tuple(r) for r in df.collect()] == [(1, None, "a"), (None, 2.5, None), (3, 4.0, "b")]


def test_constant_column_with_gaps_has_scale_one(spark):
    df = spark.createDataFrame([(0.1 if i % 3 else None,) for i in range(100)], "x double")
    fitted = fit_standardizer(df, ["x"])
    assert fitted.stds["x"] == 0 and fitted.scale("x") == 1


def test_columns_without_values_are_ranked_too(spark, tiny_dir, tmp_path):
    train = spark.read.parquet(f"{tiny_dir}/application_train.parquet")
    _replace(train.withColumn("EMPTY", F.lit(None).cast("double")), f"{tmp_path}/application_train.parquet")
    row = applications.feature_auc(spark, str(tmp_path)).where("column_name = 'EMPTY'").first()
    assert (row["rows_used"], row["auc"]) == (0, None)


def test_missing_label_is_not_filled(spark):
    apps = spark.createDataFrame([(1, None, None)], "SK_ID_CURR long, TARGET int, x double")
    other = lambda c: spark.createDataFrame([(1, 2.0)], f"SK_ID_CURR long, {c} double")
    assert tuple(assemble.join_features(apps, other("b"), other("p")).first()) == (1, None, 0.0, 2.0, 2.0)
