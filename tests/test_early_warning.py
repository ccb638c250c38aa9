"""Arrears histories, warnings and status moves against reference SQL and known outcomes."""

from __future__ import annotations

import pytest
from oracle import check

from riskfold.operators.evaluate import auc_value
from riskfold.plans import early_warning, migration, repayment


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_jobs_match_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    check(early_warning.arrears_training_table(spark, folder), folder, early_warning.ARREARS_TRAINING_TABLE_SQL,
          ["SK_ID_PREV", "MONTHS_BALANCE"])
    check(migration.status_migration(spark, folder), folder, migration.STATUS_MIGRATION_SQL, ["from_status", "to_status"])


def test_no_statuses(spark):
    empty = spark.createDataFrame([], "SK_ID_BUREAU long, MONTHS_BALANCE long, STATUS string")
    assert migration.status_moves(empty).count() == 0


def test_past_warnings_come_true(spark, data_dir):
    history = early_warning.arrears_training_table(spark, data_dir)
    warned = early_warning.warn(history, -6)
    outcome = history.where("MONTHS_BALANCE = -6").select("SK_ID_PREV", "falls_behind")
    scored = warned.join(outcome, "SK_ID_PREV").cache()
    assert scored.count() == outcome.count()
    assert auc_value(scored, "probability", "falls_behind") >= 0.55


def test_without_outcomes_the_chance_is_their_mean(spark):
    monthly = spark.createDataFrame([(1, 0, 0), (2, 0, 5)], "SK_ID_PREV long, MONTHS_BALANCE long, SK_DPD long")
    payments = spark.createDataFrame([], "SK_ID_PREV long, DAYS_ENTRY_PAYMENT double, DAYS_INSTALMENT double")
    history = early_warning.arrears_history(monthly, payments)
    assert [r["probability"] for r in early_warning.warn(history, 0).collect()] == [0.0, 0.0]


def test_longer_histories_are_spread_over_more_tasks(spark, small_dir, monkeypatch):
    monkeypatch.setattr(repayment, "ROWS_PER_TASK", 10_000)
    rows = sum(spark.read.parquet(f"{small_dir}/{t}.parquet").count()
               for t in ("pos_cash_balance", "credit_card_balance", "installments_payments"))
    assert early_warning.arrears_training_table(spark, small_dir).rdd.getNumPartitions() == -(-rows // 10_000)
