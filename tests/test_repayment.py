"""Repayment jobs against reference SQL and small built cases."""

from __future__ import annotations

import pytest
from oracle import check

from riskfold.plans import repayment

CASES = [
    (repayment.reconcile_instalments, repayment.RECONCILE_INSTALMENTS_SQL, repayment.INSTALMENT_KEY),
    (repayment.first_arrears_curve, repayment.FIRST_ARREARS_CURVE_SQL, ["NAME_CONTRACT_TYPE", "month"]),
    (repayment.recent_repayment_features, repayment.RECENT_REPAYMENT_FEATURES_SQL, ["SK_ID_CURR"]),
]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_repayment_job_matches_sql(spark, request, tables, job, sql, keys):
    folder = request.getfixturevalue(tables)
    check(job(spark, folder), folder, sql, keys)


def test_an_instalment_paid_in_parts_is_settled_by_the_last_part(spark):
    rows = [(1, 1, 1, -50.0, -52.0, 100.0, 60.0), (1, 1, 1, -50.0, -45.0, 100.0, 40.0),
            (1, 1, 1, -50.0, -45.0, 100.0, 40.0), (1, 1, 2, -20.0, None, 100.0, None)]
    payments = spark.createDataFrame(rows, "SK_ID_PREV long, NUM_INSTALMENT_VERSION long, NUM_INSTALMENT_NUMBER long, "
                                           "DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double")
    first, second = repayment.reconcile(payments).orderBy("NUM_INSTALMENT_NUMBER").collect()
    assert tuple(first)[5:] == (2, 100.0, 0.0, -45.0, 5.0)
    assert tuple(second)[5:] == (0, 0.0, 100.0, None, None)


def test_payments_are_shuffled_once(spark, small_dir):
    plan = repayment.reconcile_instalments(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == plan.count("Exchange ") == 1


def test_more_payments_are_spread_over_more_tasks(spark, small_dir, monkeypatch):
    monkeypatch.setattr(repayment, "ROWS_PER_TASK", 1000)
    payments = spark.read.parquet(f"{small_dir}/installments_payments.parquet")
    assert repayment.reconcile(payments).rdd.getNumPartitions() == -(-payments.count() // 1000)
