"""Bureau jobs against reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest
from oracle import check

from riskfold.plans import bureau


@pytest.fixture(params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_bureau_features_match_sql(spark, tables):
    out = check(bureau.bureau_features(spark, tables), tables, bureau.BUREAU_FEATURES_SQL, ["SK_ID_CURR"])
    assert out["SK_ID_CURR"].is_unique


def test_status_severity_match_sql(spark, tables):
    check(bureau.status_severity_table(spark, tables), tables, bureau.STATUS_SEVERITY_SQL, ["STATUS"])


def test_credit_status_match_sql(spark, tables):
    check(bureau.credit_status_table(spark, tables), tables, bureau.CREDIT_STATUS_SQL, ["SK_ID_BUREAU"])


def test_attach_label_match_sql(spark, tables):
    check(bureau.attach_label_bureau(spark, tables), tables, bureau.ATTACH_LABEL_BUREAU_SQL, ["SK_ID_BUREAU"])


def test_monthly_delinquency_trend_matches_sql(spark, tables):
    check(bureau.monthly_delinquency_trend(spark, tables), tables, bureau.MONTHLY_DELINQUENCY_TREND_SQL,
          ["MONTHS_BALANCE"])
