"""Per-loan statistics and earlier-loan roll-ups against reference SQL."""

from __future__ import annotations

import pytest
from oracle import check

from riskfold.plans import previous


@pytest.fixture(params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


CASES = [
    (previous.pos_loan_stats, previous.POS_LOAN_STATS_SQL, ["SK_ID_PREV"]),
    (previous.card_loan_stats, previous.CARD_LOAN_STATS_SQL, ["SK_ID_PREV"]),
    (previous.instalment_loan_stats, previous.INSTALMENT_LOAN_STATS_SQL, ["SK_ID_PREV"]),
    (previous.instalment_lateness, previous.INSTALMENT_LATENESS_SQL, ["SK_ID_PREV"]),
    (previous.pos_dpd_rollup, previous.POS_DPD_ROLLUP_SQL, ["SK_ID_CURR"]),
    (previous.instalment_rollup, previous.INSTALMENT_ROLLUP_SQL, ["SK_ID_CURR"]),
    (previous.previous_application_rollup, previous.PREVIOUS_APPLICATION_ROLLUP_SQL, ["SK_ID_CURR"]),
    (previous.loan_fill_rules, previous.LOAN_FILL_RULES_SQL, ["column_name"]),
    (previous.previous_rollup, previous.PREVIOUS_ROLLUP_SQL, ["SK_ID_CURR"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_previous_job_matches_sql(spark, tables, job, sql, keys):
    check(job(spark, tables), tables, sql, keys)


def test_previous_rollup_has_49_features(spark, small_dir):
    out = previous.previous_rollup(spark, small_dir)
    assert len(out.columns) == 50 and out.columns[0] == "SK_ID_CURR"


def test_unweighted_mean_of_loan_means(spark):
    # Made-up loans: three months of 0 on one loan and one month of 4 on another.
    from riskfold.operators.aggregate import aggregate_spec
    rows = [(1, 10, 0), (1, 10, 0), (1, 10, 0), (2, 10, 4)]
    hist = spark.createDataFrame(rows, "SK_ID_PREV long, SK_ID_CURR long, SK_DPD long")
    per_loan = aggregate_spec(hist, "SK_ID_PREV", [("SK_DPD", ["mean"])])
    owners = spark.createDataFrame([(1, 10), (2, 10)], "SK_ID_PREV long, SK_ID_CURR long")
    out = per_loan.join(owners, "SK_ID_PREV").groupBy("SK_ID_CURR").avg("SK_DPD_mean").first()[1]
    assert out == 2.0
