"""Cleaning jobs against reference SQL, and the exact median against NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from oracle import check, run_sql

from riskfold.operators.stats import column_modes, exact_medians
from riskfold.plans import cleaning


@pytest.fixture(params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


CASES = [
    (cleaning.mean_mode_fill_values, cleaning.MEAN_MODE_FILL_VALUES_SQL, ["table_name", "column_name"]),
    (cleaning.median_mode_fill_values, cleaning.MEDIAN_MODE_FILL_VALUES_SQL, ["table_name", "column_name"]),
    (cleaning.fill_test_with_train_stats, cleaning.FILL_TEST_WITH_TRAIN_STATS_SQL, ["SK_ID_CURR"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_cleaning_job_matches_sql(spark, tables, job, sql, keys):
    check(job(spark, tables), tables, sql, keys)


HISTORY_CASES = [
    (cleaning.clean_pos_cash_balance, cleaning.CLEAN_POS_CASH_BALANCE_SQL),
    (cleaning.clean_credit_card_balance, cleaning.CLEAN_CREDIT_CARD_BALANCE_SQL),
    (cleaning.clean_installments_payments, cleaning.CLEAN_INSTALLMENTS_PAYMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", HISTORY_CASES, ids=[c[0].__name__ for c in HISTORY_CASES])
def test_cleaned_history_matches_sql(spark, tables, job, sql):
    out = job(spark, tables)
    check(out, tables, sql, out.columns)


@pytest.mark.parametrize("limit", [5, 1_000_000])
def test_exact_median_matches_numpy(spark, limit):
    rng = np.random.default_rng(7)
    cols = {
        "spread": rng.normal(size=3001),
        "dups": rng.integers(0, 4, size=3001).astype(float),
        "even": np.append(rng.normal(size=2000), [np.nan] * 1001),
        "hot": np.where(rng.random(3001) < 0.4, 5.0, rng.normal(size=3001)),
    }
    rows = list(zip(*[[None if np.isnan(v) else float(v) for v in vals] for vals in cols.values()]))
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))
    got = exact_medians(df, list(cols), collect_limit=limit, accuracy=50)
    for c, vals in cols.items():
        assert got[c] == pytest.approx(float(np.nanmedian(vals)), rel=0, abs=1e-12), c


def test_exact_median_of_empty_column_is_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert exact_medians(df, ["x"]) == {"x": None}


def test_mode_ties_go_to_smallest(spark):
    # Made-up levels: two tied at two rows each, differing only by a trailing space.
    df = spark.createDataFrame([("b",), ("b ",), ("b ",), ("b",), ("a ",), (None,), (None,), (None,)], "s string")
    assert column_modes(df, ["s"]) == {"s": "b"}


def test_cleaned_history_keeps_every_row(spark, odd_dir):
    out = cleaning.clean_installments_payments(spark, odd_dir)
    n = run_sql(odd_dir, "SELECT count(*) AS n FROM installments_payments")["n"][0]
    assert out.count() == n


def test_sketch_quantiles_within_rank_error(spark, small_dir):
    out = cleaning.approx_payment_delay_quantiles(spark, small_dir).toPandas().sort_values("quantile")
    vals = run_sql(small_dir, "SELECT DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS d FROM installments_payments "
                   "WHERE NOT isnan(DAYS_ENTRY_PAYMENT) AND NOT isnan(DAYS_INSTALMENT)")["d"].dropna().sort_values().to_numpy()
    n = len(vals)
    for q, d in zip(out["quantile"], out["delay"]):
        lo = np.searchsorted(vals, d, "left")
        hi = np.searchsorted(vals, d, "right")
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
    assert list(out["delay"]) == sorted(out["delay"])


def test_sketch_medians_within_rank_error(spark, small_dir):
    out = cleaning.approx_history_medians(spark, small_dir).toPandas()
    assert len(out) > 0
    for _, r in out.iterrows():
        vals = run_sql(small_dir, f'SELECT "{r.column_name}"::DOUBLE AS v FROM {r.table_name}')["v"].dropna()
        vals = vals[~np.isnan(vals)].sort_values().to_numpy()
        n = len(vals)
        lo, hi = np.searchsorted(vals, r["median"], "left"), np.searchsorted(vals, r["median"], "right")
        assert lo - 0.01 * n <= 0.5 * n <= hi + 0.01 * n, (r.table_name, r.column_name)


def test_statistics_skip_nan_in_unnormalised_frames(spark):
    from riskfold.operators.stats import column_means
    # Made-up column holding NaN next to real values.
    df = spark.createDataFrame([(1.0,), (float("nan"),), (3.0,), (None,), (10.0,)], "x double")
    assert column_means(df, ["x"]) == {"x": pytest.approx(14.0 / 3)}
    assert exact_medians(df, ["x"]) == {"x": 3.0}
    assert exact_medians(df, ["x"], collect_limit=1, accuracy=50) == {"x": 3.0}
