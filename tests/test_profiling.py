"""Profiling and key-audit jobs against reference SQL."""

from __future__ import annotations

import pytest
from oracle import check, run_sql

from riskfold.plans import profiling


@pytest.fixture(params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


CASES = [
    (profiling.column_summary, profiling.COLUMN_SUMMARY_SQL, ["column_name"]),
    (profiling.missing_values, profiling.MISSING_VALUES_SQL, ["table_name", "column_name"]),
    (profiling.missing_report, profiling.MISSING_REPORT_SQL, ["column_name"]),
    (profiling.total_missing, profiling.TOTAL_MISSING_SQL, ["table_name"]),
    (profiling.sparse_columns, profiling.SPARSE_COLUMNS_SQL, ["table_name", "column_name"]),
    (profiling.class_distribution, profiling.CLASS_DISTRIBUTION_SQL, ["TARGET"]),
    (profiling.cardinalities, profiling.CARDINALITIES_SQL, ["table_name", "column_name"]),
    (profiling.preview_bureau, profiling.PREVIEW_BUREAU_SQL, ["SK_ID_BUREAU"]),
    (profiling.key_coverage, profiling.KEY_COVERAGE_SQL, ["child_table", "parent_table", "direction"]),
    (profiling.applicant_history_counts, profiling.APPLICANT_HISTORY_COUNTS_SQL, ["SK_ID_CURR"]),
    (profiling.complete_case_applicants, profiling.COMPLETE_CASE_APPLICANTS_SQL, ["SK_ID_CURR"]),
    (profiling.orphan_loans, profiling.ORPHAN_LOANS_SQL, ["SK_ID_PREV"]),
    (profiling.history_validation_report, profiling.HISTORY_VALIDATION_SQL, ["table_name", "check_name"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_job_matches_sql(spark, tables, job, sql, keys):
    check(job(spark, tables), tables, sql, keys)


def test_missing_report_ranks_are_dense(spark, small_dir):
    out = profiling.missing_report(spark, small_dir).toPandas()
    assert sorted(out["rank"]) == list(range(1, len(out) + 1))


def test_approx_distinct_within_five_percent(spark, small_dir):
    out = profiling.approx_distinct_applicants(spark, small_dir).toPandas().set_index("table_name")
    for t in out.index:
        exact = run_sql(small_dir, f"SELECT count(DISTINCT SK_ID_CURR) AS n FROM {t}")["n"][0]
        assert abs(out.loc[t, "distinct_applicants"] - exact) <= 0.05 * exact


def test_validation_writes_quarantine(spark, odd_dir):
    profiling.history_validation_report(spark, odd_dir).collect()
    from riskfold.sources.sinks import saved_table
    q = saved_table(spark, "quarantine/bureau_balance")
    assert {"check_name", "copies"} <= set(q.columns)
    assert q.count() > 0
