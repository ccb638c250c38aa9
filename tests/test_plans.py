"""Plan shape: no Python in relational jobs, no cartesian products, pruned scans, stable results."""

from __future__ import annotations

import contextlib
import io
import threading

import pytest

from riskfold.plans import assemble, bureau, previous, profiling
from riskfold.sources.tables import read_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


RELATIONAL = [
    lambda s, d: bureau.build_bureau_features(read_table(s, d, "bureau"), read_table(s, d, "bureau_balance")),
    bureau.credit_status_table,
    previous.instalment_lateness,
    previous.pos_dpd_rollup,
    previous.instalment_rollup,
    profiling.applicant_history_counts,
    profiling.orphan_loans,
    profiling.missing_values,
]


@pytest.mark.parametrize("job", RELATIONAL)
def test_relational_plans_stay_in_the_jvm(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(previous.instalment_lateness(spark, small_dir))
    assert "ReadSchema: struct<SK_ID_PREV:bigint,DAYS_INSTALMENT:double,DAYS_ENTRY_PAYMENT:double,AMT_PAYMENT:double>" in plan \
        or ("NUM_INSTALMENT_VERSION" not in plan and "AMT_INSTALMENT:" not in plan)


def test_results_do_not_depend_on_shuffle_partitions(spark, odd_dir):
    def run():
        df = bureau.build_bureau_features(read_table(spark, odd_dir, "bureau"), read_table(spark, odd_dir, "bureau_balance"))
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())

    first = run()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second


def test_histories_and_applicant_features_are_built_side_by_side(spark, monkeypatch):
    class Met(Exception):
        pass

    both = threading.Barrier(2)

    def meet(*_):
        both.wait(timeout=10)
        raise Met

    monkeypatch.setattr(assemble, "history_features", meet)
    monkeypatch.setattr(assemble, "fit_selected_application_features", meet)
    applicants = spark.range(1).withColumnRenamed("id", "SK_ID_CURR")
    with pytest.raises(Met):
        assemble.model_tables(spark, "not read", applicants, applicants)
