"""Applicant-table jobs: reference SQL where the result is exact, laws where it is not."""

from __future__ import annotations

import pytest
from oracle import check, run_sql

from riskfold.operators.evaluate import auc_value
from riskfold.operators.sampling import class_quotas
from riskfold.plans import applications as A


@pytest.fixture(params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


CASES = [
    (A.one_hot_levels, A.ONE_HOT_LEVELS_SQL, ["column_name", "level"]),
    (A.label_encode_organization, A.LABEL_ENCODE_ORGANIZATION_SQL, ["level"]),
    (A.standardize_stats, A.STANDARDIZE_STATS_SQL, ["column_name"]),
    (A.row_index_test_applicants, A.ROW_INDEX_TEST_APPLICANTS_SQL, ["SK_ID_CURR"]),
    (A.feature_auc, A.FEATURE_AUC_SQL, ["column_name"]),
    (A.balanced_weights, A.BALANCED_WEIGHTS_SQL, ["TARGET"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_application_job_matches_sql(spark, tables, job, sql, keys):
    check(job(spark, tables), tables, sql, keys)


def test_auc_with_ties_counts_half(spark):
    # Made-up scores: labels 0, 0, 1, 1 with values 0.1, 0.5, 0.5, 0.9.
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "y int, s double")
    assert auc_value(df, "s", "y") == pytest.approx(0.875)


def test_row_index_spans_buckets(spark):
    from riskfold.operators.ranking import with_row_index
    df = spark.range(0, 5000).selectExpr("id * 7 % 5003 AS k")
    out = with_row_index(df, "k", buckets=7).toPandas().sort_values("k")
    assert out["row_index"].tolist() == list(range(5000))


def test_holdout_split_is_by_key(spark, small_dir):
    a = A.holdout_split(spark, small_dir).toPandas().set_index("SK_ID_CURR")["part"]
    b = A.holdout_split(spark, small_dir).repartition(3).toPandas().set_index("SK_ID_CURR")["part"]
    assert (a.sort_index() == b.sort_index()).all()
    assert set(a) <= {"train", "holdout"}


def test_holdout_share_on_many_keys(spark):
    from riskfold.operators.sampling import holdout_split
    out = holdout_split(spark.range(0, 60000).withColumnRenamed("id", "k"), "k").groupBy("part").count().toPandas()
    share = out.set_index("part")["count"]["holdout"] / 60000
    assert 0.19 <= share <= 0.21


def test_class_quotas_stay_within_one():
    q = class_quotas({0: 5731, 1: 506}, 0.2)
    assert q[0] in (1146, 1147) and q[1] in (101, 102)
    assert abs(sum(q.values()) - 0.2 * 6237) <= 1


def test_forest_importances_laws(spark, small_dir):
    out = A.forest_importances(spark, small_dir).toPandas().sort_values("rank")
    assert (out["importance"] >= 0).all()
    assert out["importance"].sum() == pytest.approx(1.0, abs=1e-9)
    assert out["cumulative"].iloc[-1] == pytest.approx(1.0, abs=1e-9)
    assert out["rank"].tolist() == list(range(1, len(out) + 1))
    assert not {"SK_ID_CURR", "TARGET"} & set(out["feature"])
    kept = A.select_cumulative(spark, small_dir).toPandas()
    assert (kept["cumulative"] <= 0.8).all()
    assert sorted(kept["rank"]) == list(range(1, len(kept) + 1))


def test_application_features_same_columns_for_train_and_test(spark, small_dir):
    out = A.application_features(spark, small_dir)
    pdf = out.toPandas()
    n_train = run_sql(small_dir, "SELECT count(*) AS n FROM application_train")["n"][0]
    n_test = run_sql(small_dir, "SELECT count(*) AS n FROM application_test")["n"][0]
    assert (pdf["part"] == "train").sum() == n_train and (pdf["part"] == "test").sum() == n_test
    features = [c for c in pdf.columns if c not in ("SK_ID_CURR", "TARGET", "part")]
    assert features and pdf[features].notna().all().all()


def test_drift_matches_counts_by_hand(spark, tables):
    import numpy as np
    import pandas as pd
    train, test = (pd.read_parquet(f"{tables}/{t}.parquet") for t in ("application_train", "application_test"))
    out = A.feature_drift(spark, tables).toPandas().set_index("column_name")
    assert set(out.index) == set(train.columns) - {"SK_ID_CURR", "TARGET"}
    for c in out.index:
        if pd.api.types.is_numeric_dtype(train[c]):
            known = np.sort(train[c].dropna().to_numpy(dtype=float))
            cuts = sorted({known[-(-k * len(known) // 10) - 1] for k in range(1, 10)}) if len(known) else []
            group = lambda v: np.where(v.isna(), -1, np.searchsorted(cuts, v.to_numpy(dtype=float)))
        else:
            group = lambda v: v.where(v.notna(), "(missing)").to_numpy()
        p, q = (pd.Series(group(t[c])).value_counts(normalize=True) for t in (train, test))
        both = pd.concat([p, q], axis=1).fillna(0).clip(lower=0.0001).to_numpy()
        assert out.loc[c, "groups"] == len(both), c
        assert np.isclose(out.loc[c, "psi"], ((both[:, 1] - both[:, 0]) * np.log(both[:, 1] / both[:, 0])).sum()), c


def test_equal_tables_do_not_drift(spark, tiny_dir):
    train = A.read_table(spark, tiny_dir, "application_train")
    assert A.drift(train, train, train.columns).where("psi != 0").count() == 0
