"""Model jobs: optimum of the logistic fit, spectra against NumPy, and laws of the scores."""

from __future__ import annotations

import numpy as np
import pytest
from oracle import run_sql

from riskfold.operators.models import Network
from riskfold.plans import scoring


def _design(spark, tables_dir):
    data, cols, _ = scoring.standardized_applicants(spark, tables_dir)
    from pyspark.ml.functions import vector_to_array
    pdf = data.select("TARGET", vector_to_array("features").alias("x")).toPandas()
    return np.stack(pdf["x"].to_numpy()), pdf["TARGET"].to_numpy(dtype=float), cols


def _newton_logistic(x, y, c=1.0, steps=60):
    """Brute-force optimum of 0.5|w|^2 + C * sum(log-loss), intercept unpenalised."""
    n, d = x.shape
    a = np.hstack([x, np.ones((n, 1))])
    theta = np.zeros(d + 1)
    penalty = np.diag(np.r_[np.ones(d), 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-a @ theta))
        grad = penalty @ theta + c * a.T @ (p - y)
        hess = penalty + c * (a.T * (p * (1 - p))) @ a
        theta -= np.linalg.solve(hess + 1e-12 * np.eye(d + 1), grad)
    return theta


def test_logistic_coefficients_reach_the_optimum(spark, small_dir):
    x, y, cols = _design(spark, small_dir)
    expected = _newton_logistic(x, y)
    out = scoring.logistic_regression_coefficients(spark, small_dir).toPandas().set_index("term")["coefficient"]
    got = np.array([out[c] for c in cols] + [out["intercept"]])
    assert np.all(np.isclose(got, expected, rtol=1e-3, atol=1e-4)), np.max(np.abs(got - expected))


def test_pca_ratios_match_numpy(spark, small_dir):
    x, _, _ = _design(spark, small_dir)
    eig = np.sort(np.linalg.eigvalsh(x.T @ x / len(x)))[::-1]
    ratios = eig / eig.sum()
    out = scoring.pca_by_variance(spark, small_dir).toPandas().sort_values("component")
    assert np.allclose(out["explained_ratio"], ratios, rtol=1e-6, atol=1e-9)
    m = int(np.argmax(np.cumsum(ratios) > 0.95)) + 1
    assert out["kept"].tolist() == [i < m for i in range(len(ratios))]


def test_singular_values_match_numpy(spark, small_dir):
    x, _, _ = _design(spark, small_dir)
    sv = np.linalg.svd(x, compute_uv=False)
    out = scoring.truncated_svd(spark, small_dir).toPandas().sort_values("component")
    k = min(50, x.shape[1])
    assert len(out) == k
    assert np.allclose(out["singular_value"], sv[:k], rtol=1e-6, atol=1e-6)


@pytest.mark.parametrize("job", [scoring.score_logistic, scoring.score_random_forest, scoring.score_logistic_pca])
def test_scores_cover_every_applicant_to_score(spark, small_dir, job):
    out = job(spark, small_dir).toPandas()
    n_test = run_sql(small_dir, "SELECT count(*) AS n FROM application_test")["n"][0]
    assert len(out) == n_test and out["SK_ID_CURR"].is_unique
    assert ((out["TARGET"] >= 0) & (out["TARGET"] <= 1)).all()


def test_network_bytes_round_trip():
    net = Network.init(4, (3, 2), 42)
    back = Network.from_bytes(net.to_bytes())
    assert all(np.array_equal(a, b) for a, b in zip(net.params(), back.params()))


@pytest.mark.parametrize("name,floor", [("logistic", 0.62), ("random_forest", 0.62), ("boosted_trees", 0.62), ("neural_net", 0.6)])
def test_holdout_auc_reaches_its_floor(spark, data_dir, name, floor):
    out = scoring.compare_models(spark, data_dir, names=(name,)).toPandas()
    sets = run_sql(data_dir, f"SELECT EVAL_PART, count(*) AS n FROM '{data_dir}/evaluation_split.parquet' GROUP BY EVAL_PART")
    assert dict(zip(out["eval_part"], out["holdout_rows"])) == dict(zip(sets["EVAL_PART"], sets["n"]))
    assert (out["auc"] >= floor).all()


def test_predictions_csv_round_trip(spark, small_dir):
    from riskfold.sources.sinks import saved_table
    back = scoring.predictions_csv(spark, small_dir).toPandas().sort_values("SK_ID_CURR").reset_index(drop=True)
    stored = saved_table(spark, "predictions_logistic").toPandas()
    stored = stored.sort_values("SK_ID_CURR").reset_index(drop=True)
    assert back["SK_ID_CURR"].tolist() == stored["SK_ID_CURR"].tolist()
    assert np.allclose(back["TARGET"], stored["TARGET"], rtol=0, atol=1e-15)


def test_csv_reader_normalises_missing_tokens(spark, tmp_path):
    from riskfold.sources.tables import read_csv
    # Made-up rows: the usual missing-value tokens in a text and a number column.
    path = tmp_path / "t.csv"
    path.write_text("k,s,x\n1,NA,1.5\n2,,NaN\n3,a,\n4,N/A,2\n")
    out = read_csv(spark, str(path)).orderBy("k").toPandas()
    assert out["s"].isna().tolist() == [True, True, False, True]
    assert out["x"].isna().tolist() == [False, True, True, False]


def test_bands_are_consecutive_and_differ_by_at_most_one_row(spark):
    rows = [(i, float((i * 7) % 5) / 5, int(i % 4 == 0)) for i in range(23)]
    scored = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET double, label int")
    out = scoring.bands(scored, "TARGET", "label").orderBy("band").collect()
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    defaults = 0
    for band, chunk in zip(out, np.array_split(np.array(ordered), 10)):
        defaults += chunk[:, 2].sum()
        assert (band.applicants, band.defaults) == (len(chunk), chunk[:, 2].sum())
        assert (band.min_score, band.max_score) == (chunk[:, 1].min(), chunk[:, 1].max())
        assert band.captured == pytest.approx(defaults / 6)
    assert scoring.bands(scored.limit(3), "TARGET", "label").count() == 3
    assert scoring.bands(scored.limit(0), "TARGET", "label").count() == 0


def test_score_bands_put_most_defaults_in_the_riskier_half(spark, data_dir):
    out = scoring.score_bands(spark, data_dir).toPandas().set_index("band")
    assert out.loc[5, "captured"] >= 0.6


def test_reasons_are_the_largest_contributions(spark, small_dir):
    out = scoring.explain_scores(spark, small_dir).toPandas()
    weights = scoring.logistic_regression_coefficients(spark, small_dir).toPandas().set_index("term")["coefficient"]
    from riskfold.plans.applications import standardize_stats
    stats = standardize_stats(spark, small_dir).toPandas().set_index("column_name")
    test = run_sql(small_dir, "SELECT * FROM application_test").set_index("SK_ID_CURR")
    parts = ((test[stats.index] - stats["mean"]) / stats["scale"]).astype(float).fillna(0.0) * weights[stats.index]
    best = np.sort(parts.to_numpy(), axis=1)[:, ::-1][:, :3]
    got = out.pivot(index="SK_ID_CURR", columns="rank", values="contribution").loc[parts.index]
    assert np.allclose(got.to_numpy(), best, atol=1e-6)
    assert not out.duplicated(["SK_ID_CURR", "feature"]).any()


def test_evaluation_applicants_teach_nothing(spark, small_dir):
    """Other histories of the applicants set aside leave all features of the others as they are."""
    from riskfold.operators.stats import column_means
    from riskfold.plans.bureau import BUREAU_FILL_COLUMNS, bureau_features
    from riskfold.plans.cleaning import cleaned_history
    from riskfold.sources.tables import read_table
    learners = read_table(spark, small_dir, "application_train").where("SK_ID_CURR % 2 = 0").select("SK_ID_CURR")
    own = read_table(spark, small_dir, "bureau").join(learners, "SK_ID_CURR", "left_semi")
    mean = column_means(own, BUREAU_FILL_COLUMNS)["DAYS_CREDIT_ENDDATE"]
    gaps = read_table(spark, small_dir, "bureau").groupBy("SK_ID_CURR").agg({"DAYS_CREDIT_ENDDATE": "count"}).where(
        "`count(DAYS_CREDIT_ENDDATE)` = 0")
    filled = bureau_features(spark, small_dir, learners).join(gaps, "SK_ID_CURR", "left_semi").toPandas()
    assert len(filled) and np.allclose(filled["DAYS_CREDIT_ENDDATE"], mean)
    payments = read_table(spark, small_dir, "installments_payments")
    median = payments.join(learners, "SK_ID_CURR", "left_semi").selectExpr("median(AMT_PAYMENT)").first()[0]
    unpaid = cleaned_history(spark, small_dir, "installments_payments", learners).subtract(payments).toPandas()
    assert len(unpaid) and np.allclose(unpaid["AMT_PAYMENT"], median)
