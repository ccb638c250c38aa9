"""Model jobs: fit on training applicants, score the applicants to score, compare on a holdout.

Inputs are the final train and score tables (``assemble``).  Linear models and
networks see features centred by the training mean and divided by the
training population deviation (a constant feature is only centred); tree
models see them unscaled.  Predictions are written as ``(SK_ID_CURR,
TARGET)`` result tables, replacing earlier ones.

Shape at scale: the assembled training table is written once and read back;
each iterative fit (L-BFGS, trees, boosting rounds, epochs) then scans that
table, never the joins behind it.  Only model parameters and d x d
statistics reach the Spark driver.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.functions.columns import col, safe_ratio
from riskfold.operators import models
from riskfold.operators.boosting import fit_boosted_trees, score_boosted_trees
from riskfold.operators.encode import Standardizer, assemble, fit_standardizer
from riskfold.operators.evaluate import auc_value, roc_auc
from riskfold.operators.forest import fit_forest
from riskfold.operators.reduce import cumulative, fit_components
from riskfold.operators.ranking import with_row_index
from riskfold.operators.sampling import holdout_split
from riskfold.plans.applications import KEY, LABEL, fit_application_cleaning, standardizer_columns
from riskfold.plans.assemble import ModelTables, model_tables, reusable_tables
from riskfold.presets import (
    BOOSTED_TREES,
    CREDIT_TABLES,
    EVALUATION_TABLE,
    HOLDOUT_FRACTION,
    MINIBATCH,
    NETWORK_ITERATIONS,
    NETWORK_LAYERS,
    PCA_VARIANCE,
    RANDOM_FOREST,
    SEED,
    SVD_COMPONENTS,
)
from riskfold.sources.sinks import input_signature, mark_complete, new_version, save_table, stored_for_inputs
from riskfold.sources.tables import read_table

MODELS = ("logistic", "logistic_pca", "logistic_svd", "random_forest", "boosted_trees", "neural_net",
          "neural_net_minibatch")
SCALED = {"logistic", "logistic_pca", "logistic_svd", "neural_net", "neural_net_minibatch"}


@dataclass
class Inputs:
    """Vector inputs of one fit: training rows, rows to score, feature names, scaler."""

    train: DataFrame
    test: DataFrame
    features: list[str]
    scaler: Standardizer | None

    @property
    def dimension(self) -> int:
        return len(self.features)


def vector_inputs(tables: ModelTables, scaled: bool) -> Inputs:
    keep_test = [c for c in (KEY, LABEL) if c in tables.test.columns]
    if scaled:
        scaler = fit_standardizer(tables.train, tables.features)
        exprs = [(c, scaler.expression(c)) for c in tables.features]
    else:
        scaler = None
        exprs = [(c, col(c).cast("double")) for c in tables.features]
    return Inputs(assemble(tables.train, exprs, [KEY, LABEL]), assemble(tables.test, exprs, keep_test),
                  tables.features, scaler)


def network_iterations(train: DataFrame, dimension: int) -> int:
    """The training length that ranks a fifth of the training applicants best, kept out of this trial fit."""
    split = holdout_split(train, KEY, HOLDOUT_FRACTION, SEED + 1)
    fit, judge = (split.where(F.col("part") == p).drop("part") for p in ("train", "holdout"))
    labels = judge.select(KEY, F.col(LABEL).alias("label"))
    networks = models.fit_networks(fit, LABEL, KEY, dimension, NETWORK_ITERATIONS, NETWORK_LAYERS, SEED)

    def quality(iterations: int) -> float:
        return auc_value(models.score_network(networks[iterations], judge, KEY).join(labels, KEY), "TARGET", "label") or 0.0

    return max(NETWORK_ITERATIONS, key=quality)


def fit_and_score(name: str, inputs: Inputs, progress: str | None = None) -> tuple[DataFrame, object]:
    """Fit model ``name`` on the training rows; return ``(SK_ID_CURR, TARGET)`` scores and the model.

    ``progress`` names where a long fit stores its finished rounds (boosting only).
    """
    train, test = inputs.train, inputs.test
    if name == "logistic":
        model = models.fit_logistic(train, LABEL)
        return models.score(model, test, KEY), model
    if name in ("logistic_pca", "logistic_svd"):
        if name == "logistic_pca":
            comps = fit_components(train, inputs.dimension)
            k = comps.count_for(PCA_VARIANCE)
        else:
            k = min(SVD_COMPONENTS, inputs.dimension)
            comps = fit_components(train, inputs.dimension, k=k)
        ptrain = comps.project(train, k, output_col="projected")
        ptest = comps.project(test, k, output_col="projected")
        model = models.fit_logistic(ptrain, LABEL, features_col="projected")
        return models.score(model, ptest, KEY, features_col="projected"), (comps, k, model)
    if name == "random_forest":
        model = fit_forest(train, LABEL, KEY, RANDOM_FOREST["trees"], RANDOM_FOREST["max_depth"], SEED, balanced=True)
        return score_boosted_trees(model, test, KEY), model
    if name == "boosted_trees":
        model = fit_boosted_trees(train, LABEL, KEY, BOOSTED_TREES["rounds"], BOOSTED_TREES["rate"], BOOSTED_TREES["max_depth"],
                                  BOOSTED_TREES["subsample"], BOOSTED_TREES["colsample"], SEED, progress=progress)
        return score_boosted_trees(model, test, KEY), model
    if name == "neural_net":
        length = network_iterations(train, inputs.dimension)
        net = models.fit_networks(train, LABEL, KEY, inputs.dimension, (length,), NETWORK_LAYERS, SEED)[length]
        return models.score_network(net, test, KEY), net
    if name == "neural_net_minibatch":
        net, losses = models.fit_minibatch_network(
            train, LABEL, inputs.dimension, NETWORK_LAYERS, MINIBATCH["epochs"], MINIBATCH["batch"],
            MINIBATCH["rate"], MINIBATCH["dropout"], SEED, id_col=KEY,
        )
        return models.score_network(net, test, KEY), (net, losses)
    raise ValueError(f"unknown model {name!r}")


def score_model(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Fit ``name`` on all training applicants and write one probability per applicant to score."""
    tables = reusable_tables(spark, tables_dir, "dataset", lambda: model_tables(spark, tables_dir))
    inputs = vector_inputs(tables, name in SCALED)
    scored, fitted = fit_and_score(name, inputs, progress_name(spark, tables_dir, name, "all"))
    if name == "logistic":
        root = new_version(spark, "models/logistic")
        save_logistic(spark, fitted, inputs, root)
        mark_complete(spark, root)
    if name == "neural_net_minibatch":
        record_losses(spark, fitted[1])
    return save_table(spark, scored, f"predictions_{name}")


def progress_name(spark: SparkSession, tables_dir: str, name: str, part: str,
                  inputs: tuple[str, ...] = CREDIT_TABLES) -> str:
    """The result under which a fit of ``name`` on these inputs stores what it has finished."""
    settings = json.dumps([name, part, BOOSTED_TREES, SEED], sort_keys=True)
    signature = input_signature(spark, tables_dir, inputs)
    key = hashlib.sha1((signature + settings).encode()).hexdigest()[:20]
    return f"models/{name}/{key}"


def save_logistic(spark: SparkSession, model, inputs: Inputs, root: str) -> None:
    """Keep the fitted model and its scaler (feature order, means, scales) below ``root`` for later scoring."""
    model.save(f"{root}/model")
    scaler = inputs.scaler
    rows = [(i, c, scaler.means.get(c) or 0.0, scaler.scale(c)) for i, c in enumerate(inputs.features)]
    spark.createDataFrame(rows, "position int, feature string, mean double, scale double").write.parquet(f"{root}/scaler")


def record_losses(spark: SparkSession, losses: list[float]) -> DataFrame:
    rows = [(i + 1, float(v)) for i, v in enumerate(losses)]
    return save_table(spark, spark.createDataFrame(rows, "epoch int, loss double"), "training_loss")


def score_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_model(spark, tables_dir, "logistic")


def score_logistic_pca(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_model(spark, tables_dir, "logistic_pca")


def score_logistic_svd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_model(spark, tables_dir, "logistic_svd")


def score_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_model(spark, tables_dir, "random_forest")


def score_boosting(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_model(spark, tables_dir, "boosted_trees")


def score_neural_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_model(spark, tables_dir, "neural_net")


def score_neural_net_minibatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_model(spark, tables_dir, "neural_net_minibatch")


def training_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss of each of the 20 epochs of the mini-batch network recipe, written as a table."""
    tables = reusable_tables(spark, tables_dir, "dataset", lambda: model_tables(spark, tables_dir))
    inputs = vector_inputs(tables, scaled=True)
    _, losses = models.fit_minibatch_network(
        inputs.train, LABEL, inputs.dimension, NETWORK_LAYERS, MINIBATCH["epochs"], MINIBATCH["batch"],
        MINIBATCH["rate"], MINIBATCH["dropout"], SEED, id_col=KEY,
    )
    return record_losses(spark, losses)


def compare_models(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = MODELS) -> DataFrame:
    """ROC AUC of every model on the public and the private evaluation set.

    Nothing is learned from the applicants of either set or from their histories.
    The models are fitted side by side, and each one's scores are kept when they
    are finished, so a stopped comparison goes on with the others.
    """
    sets = read_table(spark, tables_dir, EVALUATION_TABLE).where(F.col("EVAL_PART").isin("public", "private")).select(
        KEY, F.col("EVAL_PART").alias("eval_part")).distinct()
    applicants = read_table(spark, tables_dir, "application_train")
    inputs = (*CREDIT_TABLES, EVALUATION_TABLE)
    tables = reusable_tables(
        spark, tables_dir, "evaluation",
        lambda: model_tables(spark, tables_dir, applicants.join(sets, KEY, "left_anti"),
                             applicants.join(sets, KEY, "left_semi")), inputs)
    labels = tables.test.select(KEY, F.col(LABEL).alias("label")).join(sets, KEY)
    vectors = {scaled: vector_inputs(tables, scaled) for scaled in {name in SCALED for name in names}}

    def judged(name: str) -> DataFrame:
        progress = progress_name(spark, tables_dir, name, "evaluation", inputs)
        scores = stored_for_inputs(spark, f"evaluation_scores_{name}", progress.rsplit("/", 1)[1],
                                   lambda: {"scores": fit_and_score(name, vectors[name in SCALED], progress)[0]})["scores"]
        return scores.join(labels, KEY).withColumn("model", F.lit(name))

    # The fits need nothing of each other, and most have steps too small to keep all executors busy.
    with ThreadPoolExecutor(len(names)) as side_by_side:
        parts = list(side_by_side.map(judged, names))
    return roc_auc(reduce(DataFrame.unionByName, parts), "TARGET", "label", ["model", "eval_part"]).select(
        "model", "eval_part", F.col("rows_used").alias("holdout_rows"), "positives", "auc")


def bands(scored: DataFrame, score: str, label: str, count: int = 10) -> DataFrame:
    """Rows in ``count`` bands from the highest score to the lowest, with each band's defaults.

    Equal scores are ordered by applicant.  Band sizes differ by at most one,
    larger bands first; fewer rows than bands get a band each.
    """
    rows = scored.count()
    size, larger = max(1, rows // count), rows % count if rows > count else 0
    order = F.struct((-F.col(score)).alias("score"), F.col(KEY))
    numbered = with_row_index(scored.withColumn("order", order), "order", "i")
    # The first bands hold one row more than the others.
    ahead = larger * (size + 1)
    band = F.when(F.col("i") < ahead, F.floor(F.col("i") / (size + 1))).otherwise(
        larger + F.floor((F.col("i") - ahead) / size)) + 1
    per_band = numbered.groupBy(band.cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("applicants"), F.count_if(F.col(label) == 1).alias("defaults"),
        F.min(score).alias("min_score"), F.max(score).alias("max_score"))
    # Windows over one row per band.
    so_far = F.sum("defaults").over(Window.orderBy("band"))
    return per_band.select(
        "band", "applicants", "defaults", (F.col("defaults") / F.col("applicants")).alias("default_rate"),
        safe_ratio(so_far, F.sum("defaults").over(Window.partitionBy())).alias("captured"), "min_score", "max_score")


def score_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout applicants in ten bands from riskiest to safest, by a logistic model that never saw them."""
    tagged = holdout_split(read_table(spark, tables_dir, "application_train"), KEY, HOLDOUT_FRACTION, SEED)
    tables = reusable_tables(
        spark, tables_dir, "holdout",
        lambda: model_tables(spark, tables_dir, *[tagged.where(F.col("part") == p).drop("part") for p in ("train", "holdout")]))
    scored, _ = fit_and_score("logistic", vector_inputs(tables, scaled=True))
    labels = tables.test.select(KEY, F.col(LABEL).alias("label"))
    return bands(save_table(spark, scored, "holdout_scores").join(labels, KEY), "TARGET", "label")


# ---------------------------------------------------------------------------
# Reports on the standardised applicant matrix


def standardized_applicants(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str], Standardizer]:
    """Numeric applicant columns kept by cleaning, mean-filled, centred and scaled, as a vector."""
    train = read_table(spark, tables_dir, "application_train")
    cleaning = fit_application_cleaning(train)
    cols = standardizer_columns(train, cleaning)
    scaler = fit_standardizer(train, cols)
    data = assemble(train, [(c, scaler.expression(c)) for c in cols], [KEY, LABEL])
    return data, cols, scaler


def applicant_coefficients(spark: SparkSession, tables_dir: str) -> tuple[dict[str, float], float, Standardizer]:
    """Coefficient per standardised applicant column, intercept and scaler."""
    data, cols, scaler = standardized_applicants(spark, tables_dir)
    model = models.fit_logistic(data.where(F.col(LABEL).isNotNull()), LABEL, tol=1e-10)
    return dict(zip(cols, model.coefficients.toArray().tolist())), float(model.intercept), scaler


def logistic_regression_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    coefficients, intercept, _ = applicant_coefficients(spark, tables_dir)
    return spark.createDataFrame([*coefficients.items(), ("intercept", intercept)], "term string, coefficient double")


def explain_scores(spark: SparkSession, tables_dir: str, reasons: int = 3) -> DataFrame:
    """The columns that raise each applicant's predicted risk most; a missing value raises nothing."""
    coefficients, _, scaler = applicant_coefficients(spark, tables_dir)
    test = read_table(spark, tables_dir, "application_test")
    parts = F.array(*[
        F.struct((-w * (scaler.expression(c) if c in test.columns else F.lit(0.0))).alias("lowers"), F.lit(c).alias("feature"))
        for c, w in coefficients.items()])
    ranked = test.select(KEY, F.posexplode(F.slice(F.array_sort(parts), 1, reasons)).alias("position", "part"))
    return ranked.select(KEY, (F.col("position") + 1).alias("rank"), "part.feature",
                         (0.0 - F.col("part.lowers")).alias("contribution"))


def pca_by_variance(spark: SparkSession, tables_dir: str, variance: float = PCA_VARIANCE) -> DataFrame:
    data, cols, _ = standardized_applicants(spark, tables_dir)
    comps = fit_components(data, len(cols))
    m = comps.count_for(variance)
    running = cumulative(comps.ratios)
    rows = [(i + 1, r, running[i], i < m) for i, r in enumerate(comps.ratios)]
    return spark.createDataFrame(rows, "component int, explained_ratio double, cumulative_ratio double, kept boolean")


def truncated_svd(spark: SparkSession, tables_dir: str, k: int = SVD_COMPONENTS) -> DataFrame:
    """Top singular values: ``sqrt(n * lambda_i)``, the eigenvalues from the components' ratios.

    The eigenvalues sum to the trace of ``X'X / n``, measured exactly by one
    aggregate of the squared standardised values.
    """
    data, cols, scaler = standardized_applicants(spark, tables_dir)
    train = read_table(spark, tables_dir, "application_train")
    squares = [F.avg(scaler.expression(c) * scaler.expression(c)) for c in cols]
    row = train.agg(F.count(F.lit(1)).alias("n"), *[s.alias(f"s{i}") for i, s in enumerate(squares)]).first()
    n, trace = int(row["n"]), float(sum(row[f"s{i}"] or 0.0 for i in range(len(cols))))
    comps = fit_components(data, len(cols))
    top = comps.ratios[: min(k, len(cols))]
    rows = [(i + 1, float(np.sqrt(max(0.0, n * r * trace)))) for i, r in enumerate(top)]
    return spark.createDataFrame(rows, "component int, singular_value double")


# ---------------------------------------------------------------------------
# Prediction files

PREDICTION_SCHEMA = T.StructType([
    T.StructField("SK_ID_CURR", T.LongType(), True), T.StructField("TARGET", T.DoubleType(), True),
])


def predictions_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logistic predictions as a headed CSV file ``(SK_ID_CURR, TARGET)``, read back with types.

    This is the file form handed over for scoring outside Spark; reading it
    back checks the round trip.
    """
    from riskfold.sources.sinks import write_csv
    from riskfold.sources.tables import read_csv

    scored = score_logistic(spark, tables_dir)
    path = new_version(spark, "predictions_logistic_csv")
    write_csv(scored.select(col(KEY), F.col("TARGET").cast("double").alias("TARGET")), path)
    return read_csv(spark, path, schema=PREDICTION_SCHEMA)
