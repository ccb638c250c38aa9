"""Scoring applications as they arrive, with a saved model and saved feature state.

The logistic model is fitted once on the training applicants (as the batch
scoring job does) and saved with its scaler and the fitted application
feature state.  Applications to score are then read as a file stream; each
micro-batch rebuilds their features from the saved state and the stored
bureau and earlier-loan feature tables, scores them with the loaded model
and writes its scores under its batch number, so a replayed batch replaces
its own output and no applicant is scored twice or skipped.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.functions.columns import col
from riskfold.operators.encode import assemble
from riskfold.operators.models import positive_probability
from riskfold.plans.applications import (
    KEY,
    fit_selected_application_features,
    selected_features_from_json,
    selected_features_to_json,
)
from riskfold.plans.assemble import ModelTables, history_features, join_features, stored_tables
from riskfold.plans.scoring import save_logistic, vector_inputs
from riskfold.operators.models import fit_logistic
from riskfold.presets import CREDIT_TABLES
from riskfold.sources.sinks import input_signature, mark_complete, new_version, versions
from riskfold.sources.tables import read_table
from riskfold.streaming.changes import arrivals, current, source_path, stream_locations, write_version

LABEL = "TARGET"
TRAINING_TABLES = tuple(t for t in CREDIT_TABLES if t != "application_test")


def fit_and_save(spark: SparkSession, tables_dir: str) -> str:
    """Fit the logistic model on all training applicants, once for these inputs.

    Model, scaler, encoding and history features are kept together as one version.
    """
    name = f"models/stream_logistic/{input_signature(spark, tables_dir, TRAINING_TABLES)}"
    known = versions(spark, name)
    if known:
        return known[0]
    root = new_version(spark, name)
    train_apps = read_table(spark, tables_dir, "application_train")
    test_apps = read_table(spark, tables_dir, "application_test")
    chosen = fit_selected_application_features(train_apps)
    bureau_feats, previous_feats = history_features(spark, tables_dir)
    train = join_features(chosen.frame(train_apps, [KEY, LABEL]), bureau_feats, previous_feats)
    test = join_features(chosen.frame(test_apps, [KEY]), bureau_feats, previous_feats)
    features = [c for c in train.columns if c not in (KEY, LABEL)]
    tables = stored_tables(spark, ModelTables(train, test.select(KEY, *features), features), "stream_model")
    inputs = vector_inputs(tables, scaled=True)
    model = fit_logistic(inputs.train, LABEL)
    save_logistic(spark, model, inputs, root)
    bureau_feats.write.parquet(f"{root}/bureau_features")
    previous_feats.write.parquet(f"{root}/previous_features")
    spark.createDataFrame([(selected_features_to_json(chosen),)], "state string").write.parquet(
        f"{root}/application_state")
    mark_complete(spark, root)
    return root


class SavedScorer:
    """Loaded model, scaler and feature state; scores a DataFrame of applications."""

    def __init__(self, spark: SparkSession, root: str):
        self.model = LogisticRegressionModel.load(f"{root}/model")
        scaler = spark.read.parquet(f"{root}/scaler").orderBy("position").collect()
        self.features = [(r["feature"], r["mean"], r["scale"]) for r in scaler]
        self.chosen = selected_features_from_json(spark.read.parquet(f"{root}/application_state").first()["state"])
        self.bureau = spark.read.parquet(f"{root}/bureau_features")
        self.previous = spark.read.parquet(f"{root}/previous_features")

    def score(self, applications: DataFrame) -> DataFrame:
        wide = join_features(self.chosen.frame(applications, [KEY]), self.bureau, self.previous)
        exprs = [(c, (F.coalesce(col(c).cast("double"), F.lit(m)) - F.lit(m)) / F.lit(s)) for c, m, s in self.features]
        data = assemble(wide, exprs, [KEY])
        return self.model.transform(data).select(KEY, positive_probability().alias("TARGET"))


def run_scoring_stream(spark: SparkSession, root: str, source: str, table: str, checkpoint: str,
                       files_per_batch: int | None = 1, timeout: float | None = None) -> None:
    scorer = SavedScorer(spark, root)
    applications = arrivals(spark, "application_test", source, files_per_batch)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_version(scorer.score(batch), table, batch_id)

    q = (applications.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination(timeout)


def stream_score_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fit_and_save(spark, tables_dir)
    source = source_path(tables_dir, "application_test")
    table, checkpoint = stream_locations(spark, "score_applications", source, model=root)
    run_scoring_stream(spark, root, source, table, checkpoint, files_per_batch=None)
    return current(spark, table, KEY)


def batch_scores(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """What the saved model gives every application_test applicant in one batch run."""
    return SavedScorer(spark, root).score(read_table(spark, tables_dir, "application_test"))
