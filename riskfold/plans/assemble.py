"""Final train and score tables: selected application features plus history features.

Application features (cleaned, encoded, forest-selected on training rows) are
left-joined with the eight bureau features and the 49 earlier-loan features
per applicant; every applicant is kept and gaps become 0.  A name present on
both sides of a join is suffixed ``_x`` (left) and ``_y`` (right).  The
complete-case variant keeps only applicants present in all three and fills
nothing.

Shape at scale: all three inputs are one row per applicant, so the joins are
one-to-one on the applicant key; the two history feature tables are written
once and read back, so each is computed a single time however many models
consume it.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.functions.columns import col
from riskfold.operators.joins import fill_numeric, join_suffixed
from riskfold.plans import bureau as bureau_jobs
from riskfold.plans import previous as previous_jobs
from riskfold.plans.applications import KEY, LABEL, fit_selected_application_features
from riskfold.presets import CREDIT_TABLES
from riskfold.sources.sinks import input_signature, save_table, stored_for_inputs
from riskfold.sources.tables import read_table


@dataclass
class ModelTables:
    """Wide training and scoring tables and the feature columns they share."""

    train: DataFrame
    test: DataFrame
    features: list[str]


def history_features(spark: SparkSession, tables_dir: str, learners: DataFrame | None = None
                     ) -> tuple[DataFrame, DataFrame]:
    """The bureau and earlier-loan feature tables (each written and read back)."""
    return (bureau_jobs.bureau_features(spark, tables_dir, learners),
            previous_jobs.previous_rollup(spark, tables_dir, learners))


def join_features(apps: DataFrame, bureau_feats: DataFrame, previous_feats: DataFrame, how: str = "left",
                  fill: bool = True) -> DataFrame:
    out = join_suffixed(apps, bureau_feats, KEY, how)
    out = join_suffixed(out, previous_feats, KEY, how)
    return fill_numeric(out, 0, [c for c in out.columns if c not in (KEY, LABEL)]) if fill else out


def model_tables(spark: SparkSession, tables_dir: str, train_apps: DataFrame | None = None,
                 test_apps: DataFrame | None = None) -> ModelTables:
    """Train and score tables with all features filled; everything learned from ``train_apps`` and their histories only.

    By default the training applicants are all of application_train and the
    applicants to score are application_test.  The label of ``test_apps``, if
    it has one, rides along but informs nothing.
    """
    learners = None if train_apps is None else train_apps.select(KEY)
    train_apps = read_table(spark, tables_dir, "application_train") if train_apps is None else train_apps
    test_apps = read_table(spark, tables_dir, "application_test") if test_apps is None else test_apps
    # Neither needs the other, and the applicant table is too small to keep all cores busy.
    with ThreadPoolExecutor(1) as side_by_side:
        histories = side_by_side.submit(history_features, spark, tables_dir, learners)
        chosen = fit_selected_application_features(train_apps)
        bureau_feats, previous_feats = histories.result()
    train = join_features(chosen.frame(train_apps, [KEY, LABEL]), bureau_feats, previous_feats)
    test_keep = [KEY, LABEL] if LABEL in test_apps.columns else [KEY]
    test = join_features(chosen.frame(test_apps, test_keep), bureau_feats, previous_feats)
    features = [c for c in train.columns if c not in (KEY, LABEL)]
    return ModelTables(train=train, test=test.select(*[col(c) for c in test_keep + features]), features=features)


def stored_tables(spark: SparkSession, tables: ModelTables, prefix: str) -> ModelTables:
    """Write the wide tables once, so fits scan stored rows instead of recomputing joins."""
    return ModelTables(
        train=save_table(spark, tables.train, f"{prefix}_train"),
        test=save_table(spark, tables.test, f"{prefix}_test"),
        features=tables.features,
    )


def reusable_tables(spark: SparkSession, tables_dir: str, prefix: str, make: Callable[[], ModelTables],
                    inputs: tuple[str, ...] = CREDIT_TABLES) -> ModelTables:
    """Stored model tables for these inputs: read back when their signature matches, else built and stored."""
    def build() -> dict[str, DataFrame]:
        tables = make()
        return {"train": tables.train, "test": tables.test}

    parts = stored_for_inputs(spark, prefix, input_signature(spark, tables_dir, inputs), build)
    return ModelTables(parts["train"], parts["test"], [c for c in parts["train"].columns if c not in (KEY, LABEL)])


def assemble_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final train and test tables, stored together as ``dataset``.

    Returns both, tagged by ``part``; the scoring rows have a null TARGET.
    The scoring jobs read the same stored tables while the inputs are unchanged.
    """
    tables = reusable_tables(spark, tables_dir, "dataset", lambda: model_tables(spark, tables_dir))
    return tables.train.withColumn("part", F.lit("train")).unionByName(
        tables.test.withColumn("part", F.lit("test")), allowMissingColumns=True
    )


def assemble_complete_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows of applicants present in the application, bureau and earlier-loan features."""
    train_apps = read_table(spark, tables_dir, "application_train")
    chosen = fit_selected_application_features(train_apps)
    bureau_feats, previous_feats = history_features(spark, tables_dir)
    out = join_features(chosen.frame(train_apps, [KEY, LABEL]), bureau_feats, previous_feats, how="inner", fill=False)
    return save_table(spark, out, "application_train_complete_cases")
