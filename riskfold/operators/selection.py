"""Feature ranking by forest importance and the three selection rules.

The forest is MLlib's, trained distributed over a single vector column;
importances (mean impurity decrease, normalised to sum 1) come back as one
small vector.  The ranked table has one row per feature, so ordering it in a
single window is cheap.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

IMPORTANCE_SCHEMA = "feature string, importance double"


def forest_importances(
    data: DataFrame,
    feature_names: list[str],
    label: str,
    trees: int = 100,
    max_depth: int = 10,
    seed: int = 42,
    features_col: str = "features",
    max_bins: int = 32,
) -> DataFrame:
    """``(feature, importance, rank, cumulative)`` from an unweighted Gini forest.

    ``rank`` is 1 for the most important, ties by name; ``cumulative`` is the
    running total in rank order.
    """
    forest = RandomForestClassifier(
        featuresCol=features_col, labelCol=label, numTrees=trees, maxDepth=max_depth, seed=seed,
        impurity="gini", maxBins=max_bins, featureSubsetStrategy="sqrt",
    )
    model = forest.fit(data.select(F.col(label).cast("double").alias(label), features_col))
    return rank_importances(data.sparkSession, feature_names, model.featureImportances.toArray().tolist())


def rank_importances(spark: SparkSession, names: list[str], importances: list[float]) -> DataFrame:
    rows = list(zip(names, [float(v) for v in importances]))
    table = spark.createDataFrame(rows, IMPORTANCE_SCHEMA)
    # One row per feature: a single ordered window is enough.
    order = Window.orderBy(F.desc("importance"), F.asc("feature"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return table.select(
        "feature", "importance", F.row_number().over(order).cast("int").alias("rank"),
        F.sum("importance").over(running).alias("cumulative"),
    )


def select_cumulative(ranked: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Features whose running total is at most the threshold; the one crossing it is left out."""
    return ranked.where(F.col("cumulative") <= F.lit(threshold))


def select_top_k(ranked: DataFrame, k: int = 6) -> DataFrame:
    return ranked.where(F.col("rank") <= F.lit(k))


def select_above(ranked: DataFrame, threshold: float = 0.005) -> DataFrame:
    """Features strictly above the importance threshold."""
    return ranked.where(F.col("importance") > F.lit(threshold))
