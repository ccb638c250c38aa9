"""Exact ROC AUC as a distributed rank-sum.

AUC is the probability that a random positive scores above a random negative,
ties counting one half.  Rows are first reduced to one row per distinct score
with its positive and negative counts; a bucketed running total then gives,
for every score, the negatives ranked below it:

    AUC = sum_s pos(s) * (neg_below(s) + neg(s) / 2) / (P * N)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.functions.columns import col
from riskfold.operators.ranking import prefix_sums


def roc_auc(
    scored: DataFrame,
    score_col: str,
    label_col: str,
    part_cols: list[str] | None = None,
) -> DataFrame:
    """``(part..., rows_used, positives, auc)``; rows with a missing score or label are skipped.

    ``auc`` is null when one class is absent.
    """
    part_cols = list(part_cols or [])
    used = scored.where(col(score_col).isNotNull() & ~F.isnan(col(score_col).cast("double"))
                        & col(label_col).isNotNull())
    per_score = used.groupBy(*[col(p) for p in part_cols], col(score_col).cast("double").alias("__score")).agg(
        F.count_if(col(label_col) == 1).cast("double").alias("__pos"),
        F.count_if(col(label_col) != 1).cast("double").alias("__neg"),
    )
    ranked = prefix_sums(per_score, "__score", ["__neg"], part_cols)
    result = ranked.groupBy(*[col(p) for p in part_cols]).agg(
        F.sum(F.col("__pos") + F.col("__neg")).cast("long").alias("rows_used"),
        F.sum("__pos").cast("long").alias("positives"),
        F.sum("__neg").alias("__n"),
        F.sum(F.col("__pos") * (F.col("__neg_before") + 0.5 * F.col("__neg"))).alias("__pairs"),
    )
    return result.select(
        *[col(p) for p in part_cols],
        "rows_used",
        "positives",
        F.when((F.col("positives") > 0) & (F.col("__n") > 0),
               F.col("__pairs") / (F.col("positives") * F.col("__n"))).alias("auc"),
    )


def auc_value(scored: DataFrame, score_col: str, label_col: str) -> float | None:
    row = roc_auc(scored, score_col, label_col).first()
    return None if row is None else row["auc"]
