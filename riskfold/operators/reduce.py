"""Principal components and truncated singular values of a standardised matrix.

MLlib's PCA aggregates the d x d covariance across the cluster and
decomposes it on the driver; only d x d numbers travel.  On standardised
(hence centred) input the leading right singular vectors are the principal
components, and singular value ``s_i`` satisfies ``s_i^2 / n = lambda_i``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA, PCAModel, VectorSlicer
from pyspark.sql import DataFrame


@dataclass
class Components:
    model: PCAModel
    ratios: list[float]

    def count_for(self, variance: float) -> int:
        """Fewest leading components whose cumulative explained ratio exceeds ``variance``."""
        total = 0.0
        for i, r in enumerate(self.ratios):
            total += r
            if total > variance:
                return i + 1
        return len(self.ratios)

    def project(self, df: DataFrame, k: int, input_col: str = "features", output_col: str = "projected") -> DataFrame:
        full = self.model.setInputCol(input_col).setOutputCol("__pcs").transform(df)
        sliced = VectorSlicer(inputCol="__pcs", outputCol=output_col, indices=list(range(k))).transform(full)
        return sliced.drop("__pcs")


def fit_components(df: DataFrame, dimension: int, input_col: str = "features", k: int | None = None) -> Components:
    """All (or the first ``k``) principal components with their explained-variance ratios."""
    k = dimension if k is None else min(k, dimension)
    model = PCA(k=k, inputCol=input_col, outputCol="__pcs").fit(df.select(input_col))
    return Components(model=model, ratios=[float(v) for v in model.explainedVariance.toArray()])


def cumulative(ratios: list[float]) -> list[float]:
    return np.cumsum(np.asarray(ratios, dtype=float)).tolist()
