"""Encodings of text columns and standardisation of numbers.

Encoders are fitted once (levels are a small distinct set) and applied as a
single projection.  Features for models are built as a list of named column
expressions and packed into one vector column, so indicator names that differ
only in case never have to be resolved as separate DataFrame columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.functions.columns import col
from riskfold.operators.ranking import level_codes
from riskfold.operators.stats import value_counts_long
from riskfold.sources.sinks import checkpoint_dir

MAX_TOTAL_LEVELS = 100_000


def fit_levels(df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Sorted distinct non-missing levels per text column (code-point order)."""
    if not columns:
        return {}
    pairs = value_counts_long(df, columns).select("column_name", "value").limit(MAX_TOTAL_LEVELS + 1).collect()
    if len(pairs) > MAX_TOTAL_LEVELS:
        raise ValueError(f"over {MAX_TOTAL_LEVELS} levels across {columns}: too many for one column per level; use codes")
    levels: dict[str, list[str]] = {c: [] for c in columns}
    for r in pairs:
        levels[r["column_name"]].append(r["value"])
    return {c: sorted(v) for c, v in levels.items()}


def indicator_name(column: str, level: str) -> str:
    return f"{column}_{level}"


def one_hot_features(levels: dict[str, list[str]], drop_first: bool = False
                     ) -> list[tuple[str, Column]]:
    """``(name, 0/1 expression)`` per kept level; a missing or unseen value sets none."""
    out = []
    for column, lv in levels.items():
        for level in (lv[1:] if drop_first else lv):
            out.append((indicator_name(column, level),
                        F.coalesce((col(column) == F.lit(level)).cast("int"), F.lit(0))))
    return out


def label_code(column: str, levels: list[str], unseen: int = -1) -> Column:
    """0-based rank of the value among sorted levels; unseen or missing values give ``unseen``."""
    mapping = F.create_map(*[x for i, lv in enumerate(levels) for x in (F.lit(lv), F.lit(i))])
    return F.coalesce(F.try_element_at(mapping, col(column)), F.lit(unseen)).cast("long")


def fit_codes(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, level, code)``: each level's 0-based rank, stored as a table, for any number of levels."""
    checkpoint_dir(df.sparkSession)
    return level_codes(value_counts_long(df, columns), "value", ["column_name"]).checkpoint()


def replace_by_codes(df: DataFrame, codes: DataFrame, columns: list[str], unseen: int = -1) -> DataFrame:
    """Each text column replaced by its values' codes; unseen or missing values give ``unseen``.

    The codes are joined, so neither the driver nor the plan holds the levels.
    """
    for column in columns:
        own = codes.where(F.col("column_name") == F.lit(column)).select(F.col("level").alias("__level"), F.col("code").alias("__code"))
        code = F.coalesce("__code", F.lit(unseen)).cast("long").alias(column)
        df = df.join(own, col(column) == F.col("__level"), "left").select(*[code if c == column else col(c) for c in df.columns])
    return df


def unique_names(names: list[str]) -> list[str]:
    """Names made unique ignoring case (Spark resolves names case-insensitively)."""
    seen: dict[str, int] = {}
    out = []
    for n in names:
        key = n.lower()
        if key in seen:
            seen[key] += 1
            out.append(f"{n}__{seen[key]}")
        else:
            seen[key] = 1
            out.append(n)
    return out


def one_hot(df: DataFrame, levels: dict[str, list[str]], drop_first: bool = False) -> DataFrame:
    """Replace each encoded column by its indicators, appended after the other columns."""
    keep = [col(c) for c in df.columns if c not in levels]
    feats = one_hot_features(levels, drop_first)
    kept_names = [c for c in df.columns if c not in levels]
    names = unique_names(kept_names + [n for n, _ in feats])[len(kept_names):]
    return df.select(*keep, *[e.alias(n) for n, (_, e) in zip(names, feats)])


def assemble(df: DataFrame, features: list[tuple[str, Column]], keep: list[str],
             output: str = "features") -> DataFrame:
    """``keep`` columns plus one dense vector of the feature expressions (as doubles)."""
    vec = array_to_vector(F.array(*[e.cast("double") for _, e in features])) if features else None
    return df.select(*[col(k) for k in keep], vec.alias(output))


@dataclass
class Standardizer:
    """Centre by the mean and divide by the population deviation (1 for a constant column)."""

    means: dict[str, float]
    stds: dict[str, float]

    def scale(self, c: str) -> float:
        s = self.stds.get(c) or 0.0
        return s if s > 0 else 1.0

    def expression(self, c: str, value: Column | None = None) -> Column:
        v = col(c) if value is None else value
        m = self.means.get(c)
        filled = F.coalesce(v.cast("double"), F.lit(m if m is not None else 0.0))
        return (filled - F.lit(m if m is not None else 0.0)) / F.lit(self.scale(c))


def fit_standardizer(df: DataFrame, columns: list[str]) -> Standardizer:
    """Means of non-missing values, then population deviations of the mean-filled columns."""
    if not columns:
        return Standardizer({}, {})
    mrow = df.agg(*[F.avg(col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    means = {c: mrow[f"m{i}"] for i, c in enumerate(columns)}
    srow = df.agg(
        *[F.stddev_pop(F.coalesce(col(c).cast("double"), F.lit(means[c]))).alias(f"s{i}")
          for i, c in enumerate(columns)],
        # Rounding can give a constant column a tiny deviation, so equal extremes decide.
        *[(F.min(col(c)) < F.max(col(c))).alias(f"v{i}") for i, c in enumerate(columns)],
    ).first()
    stds = {c: float(srow[f"s{i}"]) if srow[f"v{i}"] else 0.0 for i, c in enumerate(columns)}
    return Standardizer(means=means, stds=stds)
