"""Dropping sparse columns and filling gaps, as fit-then-apply steps.

A fit runs one or a few aggregates over all columns and keeps a small result
(one fill value per column); applying it is a single projection.  Fill
values learned on one table can be applied to another (train statistics for
the table to score).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.functions.columns import col, is_numeric, is_string, quote, sql_string
from riskfold.operators.stats import column_means, column_modes, exact_medians, missing_counts
from riskfold.presets import MAX_NULL_RATIO


@dataclass
class Fills:
    """Fill values per column and which integer columns turn into doubles when filled."""

    values: dict[str, object] = field(default_factory=dict)
    to_double: set[str] = field(default_factory=set)

    def apply(self, df: DataFrame) -> DataFrame:
        return apply_fills(df, self.values, self.to_double)


@dataclass
class Cleaning:
    """Result of fitting a cleaning: shares, dropped columns and fills."""

    rows: int
    missing: dict[str, int]
    dropped: list[str]
    fills: Fills
    numeric_rule: str

    @property
    def shares(self) -> dict[str, float]:
        return {c: (m / self.rows if self.rows else 0.0) for c, m in self.missing.items()}

    def apply(self, df: DataFrame) -> DataFrame:
        return self.fills.apply(df.drop(*self.dropped))


def sparse_columns(shares: dict[str, float], max_null_ratio: float = MAX_NULL_RATIO) -> list[str]:
    """Columns whose missing share is strictly above the ratio; exactly the ratio stays."""
    return [c for c, s in shares.items() if s > max_null_ratio]


def drop_sparse_columns(df: DataFrame, max_null_ratio: float = MAX_NULL_RATIO,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    rows, missing = missing_counts(df)
    shares = {c: (m / rows if rows else 0.0) for c, m in missing.items()}
    return df.drop(*[c for c in sparse_columns(shares, max_null_ratio) if c not in keep])


def apply_fills(df: DataFrame, values: dict[str, object], to_double: set[str] | frozenset = frozenset()
                ) -> DataFrame:
    """Replace missing values by the fill of their column; other columns pass unchanged."""
    out = []
    for f in df.schema.fields:
        q = quote(f.name)
        v = values.get(f.name)
        if v is None:
            out.append(q)
        elif is_numeric(f.dataType):
            fractional = f.name in to_double or isinstance(f.dataType, (T.DoubleType, T.FloatType))
            target = "DOUBLE" if fractional else f.dataType.simpleString()
            out.append(f"coalesce(CAST({q} AS {target}), CAST({float(v)!r} AS {target})) AS {q}")
        else:
            out.append(f"coalesce({q}, {sql_string(str(v))}) AS {q}")
    return df.selectExpr(*out)


def fit_fills(
    df: DataFrame,
    numeric_rule: str = "mean",
    columns: list[str] | None = None,
    missing: dict[str, int] | None = None,
    rows: int | None = None,
) -> Fills:
    """Learn fills for ``columns``: mean or exact median for numbers, mode for text.

    Integer columns that have gaps (per ``missing``) become double when filled,
    as a fractional fill needs.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    columns = list(fields) if columns is None else columns
    numeric = [c for c in columns if is_numeric(fields[c])]
    text = [c for c in columns if is_string(fields[c])]
    if numeric_rule == "mean":
        stats = column_means(df, numeric)
    elif numeric_rule == "median":
        present = None if (missing is None or rows is None) else {c: rows - missing[c] for c in numeric}
        stats = exact_medians(df, numeric, present=present)
    else:
        raise ValueError(f"unknown numeric fill rule {numeric_rule!r}")
    values: dict[str, object] = dict(stats)
    values.update(column_modes(df, text))
    gaps = missing or {}
    to_double = {
        c for c in numeric
        if gaps.get(c, 0) > 0 and not isinstance(fields[c], (T.DoubleType, T.FloatType))
        and values.get(c) is not None
    }
    return Fills(values=values, to_double=to_double)


def fit_cleaning(
    df: DataFrame,
    numeric_rule: str = "mean",
    exclude: tuple[str, ...] = (),
    max_null_ratio: float = MAX_NULL_RATIO,
    only_gaps: bool = True,
) -> Cleaning:
    """Drop columns above the missing ratio, then learn fills for the rest.

    ``exclude`` columns (keys, label) are neither dropped nor filled.  With
    ``only_gaps`` fills are learned only for columns that have gaps; the
    costly exact medians then run only where they are used.
    """
    rows, missing = missing_counts(df)
    shares = {c: (m / rows if rows else 0.0) for c, m in missing.items()}
    dropped = [c for c in sparse_columns(shares, max_null_ratio) if c not in exclude]
    kept = [c for c in df.columns if c not in dropped and c not in exclude]
    targets = [c for c in kept if missing[c] > 0] if only_gaps else kept
    fills = fit_fills(df, numeric_rule, targets, missing, rows)
    return Cleaning(rows=rows, missing=missing, dropped=dropped, fills=fills, numeric_rule=numeric_rule)


def rule_for(name: str, rules: list[tuple[int, tuple[str, list[str]], str]]) -> tuple[int, str | None]:
    """First rule whose case-sensitive name test matches: ``(rule number, fill kind)``."""
    for number, (test, needles), fill in rules:
        if test == "contains" and any(n in name for n in needles):
            return number, fill
        if test == "equals" and name in needles:
            return number, fill
    return 0, None


def fit_rule_fills(df: DataFrame, rules, columns: list[str] | None = None,
                   present: dict[str, int] | None = None) -> dict[str, tuple[int, float | None]]:
    """Fill per column chosen by name rules: zero, exact median, column max or min.

    Returns ``column -> (rule, fill)``.  All statistics come from one min/max
    aggregate and one batched exact-median run.
    """
    columns = df.columns if columns is None else columns
    chosen = {c: rule_for(c, rules) for c in columns}
    medians = exact_medians(df, [c for c, (_, k) in chosen.items() if k == "median"], present=present)
    extremes = [(c, k) for c, (_, k) in chosen.items() if k in ("max", "min")]
    ext_values = {}
    if extremes:
        row = df.agg(*[(F.max if k == "max" else F.min)(col(c)).cast("double").alias(f"e{i}")
                       for i, (c, k) in enumerate(extremes)]).first()
        ext_values = {c: row[f"e{i}"] for i, (c, _) in enumerate(extremes)}
    out = {}
    for c, (rule, kind) in chosen.items():
        if kind == "zero":
            out[c] = (rule, 0.0)
        elif kind == "median":
            out[c] = (rule, medians[c])
        elif kind in ("max", "min"):
            out[c] = (rule, ext_values[c])
        else:
            out[c] = (rule, None)
    return out
