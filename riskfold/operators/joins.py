"""Single-key joins of parent and child tables.

Catalyst picks the algorithm (broadcast when a side is small by statistics,
sort-merge otherwise) and adaptive execution splits skewed partitions.  Null
keys never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.functions.columns import col


def join_suffixed(left: DataFrame, right: DataFrame, key: str, how: str = "left",
                  suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Join on ``key``; a non-key column present on both sides is suffixed on both."""
    clash = (set(left.columns) & set(right.columns)) - {key}
    lsel = [col(c).alias(c + suffixes[0]) if c in clash else col(c) for c in left.columns]
    rsel = [col(c).alias(c + suffixes[1]) if c in clash else col(c) for c in right.columns]
    return left.select(lsel).join(right.select(rsel), on=key, how=how)


def join_many(base: DataFrame, others: list[DataFrame], key: str,
              suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    out = base
    for other in others:
        out = join_suffixed(out, other, key, "left", suffixes)
    return out


def fill_numeric(df: DataFrame, value: float = 0, columns: list[str] | None = None) -> DataFrame:
    """Fill gaps of numeric columns (all, or those named) with a constant; text stays."""
    names = set(df.columns if columns is None else columns)
    out = []
    for f in df.schema.fields:
        c = col(f.name)
        if f.name in names and isinstance(f.dataType, T.NumericType):
            c = F.coalesce(c, F.lit(value).cast(f.dataType))
        out.append(c.alias(f.name))
    return df.select(out)


def left_join_fill(parent: DataFrame, child: DataFrame, key: str, value: float = 0) -> DataFrame:
    """Every parent row kept; the child's numeric columns read 0 where it has no row."""
    joined = parent.join(child, on=key, how="left")
    return fill_numeric(joined, value, [c for c in child.columns if c != key])


def attach_label(child: DataFrame, labels: DataFrame, key: str, label: str) -> DataFrame:
    """Copy each parent's label to its child rows, keeping only labelled rows."""
    return child.join(labels.select(col(key), col(label)).where(col(label).isNotNull()), on=key, how="inner")
