"""Group-by aggregation from plain specifications.

A spec is a list of ``(column, [statistics])``; it compiles to one
``groupBy(key).agg(...)`` whose outputs are named ``<column>_<statistic>``.
Spark runs it as partial plus final aggregation, so a key holding a large
share of the rows is reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.functions.columns import col


def statistic(name: str, c: Column, dtype: T.DataType) -> Column:
    """One aggregate by name.  Sums of nothing are 0; other statistics of nothing are null."""
    if name == "min":
        return F.min(c)
    if name == "max":
        return F.max(c)
    if name == "mean":
        return F.avg(c.cast("double"))
    if name == "median":
        return F.median(c.cast("double"))
    if name == "sum":
        zero = F.lit(0).cast("long" if isinstance(dtype, T.IntegralType) else "double")
        return F.coalesce(F.sum(c), zero)
    if name == "nunique":
        return F.count_distinct(c)
    if name == "count":
        return F.count(c)
    raise ValueError(f"unknown statistic {name!r}")


def aggregate_spec(df: DataFrame, key: str, spec: list[tuple[str, list[str]]],
                   name_format: str = "{column}_{stat}") -> DataFrame:
    """Several statistics per column in one aggregate; absent columns are skipped.

    When no column of the spec exists the result is an empty key-only table.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    aggs = [
        statistic(stat, col(c), fields[c]).alias(name_format.format(column=c, stat=stat))
        for c, stats in spec if c in fields for stat in stats
    ]
    if not aggs:
        return df.select(col(key)).limit(0)
    return df.groupBy(col(key)).agg(*aggs)


def aggregate_named(df: DataFrame, key: str, outputs: list[tuple[str, str, str]]) -> DataFrame:
    """One output per ``(output name, input column, statistic)``; absent inputs are skipped."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    aggs = [statistic(stat, col(c), fields[c]).alias(out) for out, c, stat in outputs if c in fields]
    return df.groupBy(col(key)).agg(*aggs)
