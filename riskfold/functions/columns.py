"""Column helpers: safe name quoting, missing tests, type tests and small expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.presets import STATUS_SEVERITY


def col(name: str) -> Column:
    """Column by exact name, safe for names holding dots, spaces or colons."""
    return F.col(quote(name))


def quote(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """A SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def missing_sql(name: str, dtype: T.DataType) -> str:
    """SQL text that is true where a value is null, or NaN in a floating-point column."""
    q = quote(name)
    return f"({q} IS NULL OR isnan({q}))" if is_fractional(dtype) else f"({q} IS NULL)"


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def is_string(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.StringType)


def is_fractional(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if is_string(f.dataType) and f.name not in exclude]


def columns_by_name(df: DataFrame, substrings: list[str]) -> list[str]:
    """Columns whose name contains any of the substrings, case-sensitively, in table order."""
    return [c for c in df.columns if any(s in c for s in substrings)]


def is_missing(name: str, dtype: T.DataType) -> Column:
    """True where a value is null, or NaN in a floating-point column."""
    c = col(name)
    if is_fractional(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every floating-point column, so that missing has one form."""
    if not any(is_fractional(f.dataType) for f in df.schema.fields):
        return df
    return df.selectExpr(*[
        f"nanvl({quote(f.name)}, CAST(NULL AS {f.dataType.simpleString()})) AS {quote(f.name)}"
        if is_fractional(f.dataType) else quote(f.name)
        for f in df.schema.fields
    ])


def type_name(dtype: T.DataType) -> str:
    """Short lower-case type name: bigint, int, double, string, ..."""
    return dtype.simpleString()


def status_severity(status: Column) -> Column:
    """Delay severity of a monthly credit status: '1'..'5' give their number, all else 0."""
    mapping = F.create_map(*[x for k, v in STATUS_SEVERITY.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, status), F.lit(0)).cast("int")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Division that gives null instead of failing on a zero denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
