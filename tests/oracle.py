"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

from riskfold.presets import CREDIT_TABLES


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in CREDIT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def run_sql(tables_dir: str, sql: str) -> pd.DataFrame:
    return duck(tables_dir).execute(sql).df()


def _same(a, b, rtol: float, atol: float) -> bool:
    a_missing = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NA or a is pd.NaT
    b_missing = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NA or b is pd.NaT
    if a_missing or b_missing:
        return a_missing and b_missing
    if isinstance(a, (list, tuple)) or hasattr(a, "tolist"):
        a = list(a.tolist() if hasattr(a, "tolist") else a)
        b = list(b.tolist() if hasattr(b, "tolist") else b)
        return len(a) == len(b) and all(_same(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    return a == b


def assert_matches(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                   rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Same columns, same rows by key, values equal within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual.sort_values(keys, na_position="first").reset_index(drop=True)
    e = expected.sort_values(keys, na_position="first").reset_index(drop=True)
    for c in actual.columns:
        for i, (x, y) in enumerate(zip(a[c].tolist(), e[c].tolist())):
            assert _same(x, y, rtol, atol), f"column {c} row {i}: {x!r} != {y!r} (key {a.loc[i, keys].tolist()})"


def check(spark_df, tables_dir: str, sql: str, keys: list[str], rtol: float = 1e-9, atol: float = 1e-9) -> pd.DataFrame:
    actual = spark_df.toPandas()
    expected = run_sql(tables_dir, sql)
    assert_matches(actual, expected, keys, rtol, atol)
    return actual
