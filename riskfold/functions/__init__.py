"""Column expressions shared by the jobs."""

from riskfold.functions.columns import (
    col,
    is_missing,
    is_numeric,
    is_string,
    nan_to_null,
    numeric_columns,
    safe_ratio,
    status_severity,
    string_columns,
    type_name,
)

__all__ = [
    "col",
    "is_missing",
    "is_numeric",
    "is_string",
    "nan_to_null",
    "numeric_columns",
    "safe_ratio",
    "status_severity",
    "string_columns",
    "type_name",
]
