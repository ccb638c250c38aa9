"""Reading input tables and writing result tables."""

from riskfold.sources.sinks import (
    checkpoint_dir,
    output_path,
    save_table,
    saved_table,
    write_csv,
    write_predictions,
)
from riskfold.sources.tables import read_columns, read_csv, read_table, read_tables, table_path

__all__ = [
    "checkpoint_dir",
    "output_path",
    "read_columns",
    "read_csv",
    "read_table",
    "read_tables",
    "save_table",
    "saved_table",
    "table_path",
    "write_csv",
    "write_predictions",
]
