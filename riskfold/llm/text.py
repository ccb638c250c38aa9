"""Helpers that the text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.sources.sinks import checkpoint_dir
from riskfold.sources.tables import table_path

#: A word: anything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_text_table(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept on the shared checkpoint folder, so that a lost executor costs no rework."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
