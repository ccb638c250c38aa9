"""Table readers.

Parquet tables are read with their declared column types (``presets``), so a
job never depends on inference, and NaN is turned into null once at the scan:
downstream, missing has a single form.  CSV is read the same way, with the
usual missing-value tokens normalised to null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.functions.columns import col, nan_to_null
from riskfold.presets import TABLE_SCHEMAS
from riskfold.sources.sinks import mark_complete, new_version

# Text tokens that mean "missing" in CSV exports.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None", "#N/A", "-NaN", "n/a")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None,
    keep_nan: bool = False,
) -> DataFrame:
    """One Parquet table with all columns it holds; NaN becomes null unless ``keep_nan``.

    Known columns get their declared types, others keep their own, and none is
    made up for one that is absent.
    """
    schema = schema if schema is not None else TABLE_SCHEMAS.get(name)
    df = spark.read.parquet(table_path(tables_dir, name))
    declared = {} if schema is None else {f.name: f.dataType for f in schema.fields}
    if any(declared.get(f.name, f.dataType) != f.dataType for f in df.schema.fields):
        df = df.select(*[col(f.name).cast(declared.get(f.name, f.dataType)).alias(f.name) for f in df.schema.fields])
    return df if keep_nan else nan_to_null(df)


def read_columns(spark: SparkSession, tables_dir: str, name: str, columns: list[str]) -> DataFrame:
    """Only the named columns of a table; the scan reads nothing else."""
    return read_table(spark, tables_dir, name).select(*[col(c) for c in columns])


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def _breaks_lines(spark: SparkSession, path: str) -> bool:
    """Whether some field holds a line break: only then has a line an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def _type_of_values(df: DataFrame) -> dict[str, str]:
    """The narrowest type that keeps every digit of every value; text where there is none.

    Numbers with leading zeros are codes and stay text.  A column without values is double.
    """
    whole = r"^[+-]?(0|[1-9][0-9]{0,%d})$"
    patterns = {"bigint": whole % 17, "decimal(38,0)": whole % 37,
                "double": r"^[+-]?((0|[1-9][0-9]*)(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"}
    fits = df.agg(F.lit(0), *[
        F.struct(*[F.every(col(c).isNull() | col(c).rlike(p)).alias(t) for t, p in patterns.items()], F.count(col(c)).alias("present"))
        .alias(f"c{i}") for i, c in enumerate(df.columns)]).first()[1:]
    return {c: next((t for t in patterns if fit[t]), "string") if fit["present"] else "double" for c, fit in zip(df.columns, fits)}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             missing: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Headed CSV files as they are, padding, quotes and line breaks included; ``missing`` tokens and NaN become null.

    With a schema, values that do not parse as their type become null; without
    one, types are found by a pass over the files.  Files are read in splits
    unless a field holds a line break; then each file is one task's.
    """
    df = spark.read.option("header", True).option("escape", '"').option("multiLine", _breaks_lines(spark, path)).csv(path)
    df = df.select(*[F.when(~col(c).isin(*missing), col(c)).alias(c) for c in df.columns])
    types = _type_of_values(df) if schema is None else {f.name: f.dataType.simpleString() for f in schema.fields}
    return nan_to_null(df.select(*[col(c).try_cast(types.get(c, "string")).alias(c) for c in df.columns]))


def import_csv_folder(spark: SparkSession, csv_dir: str, names: tuple[str, ...]) -> str:
    """Write the files or folders ``<csv_dir>/<name>.csv`` as typed tables; the new folder is one that all jobs can read.

    Every column of a file is kept.  Empty fields, ``NA`` and ``NaN`` are missing.
    """
    folder = new_version(spark, "imported")
    for name in names:
        read_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv", missing=("", "NA", "NaN")).write.parquet(table_path(folder, name))
    mark_complete(spark, folder)
    return folder


def describe_tables(spark: SparkSession, tables_dir: str, names: tuple[str, ...]) -> DataFrame:
    """What each column of the tables holds: its place, kind, values, and their sum or summed length."""

    def described(name: str) -> DataFrame:
        df = spark.read.parquet(table_path(tables_dir, name))
        text = [isinstance(f.dataType, T.StringType) for f in df.schema.fields]
        value = lambda c, is_text: F.sum((F.length(col(c)) if is_text else col(c)).cast("double"))
        columns = df.agg(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.lit("text" if t else "number").alias("kind"),
                     F.count(F.lit(1)).alias("rows"), F.count(col(c)).alias("non_missing"), value(c, t).alias("total"))
            for i, (c, t) in enumerate(zip(df.columns, text))]).alias("columns"))
        return columns.select(F.lit(name).alias("table_name"), F.inline("columns"))

    return reduce(DataFrame.unionByName, map(described, names))
