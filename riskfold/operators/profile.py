"""Profiling operators that return DataFrames instead of printing.

Each whole-table profile is one aggregate over all columns; its single result
row is turned into one row per column, so the output stays a DataFrame and
grows with the number of columns, never with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions.columns import col, missing_sql, sql_string, type_name


def column_profile(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """``(table_name, column_name, position, data_type, missing, non_missing, rows)``.

    Missing is null or NaN; ``position`` is 1-based.
    """
    fields = df.schema.fields
    agg = df.selectExpr(
        "count(1) AS rows", *[f"count_if({missing_sql(f.name, f.dataType)}) AS m{i}" for i, f in enumerate(fields)]
    )
    structs = ", ".join(
        f"named_struct('column_name', {sql_string(f.name)}, 'position', {i + 1}, "
        f"'data_type', {sql_string(type_name(f.dataType))}, 'missing', m{i})"
        for i, f in enumerate(fields)
    )
    long = agg.selectExpr("rows", f"explode(array({structs})) AS s")
    return long.select(
        F.lit(table_name).cast("string").alias("table_name"),
        F.col("s.column_name").alias("column_name"),
        F.col("s.position").cast("int").alias("position"),
        F.col("s.data_type").alias("data_type"),
        F.col("s.missing").cast("long").alias("missing"),
        (F.col("rows") - F.col("s.missing")).cast("long").alias("non_missing"),
        F.col("rows").cast("long").alias("rows"),
    )


def column_summary(df: DataFrame) -> DataFrame:
    """Name, 1-based position, type and non-missing count of every column, with the row count."""
    return column_profile(df).select("column_name", "position", "data_type", "non_missing", "rows")


def missing_values(df: DataFrame, table_name: str) -> DataFrame:
    """Missing count and share of every column."""
    p = column_profile(df, table_name)
    return p.select(
        "table_name", "column_name", "missing", "rows",
        F.when(F.col("rows") > 0, F.col("missing") / F.col("rows")).otherwise(F.lit(0.0)).alias("missing_share"),
    )


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with gaps, most gaps first, ties by name; rank numbers them 1, 2, 3..."""
    p = column_profile(df).where(F.col("missing") > 0)
    # One row per column: a single ordered window over the schema width is enough.
    w = Window.orderBy(F.desc("missing"), F.asc("column_name"))
    return p.select(
        "column_name", "missing", (F.col("missing") / F.col("rows")).alias("share"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def total_missing(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, columns, cells and missing cells of a table."""
    fields = df.schema.fields
    missing_cells = " + ".join([f"count_if({missing_sql(f.name, f.dataType)})" for f in fields] or ["0"])
    return df.selectExpr("count(1) AS rows", f"{missing_cells} AS missing_cells").select(
        F.lit(table_name).alias("table_name"),
        F.col("rows").cast("long").alias("rows"),
        F.lit(len(fields)).cast("int").alias("columns"),
        (F.col("rows") * F.lit(len(fields))).cast("long").alias("cells"),
        F.col("missing_cells").cast("long").alias("missing_cells"),
    )


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Rows and share of each non-missing label value."""
    counts = df.where(col(label).isNotNull()).groupBy(col(label)).agg(F.count(F.lit(1)).alias("rows"))
    # One row per class: the total is a window over a handful of rows.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(col(label), F.col("rows").cast("long").alias("rows"), (F.col("rows") / total).alias("share"))


def cardinalities(df: DataFrame, table_name: str, columns: list[str], max_one_hot: int) -> DataFrame:
    """Exact distinct non-missing values per text column and the encoding it gets."""
    if not columns:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, levels bigint, encoding string")
    agg = df.agg(*[F.count_distinct(col(c)).alias(f"d{i}") for i, c in enumerate(columns)])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").alias("levels")) for i, c in enumerate(columns)]
    long = agg.select(F.explode(F.array(*structs)).alias("s"))
    return long.select(
        F.lit(table_name).alias("table_name"), F.col("s.column_name").alias("column_name"),
        F.col("s.levels").cast("long").alias("levels"),
        F.when(F.col("s.levels") <= max_one_hot, F.lit("one_hot")).otherwise(F.lit("label")).alias("encoding"),
    )


def preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``order_by`` values (a distributed top-k)."""
    return df.orderBy(col(order_by)).limit(n)


def key_gaps(keys: DataFrame, examples: int = 10) -> DataFrame:
    """``(link, side, unmatched, examples)``: distinct non-null keys that only one side of a link has.

    ``keys`` holds ``(link, side, k)`` with side 1 or 2.  All keys meet in one
    aggregate, which merges repeated ones before the shuffle.  Each task passes
    on only its smallest unmatched keys as examples.  A side without unmatched
    keys has no row.
    """
    gaps = keys.where(F.col("k").isNotNull()).groupBy("link", "k").agg(F.bit_or("side").alias("side")).where("side < 3")
    rank = F.row_number().over(Window.partitionBy("link", "side").orderBy("k"))
    smallest = gaps.withColumn("rank", rank).where(F.col("rank") <= examples).groupBy("link", "side").agg(
        F.sort_array(F.collect_list("k")).alias("examples"))
    return gaps.groupBy("link", "side").agg(F.count(F.lit(1)).alias("unmatched")).join(smallest, ["link", "side"])


def repeated_rows(df: DataFrame) -> DataFrame:
    """Distinct rows that occur more than once, with ``copies`` beyond the first.

    Grouping treats nulls as equal and NaN as equal.  A row repeated many
    times stays one output row with its count.
    """
    keys = [col(c) for c in df.columns]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).select(
        *[col(c) for c in df.columns], (F.col("__n") - 1).cast("long").alias("copies")
    )
