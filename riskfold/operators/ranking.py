"""Ordered running totals without a single-partition window.

A global ``Window.orderBy`` moves every row into one task.  Instead, rows are
range-partitioned into ordered buckets (bounds sampled by Spark's range
partitioner); each bucket is ordered on its own, and a small table of
per-bucket totals supplies each bucket's starting offset.  There are as many
buckets as the session has shuffle partitions.

Used for 0-based row numbers in key order, exact ROC AUC and label codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions.columns import col
from riskfold.sources.sinks import checkpoint_dir


def _bucketed(df: DataFrame, order_col: str, part_cols: list[str], buckets: int | None) -> DataFrame:
    """``df`` with ``__bucket``: ordered value ranges of about equal size.

    Spark's range partitioner samples the sort keys for bounds and places each
    row by binary search; the partition number becomes the bucket, and a
    reliable checkpoint on the shared checkpoint folder fixes it for the
    passes that follow.  Buckets follow ``(part..., order)`` order, so within
    one group they are ordered by value.
    """
    checkpoint_dir(df.sparkSession)
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(buckets, *[col(p) for p in part_cols], col(order_col))
    return ranged.withColumn("__bucket", F.spark_partition_id()).checkpoint(eager=True)


def prefix_sums(
    df: DataFrame,
    order_col: str,
    value_cols: list[str],
    part_cols: list[str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``<value>_before``: the sum of ``value`` over rows ordered before this one.

    Order is ``order_col`` ascending within ``part_cols``; rows with equal
    order values are taken in an arbitrary but fixed order.
    """
    part_cols = list(part_cols or [])
    data = _bucketed(df, order_col, part_cols, buckets)
    keys = part_cols + ["__bucket"]
    totals = data.groupBy(*[col(k) for k in keys]).agg(
        *[F.sum(col(v)).alias(f"__tot_{i}") for i, v in enumerate(value_cols)]
    )
    # One row per (group, bucket): ordering the bucket totals in a window is cheap.
    over_buckets = Window.partitionBy(*[col(p) for p in part_cols]).orderBy("__bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *[col(k) for k in keys],
        *[F.coalesce(F.sum(f"__tot_{i}").over(over_buckets), F.lit(0)).alias(f"__off_{i}")
          for i in range(len(value_cols))],
    )
    joined = data.join(offsets, on=keys, how="left")
    within = Window.partitionBy(*[col(k) for k in keys]).orderBy(col(order_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    out = joined
    for i, v in enumerate(value_cols):
        out = out.withColumn(
            f"{v}_before", F.coalesce(F.sum(col(v)).over(within), F.lit(0)) + F.col(f"__off_{i}")
        )
    return out.drop("__bucket", *[f"__off_{i}" for i in range(len(value_cols))])


def with_row_index(df: DataFrame, order_col: str, name: str = "row_index",
                   buckets: int | None = None) -> DataFrame:
    """Leading 0-based row number in ``order_col`` order, without gaps."""
    numbered = prefix_sums(df.withColumn("__one", F.lit(1).cast("long")), order_col, ["__one"],
                           buckets=buckets)
    return numbered.select(F.col("__one_before").cast("long").alias(name), *[col(c) for c in df.columns])


def level_codes(df: DataFrame, column: str, part_cols: list[str] | None = None) -> DataFrame:
    """``(part..., level, code)``: each distinct non-missing level's 0-based rank.

    Ranks follow code-point order of the exact text.  Distinct levels of a
    categorical column are few, so one ordered window per column is enough.
    """
    part_cols = list(part_cols or [])
    levels = df.select(*[col(p) for p in part_cols], col(column).alias("level")).where(
        F.col("level").isNotNull()
    ).distinct()
    w = Window.partitionBy(*[col(p) for p in part_cols]).orderBy("level")
    return levels.withColumn("code", (F.row_number().over(w) - 1).cast("long"))
