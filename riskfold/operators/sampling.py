"""Seeded, partition-independent splits and samples.

Row membership comes from a hash of the row key and the seed, never from row
order, partitioning or other rows, so reruns and recomputed tasks agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.functions.columns import col
from riskfold.operators.ranking import prefix_sums

HASH_BUCKETS = 1_000_000


def key_hash(key: str, seed: int) -> Column:
    """A 64-bit hash of the key and the seed."""
    return F.xxhash64(col(key), F.lit(seed))


def holdout_split(df: DataFrame, key: str, fraction: float = 0.2, seed: int = 42,
                  part_col: str = "part") -> DataFrame:
    """Tag each row 'holdout' (about ``fraction`` of keys) or 'train', by key hash."""
    bucket = F.pmod(key_hash(key, seed), F.lit(HASH_BUCKETS))
    return df.withColumn(
        part_col,
        F.when(bucket < F.lit(int(round(fraction * HASH_BUCKETS))), F.lit("holdout")).otherwise(F.lit("train")),
    )


def class_quotas(counts: dict[object, int], fraction: float) -> dict[object, int]:
    """Sample size per class: floor or ceil of ``fraction`` times its rows, total rounded.

    Largest-remainder allocation keeps every class within one row of its share
    and the total within one half of ``fraction`` times all rows.
    """
    exact = {k: fraction * n for k, n in counts.items()}
    quota = {k: math.floor(v) for k, v in exact.items()}
    extra = int(round(sum(exact.values()))) - sum(quota.values())
    for k in sorted(exact, key=lambda k: (-(exact[k] - quota[k]), str(k)))[:max(0, extra)]:
        quota[k] += 1
    return quota


def stratified_sample(df: DataFrame, key: str, label: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Exactly the class quotas of rows per label, chosen by smallest key hash.

    Rows are numbered within their class in hash order with a bucketed
    running count (no single-task window), then cut at the quota.
    """
    counts = {r[label]: int(r["count"]) for r in df.groupBy(col(label)).count().collect()}
    quotas = class_quotas(counts, fraction)
    quota_map = F.create_map(*[x for k, q in quotas.items() if k is not None for x in (F.lit(k), F.lit(q))])
    ranked = prefix_sums(
        df.withColumn("__h", key_hash(key, seed)).withColumn("__one", F.lit(1).cast("long")),
        "__h", ["__one"], [label],
    )
    return ranked.where(F.col("__one_before") < F.try_element_at(quota_map, col(label))).drop(
        "__h", "__one", "__one_before"
    )


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """``(label, rows, weight)`` with weight ``n / (k * rows)``; weighted class totals are equal."""
    counts = df.where(col(label).isNotNull()).groupBy(col(label)).agg(F.count(F.lit(1)).alias("rows"))
    from pyspark.sql import Window

    # One row per class: the totals are windows over a handful of rows.
    everything = Window.partitionBy()
    n = F.sum("rows").over(everything)
    k = F.count(F.lit(1)).over(everything)
    return counts.select(col(label), F.col("rows").cast("long").alias("rows"),
                         (n / (k * F.col("rows"))).alias("weight"))
