"""Fingerprints of texts that stay alike when the texts do.

Each three bytes in a row are hashed into a bucket.  The fingerprint holds the
text's length on a logarithmic scale, and for every bucket which quarter of all
buckets its count falls into.  Two fingerprints are compared by how far the
quarters and lengths lie apart; unrelated texts come out near 0, equal ones at 1.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.llm.text import read_text_table

BUCKETS = 256
#: Mean distance of two independent quarters, each of 0 to 3.
_BY_CHANCE = 1.25
#: Steps of the length code per doubling, and how much one step of difference costs.
_LENGTH_STEPS, _LENGTH_COST = 8, 0.01


def text_digest(text: str | None) -> str:
    """Two hex digits of length, then two bits per bucket.  A null text is an empty one."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    length = min(255, round(_LENGTH_STEPS * math.log2(len(data) + 1)))
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, max(0, len(data) - 2), 1 << 20):
        part = data[at:at + (1 << 20) + 2].astype(np.uint32)
        triplets = part[:-2] | (part[1:-1] << 8) | (part[2:] << 16)
        counts += np.bincount((triplets * np.uint32(2654435761)) >> np.uint32(24), minlength=BUCKETS)
    ordered = np.sort(counts)
    quarters = np.searchsorted(ordered[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]], counts)
    packed = quarters.reshape(-1, 4) @ np.array([64, 16, 4, 1])
    return f"{length:02x}" + packed.astype(np.uint8).tobytes().hex()


def _codes(digests: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(len(digests), -1)
    return raw[:, 0].astype(np.int16), (raw[:, 1:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3).astype(np.int8)


def digest_likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Likeness of digests from 0 to 1, pair by pair."""
    out = np.zeros(len(a))
    for at in range(0, len(a), 1024):
        (length_a, quarters_a), (length_b, quarters_b) = _codes(a[at:at + 1024]), _codes(b[at:at + 1024])
        apart = np.abs(quarters_a - quarters_b).sum((1, 2)) / (_BY_CHANCE * BUCKETS)
        apart += _LENGTH_COST * np.abs(length_a - length_b)
        out[at:at + 1024] = np.clip(1 - apart, 0, 1)
    return pd.Series(out)


@F.pandas_udf(T.StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    return texts.map(text_digest)


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    return digest_likeness(a, b)


def with_next(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(row, next): each row and its successor by ascending id, as structs; the first row follows the last.

    Rows are dealt into ranges of ids, and the first row of each range is also
    sent to the range before it, so that no task holds more than its range.  A
    null id comes first; rows with equal ids follow each other by content.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    edges = docs.select(key.alias("key")).agg(
        F.min("key").alias("least"),
        F.percentile_approx("key", [i / ranges for i in range(1, ranges)] or [0.5], 20 * ranges).alias("cuts")).first()
    starts = sorted({edges["least"] or 0, *((edges["cuts"] or []) if ranges > 1 else [])})
    begins = F.array(*[F.lit(s) for s in starts])
    own = F.size(F.filter(begins, lambda s: s <= F.col("key"))) - 1
    before = F.when(F.array_contains(begins, F.col("key")), F.pmod(own - 1, F.lit(len(starts))))
    places = F.array(F.struct(own.alias("range"), F.lit(False).alias("guest")),
                     F.struct(before.alias("range"), F.lit(True).alias("guest")))
    dealt = docs.select(F.struct("*").alias("row"), key.alias("key"), F.xxhash64("*").alias("tie")).select(
        "row", "key", "tie", F.inline(F.filter(places, lambda p: p["range"].isNotNull())))
    # Plain columns only: an expression in a window would travel beside what it is made of.
    following = F.lead("row").over(Window.partitionBy("range").orderBy("guest", "key", "tie"))
    return dealt.withColumn("next", following).where(~F.col("guest")).select("row", "next")


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fingerprints react to edits: each document against a copy half overwritten, and against its successor.

    The last half of the text is replaced by as much of the beginning of the
    next document by id.  A null text is an empty one.
    """
    docs = read_text_table(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs.withColumn("fingerprint", fingerprint("text"))).select("row.*", "next")
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n_chars - half), F.substr("next.text", F.lit(1), half))
    pairs = pairs.select("doc_id", n_chars.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint",
                         F.col("next.fingerprint").alias("next_fingerprint"))
    pairs = pairs.withColumn("edited_fingerprint", fingerprint("edited"))
    return pairs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"))
