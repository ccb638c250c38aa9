"""Groups of near-identical documents by SimHash.

Documents whose fingerprints differ in few bits are linked, and groups are the
connected documents.  Equal fingerprints are merged first, so a text copied a
million times counts once.  To find links without comparing everything,
fingerprints are cut into blocks: two that differ in at most ``max_bits`` bits
agree in at least two of ``max_bits + 2`` blocks, so each pair of blocks makes
a table of buckets, and every link lies in some bucket.

Within a bucket, a table of Hamming distances to fixed pivots discards pairs:
by the triangle inequality, two fingerprints cannot be closer than any
difference of their distances to a pivot.  What remains is compared bit by bit.
Buckets pass on only enough links to keep what they connect connected, never
all pairs, and groups are then joined across buckets by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.text import read_text_table, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
PIVOTS = np.random.default_rng(SEED).integers(0, 1 << 64, 16, np.uint64)
#: Up to this size, all neighbours in a bucket are compared at once; larger buckets are searched outward.
_SMALL = 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over the word shingles of a text, A-Z in lower case; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:n].tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = slice(at, at + (1 << 16))
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[part], ends[part])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def with_simhash(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, ``simhash``) of every row; the hash is stored as a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "simhash"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(hashed, f"id {kind}, simhash bigint")


def _near(hashes: np.ndarray, distances: np.ndarray, one: int, others: np.ndarray, max_bits: int) -> np.ndarray:
    """Those of ``others`` within ``max_bits`` of ``one``: first by the pivot table, then bit by bit."""
    for pivot in range(distances.shape[1]):
        others = others[np.abs(distances[others, pivot] - distances[one, pivot]) <= max_bits]
        if len(others) < 64:
            break
    return others[np.bitwise_count(hashes[others] ^ hashes[one]) <= max_bits]


def _bucket_links(buckets: np.ndarray, hashes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within whole buckets; ``buckets`` numbers each hash's bucket, in order."""
    distances = np.bitwise_count(hashes[:, None] ^ PIVOTS).astype(np.int8)
    first = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1])))
    sizes = np.diff(np.append(first, len(buckets)))
    small = np.repeat(sizes <= _SMALL, sizes)
    left, right = [], []
    for step in range(1, min(_SMALL, sizes.max())):
        i = np.flatnonzero((buckets[step:] == buckets[:-step]) & small[step:])
        i = i[np.abs(distances[i] - distances[i + step]).max(1, initial=0) <= max_bits]
        i = i[np.bitwise_count(hashes[i] ^ hashes[i + step]) <= max_bits]
        left.append(hashes[i])
        right.append(hashes[i + step])
    for start, size in zip(first[sizes > _SMALL], sizes[sizes > _SMALL]):
        waiting = np.arange(start, start + size)
        while len(waiting):
            root, waiting = waiting[0], waiting[1:]
            border = [root]
            while border and len(waiting):
                reached = _near(hashes, distances, border.pop(), waiting, max_bits)
                waiting = np.setdiff1d(waiting, reached, assume_unique=True)
                border.extend(reached)
                left.append(np.full(len(reached), hashes[root]))
                right.append(hashes[reached])
    none = np.empty(0, np.uint64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def near_links(hashes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b), a < b, that connect the distinct ``simhash`` values within ``max_bits`` of each other."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int).tolist()
    blocks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    tables = F.array(*[
        F.struct(F.lit(k).alias("table"), F.col("simhash").bitwiseAND(F.lit(signed(p | q))).alias("bucket"))
        for k, (p, q) in enumerate(combinations(blocks, 2))])
    placed = hashes.select("simhash", F.inline(tables)).repartition("table", "bucket")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(t: np.ndarray, b: np.ndarray, h: np.ndarray) -> pa.RecordBatch:
            number = np.cumsum(np.concatenate(([0], (t[1:] != t[:-1]) | (b[1:] != b[:-1]))))
            x, y = (v.view(np.int64) for v in _bucket_links(number, h.view(np.uint64), max_bits))
            return pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["a", "b"])

        held = []  # rows of the bucket that may go on in the next batch
        for batch in batches:
            now = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(3)]
            new = np.flatnonzero((now[0] != now[0][-1]) | (now[1] != now[1][-1]))
            cut = new[-1] + 1 if len(new) else 0
            if not cut and held and (held[-1][0][-1], held[-1][1][-1]) == (now[0][0], now[1][0]):
                held.append(now)
                continue
            whole = [np.concatenate(c) for c in zip(*held, [c[:cut] for c in now])]
            if len(whole[0]):
                yield links(*whole)
            held = [[c[cut:] for c in now]]
        if held:
            yield links(*[np.concatenate(c) for c in zip(*held)])

    return placed.select("table", "bucket", "simhash").sortWithinPartitions("table", "bucket").mapInArrow(
        linked, "a bigint, b bigint").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node: the smallest node it is connected with, roots included.

    Each round points the larger neighbours of every node, then the smaller
    ones, at the smallest neighbour, until every group is a star around its
    root.  The number of rounds grows with the logarithm of the largest group.
    """
    links = stored(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b").distinct()
        down = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(down, "b").select(F.col("m").alias("root"), "a", "b")
        after = stored(
            small.select(F.col("root").alias("a"), "b")
            .unionByName(small.where("a > root").select(F.col("root").alias("a"), F.col("a").alias("b"))).distinct())
        changed = after.join(links, ["a", "b"], "left_anti").limit(1).count() or links.join(
            after, ["a", "b"], "left_anti").limit(1).count()
        links = after
        if not changed:
            break
    return links.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(
        links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, simhash, component_id): every row with the smallest id of its group.

    Null texts and texts without words share fingerprint 0 and link like any
    other.  A null id names a group only if none of its rows has an id.
    """
    rows = stored(with_simhash(docs, id_col, text_col, shingle_words))
    hashes = stored(rows.groupBy("simhash").agg(F.min("id").alias("first_id")))
    roots = connected(near_links(hashes, max_bits))
    linked = hashes.join(roots.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn(
        "root", F.coalesce("root", "simhash"))
    names = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = linked.join(names, "root").select("simhash", "component_id")
    return rows.join(named, "simhash").select(F.col("id").alias(id_col), "simhash", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest ``doc_id``.

    Repeated rows of that document count as one.  Rows without an id stay if
    their group has none.
    """
    groups = near_duplicate_groups(docs, shingle_words=shingle_words, max_bits=max_bits)
    kept = groups.where("doc_id <=> component_id").select("doc_id").distinct().alias("kept")
    rows = docs.select(F.struct("*").alias("doc")).join(kept, F.expr("doc.doc_id <=> kept.doc_id"), "left_semi")
    return rows.select("doc.*").dropDuplicates(["doc_id", "text"])


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document: its fingerprint and the smallest id among its near-duplicates, itself included."""
    groups = near_duplicate_groups(read_text_table(spark, tables_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
