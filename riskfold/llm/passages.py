"""Remove passages that an earlier document already has, word for word.

A passage of ``WINDOW`` words is a repeat if a document with a smaller id has it
too.  Documents meet where they share a seed, and matches grow from there:

1. Each window of words has a seed, the few words in it with the least hash.  Equal
   windows have equal seeds, and neighbouring windows mostly share one.
2. Windows go where their seed sends them.  There, matches are extended from the
   seed to both sides, as far as the windows around it agree with an earlier
   document's.  A window that several texts of one task have is settled at
   once and goes on only for the first of them, so a passage that a million
   documents share does not fill a task.
3. Matches that touch, of whichever earlier documents, are joined: what remains are
   the longest repeats of at least ``WINDOW`` words.

A seed that very many different windows surround would fill a task as well.  Such
seeds are found in a sample, and their windows are dealt out one by one.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.text import read_text_table

WINDOW, SEED = 13, 5
#: Bytes of text whose windows are compared in one go before and after they are dealt out.
CHUNK, BUCKET = 8 << 20, 8 << 20
#: Share of the documents in which frequent seeds are looked for; it changes how even tasks are, not the result.
SAMPLE = 0.01
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\v\f\r")] = True
RUN = np.dtype([("id", "i8"), ("text_key", "i8"), ("start", "i8"), ("end", "i8")])


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and the text it is from."""
    joined = np.frombuffer(b"\n".join(texts), np.uint8)
    inside = ~_SPACE[joined]
    starts, stops = np.flatnonzero(np.diff(inside, prepend=False, append=False)).reshape(-1, 2).T
    offsets = np.concatenate(([0], np.cumsum(stops - starts))).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(joined[inside])]).dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words.dictionary.to_pylist()], np.uint64)
    return hashes[words.indices.to_numpy()], np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")


def _hash_of_next(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each on."""
    count = max(0, len(words) - size + 1)
    hashes = np.zeros(count, np.uint64)
    for k in range(size):
        hashes = hashes * _BASE + words[k:k + count]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def windows(texts: list[bytes], window: int = WINDOW, seed: int = SEED) -> tuple[np.ndarray, ...]:
    """Of each window within a text: the text, its first word's place there, its seed and its hash."""
    words, text = _word_hashes(texts)
    hashes, pieces = _hash_of_next(words, window), _hash_of_next(words, min(seed, window))
    seeds = pieces[:len(hashes)].copy()
    for k in range(1, window - min(seed, window) + 1):
        np.minimum(seeds, pieces[k:k + len(hashes)], out=seeds)
    whole = np.flatnonzero(text[:len(hashes)] == text[window - 1:])
    place = np.arange(len(text)) - np.searchsorted(text, text)
    return text[whole], place[whole], seeds[whole], hashes[whole]


def has_earlier(seeds: np.ndarray, hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each window occurs under a smaller id as well."""
    order = np.lexsort((ids, hashes, seeds))
    new = np.concatenate(([True], (np.diff(hashes[order]) != 0) | (np.diff(seeds[order]) != 0)))[:len(order)]
    least = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    earlier = np.empty(len(order), bool)
    earlier[order] = ids[order] > least
    return earlier


def _runs(ids: np.ndarray, keys: np.ndarray, places: np.ndarray, width: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring windows of one document as ranges of words, and the first window of each."""
    new = np.flatnonzero(np.concatenate((
        [True], (np.diff(ids) != 0) | (np.diff(keys) != 0) | (np.diff(places) != 1)))[:len(ids)])
    last = np.append(new, len(ids))[1:] - 1
    runs = np.empty(len(new), RUN)
    runs["id"], runs["text_key"], runs["start"], runs["end"] = ids[new], keys[new], places[new], places[last] + width
    return runs, new


def _frequent_seeds(rows: DataFrame, window: int, seed: int) -> np.ndarray:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds, counts = np.unique(windows(batch["text"].to_pylist(), window, seed)[2], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(seeds.view(np.int64)), pa.array(counts)], ["seed", "n"])

    sample = rows.sample(SAMPLE, 1).select(F.col("text").cast("binary"))
    # A tenth of what a bucket holds: there are ten such seeds a bucket at most.
    many = F.sum("n") > BUCKET / 60 * SAMPLE
    counts = sample.mapInArrow(found, "seed bigint, n bigint").groupBy("seed").agg(many.alias("many")).where("many")
    return np.array([r["seed"] for r in counts.select("seed").collect()], np.int64).view(np.uint64)


def repeated_passages(rows: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """(id, text_key, start, end): ranges of words of ``rows`` (id, text_key, text) that a smaller id has too."""
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET + 1
    frequent = _frequent_seeds(rows, window, seed)

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // CHUNK
            edges = np.append(np.flatnonzero(np.diff(chunk, prepend=-1)), len(chunk))
            for at, end in zip(edges, edges[1:]):
                part = batch.slice(at, end - at)
                text, places, seeds, hashes = windows(part["text"].to_pylist(), window, seed)
                ids, keys = part["id"].to_numpy()[text], part["text_key"].to_numpy()[text]
                earlier = has_earlier(seeds, hashes, ids)
                settled, _ = _runs(ids[earlier], keys[earlier], places[earlier], window)
                bucket = seeds % np.uint64(buckets)
                alone = np.isin(seeds, frequent)
                bucket[alone] = hashes[alone] % np.uint64(buckets)
                # Stable, so windows of a text stay neighbours.
                order = np.flatnonzero(~earlier)
                order = order[np.argsort(bucket[order], kind="stable")]
                cuts = np.flatnonzero(np.diff(bucket[order])) + 1
                for i, w in enumerate(np.split(order, cuts)):
                    if len(w):
                        runs, _ = _runs(ids[w], keys[w], places[w])
                        # Half a seed is enough beside a window's own hash.
                        halves = (seeds[w] >> np.uint64(16)).astype(np.uint32)
                        packed = zstandard.compress(pickle.dumps((runs, halves, hashes[w], settled if i == 0 else settled[:0])), 1)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([int(bucket[w[0]])]), pa.array([packed])], ["bucket", "part"])

    def extended(table: pa.Table) -> pa.Table:
        runs, seeds, hashes, settled = map(np.concatenate, zip(*[
            pickle.loads(zstandard.decompress(p.as_buffer())) for p in table["part"]]))
        lengths = runs["end"] - runs["start"]
        places = np.arange(len(hashes)) - np.repeat(np.cumsum(lengths) - lengths - runs["start"], lengths)
        ids, keys = np.repeat(runs["id"], lengths), np.repeat(runs["text_key"], lengths)
        earlier = has_earlier(seeds, hashes, ids)
        found = np.concatenate((settled, _runs(ids[earlier], keys[earlier], places[earlier], window)[0]))
        return pa.table({name: pa.array(np.ascontiguousarray(found[name])) for name in RUN.names})

    dealt = rows.select("id", "text_key", F.col("text").cast("binary")).mapInArrow(routed, "bucket bigint, part binary")
    return dealt.groupBy("bucket").applyInArrow(extended, "id bigint, text_key bigint, start bigint, end bigint")


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                           seed: int = SEED) -> DataFrame:
    """(id, n_words, removed, kept): the ranges of words that go, and the words left, joined by single spaces.

    Ids are whole numbers; a null one comes before all others.  Repeats are
    judged on the texts as given.  Rows that share an id take nothing from each
    other.  Null texts have no words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"), F.xxhash64(text).alias("text_key"),
                       text.alias("text"), F.col(id_col).alias("given"))
    ranges = repeated_passages(rows, window, seed).groupBy("id", "text_key").agg(
        F.array_distinct(F.sort_array(F.collect_list(F.struct("start", "end")))).alias("ranges"))
    marked = rows.join(ranges, ["id", "text_key"], "left").select("given", F.col("text").cast("binary"), "ranges")
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, removed, kept = [], [], []
            for value, ranges in zip(batch["text"], batch["ranges"]):
                words, joined = value.as_py().split(), []
                for r in ranges.as_py() or ():
                    if joined and r["start"] <= joined[-1]["end"]:
                        joined[-1]["end"] = max(joined[-1]["end"], r["end"])
                    else:
                        joined.append(r)
                n_words.append(len(words))
                for r in reversed(joined):
                    del words[r["start"]:r["end"]]
                removed.append(joined)
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["given"], pa.array(n_words, pa.int64()), pa.array(removed, span), pa.array(kept, pa.string())],
                [id_col, "n_words", "removed", "kept"])

    kind = docs.schema[id_col].dataType.simpleString()
    return marked.mapInArrow(cut, f"{id_col} {kind}, n_words bigint, removed array<struct<start:bigint,end:bigint>>, kept string")


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document: its words, how many of them repeat an earlier document, and a hash of the others."""
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return drop_repeated_passages(read_text_table(spark, tables_dir)).select(
        "doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
