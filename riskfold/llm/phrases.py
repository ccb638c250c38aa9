"""Phrases that occur often, and those whose words attract each other.

Every word begins a suffix: its language and the words from there to the end of
the piece of text between two punctuation marks, of which the first few matter.
Phrases are counted by sorting suffixes, so that all occurrences of one meet:

1. Splitters sampled from the texts divide the order of suffixes into buckets of
   about equal size.  Each task sorts the suffixes of its texts, merges equal
   ones, and routes them by their leading words.
2. A bucket is ordered by multikey three-way quicksort of pointers: a partition
   is split into suffixes whose next word is less than, equal to and greater than
   a pivot.  The equal ones share one more word, so their number is a phrase's
   count, and only they are compared by the word after it.  Partitions that are
   too small to hold a frequent phrase are abandoned.
3. Only the words that lead up to a splitter can occur on both sides of it; their
   counts are added up afterwards.  So a phrase may be as frequent as it likes
   without filling a task.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfold.llm.text import ascii_lower, read_text_table, stored
from riskfold.operators.ranking import with_row_index

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
UNKNOWN = "und"
BREAKS = ".,;:!?\n\v\f\r"
#: Bytes of text that are sorted in one go, and whose suffixes fill a bucket on average.
CHUNK, BUCKET = 8 << 20, 8 << 20
#: Places in the texts that are looked at for each splitter; more make buckets more alike.
SAMPLES = 16
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")], _KIND[list(BREAKS.encode())] = 1, 2


def _numbered(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each word's place, from 1, among the distinct words in byte order, and these."""
    encoded = words.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(1, len(order) + 1)
    return place[encoded.indices.to_numpy()], encoded.dictionary.take(pa.array(order))


def _split(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words, the text and the piece of text that each is from."""
    joined = b"\n".join(texts).lower()
    kind = _KIND[np.frombuffer(joined, np.uint8)]
    inside = kind == 0
    starts, stops = np.flatnonzero(np.diff(inside, prepend=False, append=False)).reshape(-1, 2).T
    offsets = np.concatenate(([0], np.cumsum(stops - starts))).astype(np.int64)
    letters = np.frombuffer(joined, np.uint8)[inside]
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
    return words, text, np.searchsorted(np.flatnonzero(kind == 2), starts)


def sorted_suffixes(texts: list[bytes], langs: list[bytes], splitters: list[list[bytes]],
                    max_words: int) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Per bucket that has any: its number, words, distinct suffixes as columns of word numbers, and their counts."""
    words, text, piece = _split(texts)
    marks = [w for s in splitters for w in s]
    # Splitters are numbered with the words, and sorted with the suffixes.
    numbers, vocabulary = _numbered(pa.concat_arrays([words, pa.array(langs + marks, pa.large_binary())]))
    word, lang, mark = np.split(numbers, [len(words), len(words) + len(langs)])
    suffixes = np.zeros((max_words + 1, len(splitters) + len(word)), np.int32)
    at = np.repeat(np.arange(len(splitters)), [len(s) for s in splitters])
    depth = np.arange(len(at)) - np.searchsorted(at, at)
    suffixes[depth, at] = mark
    own = suffixes[:, len(splitters):]
    own[0] = lang[text]
    for k in range(min(max_words, len(word))):
        own[k + 1, :len(word) - k] = np.where(piece[k:] == piece[:len(word) - k], word[k:], 0)
    bits = len(vocabulary).bit_length()
    keys = []
    for a in range(0, len(suffixes), 63 // bits):
        key = np.zeros(suffixes.shape[1], np.int64)
        for column in suffixes[a:a + 63 // bits]:
            key = key << bits | column
        keys.append(key)
    order = np.lexsort(keys[::-1])
    is_splitter = order < len(splitters)
    bucket, order = np.cumsum(is_splitter)[~is_splitter], order[~is_splitter]
    new = np.flatnonzero(np.any([np.diff(key[order], prepend=-1) != 0 for key in keys], 0))
    counts, bucket, order = np.diff(np.append(new, len(order))), bucket[new], order[new]
    for rows in np.split(np.arange(len(order)), np.flatnonzero(np.diff(bucket)) + 1):
        if len(rows):
            used, local = np.unique(np.append(0, suffixes[:, order[rows]]), return_inverse=True)
            yield (int(bucket[rows[0]]), vocabulary.take(pa.array(used[1:] - 1)),
                   local[1:].astype(np.min_scalar_type(len(used))).reshape(len(suffixes), -1), counts[rows].astype(np.int32))


def frequent_prefixes(suffixes: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(a suffix, words, count) of each prefix that ``counts`` make occur at least ``least`` times."""
    partitions = [(np.arange(suffixes.shape[1], dtype=np.int32), 0)]
    while partitions:
        pointers, depth = partitions.pop()
        if counts[pointers].sum() < least:
            continue
        column = suffixes[depth][pointers]
        pivot = np.sort(column[::len(column) // 16 + 1])[len(column[::len(column) // 16 + 1]) // 2]
        partitions += [(pointers[column < pivot], depth), (pointers[column > pivot], depth)]
        equal = pointers[column == pivot]
        count = int(counts[equal].sum())
        if pivot and count >= least:
            yield int(equal[0]), depth + 1, count
            if depth + 1 < len(suffixes):
                partitions.append((equal, depth + 1))


def count_bucket(words: list[pa.Array], suffixes: list[np.ndarray], counts: np.ndarray, between: list[list[bytes]],
                 least: int) -> dict[tuple[bytes, ...], int]:
    """Frequent prefixes of a bucket, and whatever part it has of those that go on beyond the splitters ``between`` which it lies."""
    marks = [w for s in between for w in s]
    numbers, vocabulary = _numbered(pa.concat_arrays([*words, pa.array(marks, pa.large_binary())]))
    local = np.split(numbers, np.cumsum([len(w) for w in words]))
    # Number 0 in a suffix stands for its end.
    suffixes = np.concatenate([np.append(0, of).astype(np.int32)[s] for s, of in zip(suffixes, local)], 1)
    vocabulary = vocabulary.to_pylist()
    found = {tuple(vocabulary[w - 1] for w in suffixes[:depth, i]): n for i, depth, n in frequent_prefixes(suffixes, counts, least)}
    at = 0
    for splitter in between:
        same = np.ones(suffixes.shape[1], bool)
        for depth in range(1, len(splitter) + 1):
            same &= suffixes[depth - 1] == local[-1][at + depth - 1]
            if same.any():
                found[tuple(splitter[:depth])] = int(counts[same].sum())
        at += len(splitter)
    return found


def _splitters(rows: DataFrame, max_words: int) -> list[list[bytes]]:
    """Beginnings of suffixes that divide all into buckets.  Which are drawn changes how even these are, not the result."""
    drawn = rows.withColumn("n", F.floor(F.octet_length("text") * (SAMPLES / BUCKET) + F.rand(1))).where("n > 0").select(
        "lang", "text", F.explode(F.sequence(F.lit(1).cast("long"), "n")))
    begin = (F.rand(2) * F.length("text")).cast("int") + 1
    # Words are cut short here, so a splitter takes 200 characters at most.
    near = F.regexp_replace(F.substr("text", begin, F.lit(160)), f"^[^ \t{BREAKS}]*[ \t{BREAKS}]+", "")
    words = F.split(F.trim(ascii_lower(F.regexp_extract(near, f"^[^{BREAKS}]*", 0))), "[ \t]+")
    suffix = F.concat(F.array(F.substring("lang", 1, 40)), F.slice(F.array_remove(words, ""), 1, max_words))
    numbered = with_row_index(drawn.select(suffix.alias("suffix")), "suffix", "i")
    chosen = numbered.where(F.col("i") % SAMPLES == SAMPLES - 1).select("suffix").distinct()
    return sorted([w.encode() for w in r["suffix"]] for r in chosen.collect())


def count_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = MAX_WORDS,
                  min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, words, n): how often each phrase of up to ``max_words`` words occurs in a language, from ``min_count`` on.

    An empty list of words counts all words of the language.  A-Z are
    lower-cased, a phrase never spans a punctuation mark or line break, and
    occurrences may overlap.  Null texts are empty, and a null language is ``und``.
    """
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    splitters = rows.sparkSession.sparkContext.broadcast(_splitters(rows, max_words))

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // CHUNK
            for at, end in zip(edges := np.append(np.flatnonzero(np.diff(sizes, prepend=-1)), len(sizes)), edges[1:]):
                part = batch.slice(at, end - at)
                for bucket, words, suffixes, counts in sorted_suffixes(
                        part["text"].to_pylist(), part["lang"].to_pylist(), splitters.value, max_words):
                    packed = zstandard.compress(pickle.dumps((words.to_pylist(), suffixes, counts)), 1)
                    yield pa.RecordBatch.from_arrays([pa.array([bucket]), pa.array([packed])], ["bucket", "part"])

    def counted(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        words, suffixes, counts = zip(*[pickle.loads(zstandard.decompress(p.as_buffer())) for p in table["part"]])
        words = [pa.array(w, pa.large_binary()) for w in words]
        found = count_bucket(words, suffixes, np.concatenate(counts), splitters.value[max(0, bucket - 1):bucket + 1], min_count)
        return pa.table({"prefix": pa.array([[w.decode() for w in p] for p in found], pa.list_(pa.string())),
                         "n": pa.array(list(found.values()), pa.int64())})

    binary = rows.select(F.col("text").cast("binary"), F.col("lang").cast("binary"))
    buckets = binary.mapInArrow(routed, "bucket bigint, part binary")
    parts = buckets.groupBy("bucket").applyInArrow(counted, "prefix array<string>, n bigint")
    whole = parts.groupBy("prefix").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    return whole.select(F.col("prefix")[0].alias("lang"), F.slice("prefix", 2, max_words).alias("words"), "n")


def collocations(counts: DataFrame, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's phrases whose parts attract each other most.

    ``counts`` comes from ``count_phrases``.  A phrase that occurs ``a`` times is
    cut where its parts, with ``l`` and ``r`` occurrences, explain it best; the score
    is 1000 times how much more often they meet than by chance among ``n`` words.
    Phrases that occur only within one longer phrase are left out.
    """
    counts = stored(counts.withColumn("phrase", F.array_join("words", " ")).withColumn("size", F.size("words")))
    phrases, part = counts.where("size > 1"), counts.where("size > 0")
    total = counts.where("size = 0").select("lang", F.col("n").alias("total"))
    # A phrase is never rarer than what holds it, so it is enough to look at phrases one word longer.
    inner = F.explode(F.array(F.array_join(F.slice("words", 1, F.col("size") - 1), " "), F.array_join(F.slice("words", 2, F.col("size") - 1), " ")))
    holders = phrases.where("size > 2").select("lang", inner.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("n"))
    alone = phrases.join(holders, ["lang", "phrase", "n"], "left_anti")
    cut = alone.select("lang", "phrase", F.col("n").alias("a"), "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.withColumn("left", F.array_join(F.slice("words", 1, F.col("k")), " ")).withColumn(
        "right", F.array_join(F.slice("words", F.col("k") + 1, F.col("size")), " ")).drop("words", "size")
    cut = cut.join(part.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"]).join(
        part.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]).join(total, "lang")
    exact = lambda name: F.col(name).cast("decimal(18,0)")
    score = F.call_function("div", exact("a") * 1000 * exact("total"), exact("l") * exact("r"))
    best = cut.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r", "total")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    return best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "cut.a", "cut.l", "cut.r", F.col("cut.total").alias("n"), "cut.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language among all documents."""
    return collocations(count_phrases(read_text_table(spark, tables_dir)))
