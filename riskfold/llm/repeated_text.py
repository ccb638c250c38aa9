"""Find and remove passages that occur more than once anywhere in a corpus.

A string of ``min_bytes`` bytes is repeated if an equal one starts elsewhere,
in another document or the same.  The work is split without losing any match:

1. Every string of that length has an anchor, the piece in it with the least
   hash.  Equal strings have equal anchors at equal places, so strings are
   compared only where anchors agree, and most anchors occur once.
2. Neighbouring strings with one anchor form a snippet.  Snippets with the same
   hash are the same text and repeated as a whole; of these only the first goes on.
3. The different snippets of an anchor are put in suffix order.  In it, the
   nearest suffix on either side that starts earlier in the corpus is the
   longest previous factor.  Ties over the full length are in order of position,
   so a suffix has an earlier match if it equals its predecessor and a later one
   if it equals its successor.
4. An anchor with too many strings for one task is split by what equal strings
   share: first the bytes common to a few neighbouring places, then the whole
   string.  Hashes of these are counted, so no task holds the group.

Either all copies of a passage can be removed or all but the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.text import read_text_table, stored

MIN_BYTES = 400
ANCHOR_BYTES = 64
#: Bytes of text whose anchors are found in one go, and suffixes that are sorted in one go.
CHUNK, SUFFIXES = 1 << 18, 50_000
#: Neighbouring places that are judged together first, and parts over which the rows of one group are spread.
PLACES, PARTS = 16, 16
_BYTE_CODES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _piece_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position; ``size`` is a power of two."""
    hashes, power, width = _BYTE_CODES[data], _BASE, 1
    while width < size:
        hashes = hashes[:-width] * np.uint64(power) + hashes[width:]
        power, width = power * power % (1 << 64), 2 * width
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _least_of_next(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each ``size`` values in a row."""
    count = len(values) - size + 1
    padded = np.full(-(-len(values) // size) * size, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, size)
    up_to = np.minimum.accumulate(blocks, 1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(onward[:count], up_to[size - 1:size - 1 + count])


def snippets(texts: list[bytes], min_bytes: int = MIN_BYTES) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: text, first string's start, strings, anchor's place in the run, and two hashes."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    none = (np.empty(0, np.int64),) * 6
    if len(data) < min_bytes:
        return none
    hashes = _piece_hashes(data, ANCHOR_BYTES)
    low = np.uint64((1 << int(len(hashes)).bit_length()) - 1)
    # The position in the low bits lets the leftmost of equal pieces win.
    least = _least_of_next((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), min_bytes - ANCHOR_BYTES + 1)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    starts = np.flatnonzero(np.arange(len(least)) + min_bytes <= np.repeat(ends, sizes)[:len(least)])
    if not len(starts):
        return none
    anchors = (least[starts] & low).astype(np.int64)
    new = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    first, strings, anchors = starts[new], np.diff(np.append(new, len(starts))), anchors[new]
    raw = memoryview(data)
    whole = np.array([xxhash.xxh3_64_intdigest(raw[a:a + n + min_bytes - 1])
                      for a, n in zip(first.tolist(), strings.tolist())], np.uint64)
    text = np.searchsorted(ends, first, "right")
    return text, first - (ends - sizes)[text], strings, anchors - first, hashes[anchors].view(np.int64), whole.view(np.int64)


def matches(texts: list[bytes], strings: np.ndarray, anchors: np.ndarray,
            min_bytes: int = MIN_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Whether each string has an earlier and a later match, for snippets given in order of position."""
    owner = np.repeat(np.arange(len(texts)), strings)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    earlier, later = np.zeros(len(owner), bool), np.zeros(len(owner), bool)
    parts = [np.arange(len(owner))]
    if len(owner) > SUFFIXES:
        # Equal strings lie at equal places around their anchor, so each place can be sorted by itself.
        place = start - anchors[owner]
        by_place = np.argsort(place, kind="stable")
        edges = np.flatnonzero(np.diff(place[by_place])) + 1
        cuts, last = [], 0
        for at, following in zip(edges, [*edges[1:], len(owner)]):
            if following - last > SUFFIXES:
                cuts.append(at)
                last = at
        parts = np.split(by_place, cuts)
    for part in parts:
        suffixes = [texts[t][a:a + min_bytes] for t, a in zip(owner[part].tolist(), start[part].tolist())]
        order = sorted(range(len(part)), key=suffixes.__getitem__)
        in_order = [suffixes[i] for i in order]
        equal = np.fromiter(map(bytes.__eq__, in_order[1:], in_order), bool, len(part) - 1)
        order = part[np.array(order)]
        earlier[order[1:][equal]] = True
        later[order[:-1][equal]] = True
    return earlier, later


def _runs(flags: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0])))).reshape(-1, 2)
    return [{"from": int(a), "to": int(b)} for a, b in edges]


def _same_row(left: str, right: str) -> str:
    return f"{left}.id <=> {right}.id AND {left}.text_key = {right}.text_key"


def _find_snippets(rows: DataFrame, min_bytes: int) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            at = 0
            while at < len(texts):
                end, size = at, 0
                while end < len(texts) and (end == at or size < CHUNK):
                    size += len(texts[end])
                    end += 1
                text, *columns = snippets(texts[at:end], min_bytes)
                owners = batch.slice(at, end - at).select([0, 1]).take(pa.array(text))
                yield pa.RecordBatch.from_arrays(
                    [*owners.columns, *map(pa.array, columns)],
                    ["id", "text_key", "start", "strings", "place", "anchor", "snippet"])
                at = end

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "text_key", F.col("text").cast("binary")).mapInArrow(
        found, f"id {kind}, text_key bigint, start bigint, strings bigint, place bigint, anchor bigint, snippet bigint")


def _cut_out(rows: DataFrame, wanted: DataFrame, min_bytes: int) -> DataFrame:
    """``wanted`` snippets with their bytes."""
    lists = wanted.groupBy("first.id", "first.text_key").agg(F.collect_list(
        F.struct("anchor", "snippet", "strings", "place", "copies", "first")).alias("wanted"))
    texts = rows.alias("r").join(lists.alias("w"), F.expr(_same_row("r", "w")))
    return texts.select(F.col("r.text").cast("binary").alias("text"), F.explode("w.wanted").alias("s")).select(
        "s.*", F.substr("text", (F.col("s.first.start") + 1).cast("int"), (F.col("s.strings") + min_bytes - 1).cast("int")).alias("text"))


def _compare(cut: DataFrame, min_bytes: int) -> DataFrame:
    """``earlier`` and ``repeated``: runs of strings with an earlier match, and with any, in other snippets."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results(rows: pa.Table) -> pa.RecordBatch:
            # Repeated rows of a document bring the same snippet again, next to itself.
            key = np.stack([rows["anchor"].to_numpy(), rows["snippet"].to_numpy()])
            rows = rows.take(np.flatnonzero(np.concatenate(([True], (key[:, 1:] != key[:, :-1]).any(0)))))
            strings, places = rows["strings"].to_numpy(), rows["place"].to_numpy()
            earlier, later = matches(rows["text"].to_pylist(), strings, places, min_bytes)
            ends = np.cumsum(strings)[:-1]
            run = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
            return pa.RecordBatch.from_arrays([
                rows["anchor"].combine_chunks(), rows["snippet"].combine_chunks(),
                pa.array(list(map(_runs, np.split(earlier, ends))), run),
                pa.array(list(map(_runs, np.split(earlier | later, ends))), run)],
                ["anchor", "snippet", "earlier", "repeated"])

        held, size = [], 0  # whole anchors, and the beginning of the last one
        for batch in batches:
            anchor, strings = batch["anchor"].to_numpy(), batch["strings"].to_numpy()
            known = held[-1]["anchor"][-1].as_py() if held else anchor[0]
            last = 0
            for at in np.flatnonzero(np.diff(anchor, prepend=known)).tolist():
                size += int(strings[last:at].sum())
                if at > last:
                    held.append(batch.slice(last, at - last))
                    last = at
                if size >= SUFFIXES // 2:
                    yield results(pa.Table.from_batches(held))
                    held, size = [], 0
            held.append(batch.slice(last))
            size += int(strings[last:].sum())
        if held:
            yield results(pa.Table.from_batches(held))

    run = "array<struct<from:bigint,to:bigint>>"
    ordered = cut.repartition("anchor").sortWithinPartitions("anchor", "first").select(
        "anchor", "snippet", "strings", "place", "text")
    return ordered.mapInArrow(compared, f"anchor bigint, snippet bigint, earlier {run}, repeated {run}")


def _with_equals(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` that share ``keys`` with others, and the ``earliest`` of them."""
    groups = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.min("first").alias("earliest")).where("n > 1").drop("n")
    spread = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return rows.withColumn("part", F.pmod("snippet", F.lit(PARTS)).cast("int")).join(spread, [*keys, "part"])


def _as_runs(places: Column) -> Column:
    """Runs of consecutive numbers in a sorted array."""
    following = F.transform(places, lambda x: x + 1)
    return F.zip_with(F.array_except(places, following), F.array_except(following, places),
                      lambda a, b: F.struct(a.alias("from"), b.alias("to")))


def _compare_large(cut: DataFrame, min_bytes: int) -> DataFrame:
    """What ``_compare`` returns, for anchors with any number of strings; snippets without a match have no row."""
    place, strings = F.col("place"), F.col("strings")
    # A string's distance to its anchor sets its range; all strings of a range have these bytes in common.
    ranges = cut.select("anchor", "snippet", "first", "place", "text", F.explode(F.sequence(
        F.floor((place - strings + 1) / PLACES), F.floor(place / PLACES))).alias("range"))
    common = F.substr("text", (place - F.col("range") * PLACES + 1).cast("int"), F.lit(min_bytes - PLACES + 1))
    ranges = ranges.select("anchor", "snippet", "first", "range", F.xxhash64(common).alias("common"))
    open_ranges = _with_equals(ranges, ["anchor", "range", "common"]).groupBy("anchor", "snippet").agg(
        F.collect_list("range").alias("ranges"))
    starts = F.flatten(F.transform("ranges", lambda r: F.sequence(
        F.greatest(F.lit(0), place - r * PLACES - PLACES + 1), F.least(strings - 1, place - r * PLACES))))
    single = cut.join(open_ranges, ["anchor", "snippet"]).select(
        "anchor", "snippet", "first", "place", "text", F.explode(starts).alias("at"))
    single = single.select("anchor", "snippet", "first", "at", (place - F.col("at")).alias("distance"),
                           F.xxhash64(F.substr("text", (F.col("at") + 1).cast("int"), F.lit(min_bytes))).alias("string"))
    is_earliest = F.col("first").eqNullSafe(F.col("earliest"))
    return _with_equals(single, ["anchor", "distance", "string"]).groupBy("anchor", "snippet").agg(
        _as_runs(F.sort_array(F.collect_list(F.when(~is_earliest, F.col("at"))))).alias("earlier"),
        _as_runs(F.sort_array(F.collect_list("at"))).alias("repeated"))


def _compare_all(rows: DataFrame, mixed: DataFrame, min_bytes: int) -> DataFrame:
    large = stored(mixed.groupBy("anchor").agg(F.sum("strings").alias("n")).where(F.col("n") > SUFFIXES).select("anchor"))
    if large.isEmpty():
        return _compare(_cut_out(rows, mixed, min_bytes), min_bytes)
    # There are few large anchors: each has over SUFFIXES strings.
    chosen = lambda how: _cut_out(rows, mixed.join(F.broadcast(large), "anchor", how), min_bytes)
    return _compare(chosen("left_anti"), min_bytes).unionByName(_compare_large(stored(chosen("left_semi")), min_bytes))


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = MIN_BYTES,
                    keep_first: bool = True) -> DataFrame:
    """(id, text, removed, kept): each row's text, the byte ranges removed from it, and the bytes left.

    With ``keep_first`` the first copy of a passage stays, by id and position;
    else all copies go.  Ranges are judged on the texts as given, and merged.
    What is left may begin or end within a character.  Null texts are empty.
    Repeated rows of one document count as copies, but are treated alike, so
    ``keep_first`` keeps what it keeps of one of them in all.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    found = stored(_find_snippets(rows, min_bytes))
    anchors = found.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("snippet") != F.max("snippet")).alias("mixed")).where("n > 1").drop("n")
    hits = stored(found.join(anchors, "anchor"))
    distinct = stored(hits.groupBy("anchor", "snippet").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "text_key", "start")).alias("first"),
        F.first("strings").alias("strings"), F.first("place").alias("place"), F.first("mixed").alias("mixed")))
    compared = _compare_all(rows, distinct.where("mixed"), min_bytes)
    judged = distinct.select("anchor", "snippet", "copies", "first").join(compared, ["anchor", "snippet"], "left")

    every = F.array(F.struct(F.lit(0).cast("long").alias("from"), F.col("strings").alias("to")))
    if keep_first:
        is_first = F.struct("id", "text_key", "start").eqNullSafe(F.col("first"))
        runs = F.when(is_first, F.col("earlier")).otherwise(every)
    else:
        runs = F.when(F.col("copies") > 1, every).otherwise(F.col("repeated"))
    spans = hits.join(judged, ["anchor", "snippet"]).select("id", "text_key", "start", F.inline(runs)).select(
        "id", "text_key", F.struct((F.col("start") + F.col("from")).alias("start"),
                                   (F.col("start") + F.col("to") + min_bytes - 1).alias("end")).alias("span"))
    lists = spans.groupBy("id", "text_key").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    marked = rows.alias("r").join(lists.alias("s"), F.expr(_same_row("r", "s")), "left").select(
        "r.id", F.col("r.text").cast("binary").alias("text"), "s.spans")
    return _without(marked, id_col)


def _without(marked: DataFrame, id_col: str) -> DataFrame:
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                merged: list[list[int]] = []
                for s in spans or ():
                    if merged and s["start"] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], s["end"])
                    else:
                        merged.append([s["start"], s["end"]])
                edges = [0, *[x for s in merged for x in s], len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in merged])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(removed, span), pa.array(kept, pa.binary())],
                [id_col, "text", "removed", "kept"])

    kind = marked.schema["id"].dataType.simpleString()
    return marked.mapInArrow(
        cut, f"{id_col} {kind}, text binary, removed array<struct<start:bigint,end:bigint>>, kept binary")


def repeated_text_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document: its bytes, how many of them lie in repeated passages, and a hash of the others."""
    cleaned = remove_repeated(read_text_table(spark, tables_dir), keep_first=False)
    n_bytes = F.octet_length("text").cast("long")
    return cleaned.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
