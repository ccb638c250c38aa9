"""Tell the language of texts, word by word, also where a text switches.

A linear-chain conditional random field labels every word.  A word speaks for a
language by its affixes, its three-byte windows and itself; learned transitions
say how likely the language changes from one word to the next.  The
forward-backward algorithm turns both into the probability of each language at
each word, and a text gets the language with the highest mean.

The model learns on the Spark driver from a bounded sample of labelled texts,
and all texts are then labelled in parallel, whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfold.llm.text import read_text_table

UNKNOWN = "und"
#: Texts per language to learn from.
SAMPLE_TEXTS = 200
EPOCHS, BATCH_WORDS, RATE, DECAY = 4, 20_000, 0.3, 1e-4
#: Learning sees texts of several languages joined into one, switching after so many words on average.
SWITCH_WORDS = 25
#: Bytes of text that are labelled in one go.
CHUNK = 1 << 20

_SLOTS = 1 << 16
_LETTER = np.zeros(256, bool)
_LETTER[ord("a"):ord("z") + 1] = _LETTER[128:] = True
_POWERS = np.cumprod(np.full(1 << 10, 0x100000001B3, np.uint64))


def _slot(x: np.ndarray, kind: int) -> np.ndarray:
    return ((x.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64) + kind * _SLOTS


@dataclass
class Words:
    """Features of the words of some texts: each a row of the weight table."""

    starts: np.ndarray  # first byte of each word
    first: np.ndarray  # its first entry in windows
    windows: np.ndarray  # a feature for every letter with its neighbours
    single: np.ndarray  # (words, 3): beginning, end, whole word

    @classmethod
    def of(cls, lowered: bytes) -> Words:
        data = np.frombuffer(b"    " + lowered + b"    ", np.uint8)
        letter = _LETTER[data]
        data = np.where(letter, data, 32).astype(np.uint32)
        at = np.flatnonzero(letter)
        starts = at[~letter[at - 1]]
        ends = at[~letter[at + 1]]
        first = np.searchsorted(at, starts)
        sizes = ends - starts + 1
        windows = _slot(data[at - 1] | data[at] << 8 | data[at + 1] << 16, 0)
        begin = sum(np.where(sizes > i, data[starts + i], 32) << 8 * i for i in range(4))
        end = sum(np.where(sizes > i, data[ends - i], 32) << 8 * i for i in range(4))
        power = _POWERS[np.minimum(at - np.repeat(starts, sizes), len(_POWERS) - 1)]
        whole = np.add.reduceat(data[at] * power, first) if len(first) else np.empty(0, np.uint64)
        return cls(starts - 4, first, windows, np.stack([_slot(begin, 1), _slot(end, 2), _slot(whole, 3)], 1))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.windows], self.first) + weights[self.single].sum(1)


def forward_backward(scores: np.ndarray, transitions: np.ndarray, fresh: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each word, and expected number of each transition.

    ``fresh`` marks the first word of each text.  The words are cut into
    columns that are worked side by side: first the product of each column's
    steps, which gives what enters every column, then the columns themselves.
    """
    n, labels = scores.shape
    columns = max(1, min(2048, n // 8))
    rows = -(-n // columns)
    local = np.ones((columns * rows, labels), np.float32)
    local[:n] = np.exp(scores - scores.max(1, keepdims=True))
    starts = np.ones(columns * rows, bool)
    starts[:n] = fresh
    local = local.reshape(columns, rows, labels).swapaxes(0, 1).copy()
    starts = starts.reshape(columns, rows).T[:, :, None]
    step = np.exp(transitions - transitions.max()).astype(np.float32)

    product = np.tile(np.eye(labels, dtype=np.float32), (columns, 1, 1))
    for k in range(rows):
        moved = np.where(starts[k][:, :, None], product.sum(2, keepdims=True), (product.reshape(-1, labels) @ step).reshape(product.shape))
        product = moved * local[k][:, None, :]
        product /= product.sum((1, 2), keepdims=True)
    enter, leave = np.ones((columns, labels), np.float32), np.ones((columns, labels), np.float32)
    for c in range(1, columns):
        v = enter[c - 1] @ product[c - 1]
        enter[c] = v / v.sum()
        u = product[columns - c] @ leave[columns - c]
        leave[columns - c - 1] = u / u.sum()

    ahead = np.empty_like(local)
    state = enter
    for k in range(rows):
        state = np.where(starts[k], 1.0, state @ step) * local[k]
        state /= state.sum(1, keepdims=True)
        ahead[k] = state
    pairs = np.zeros((labels, labels))
    chances = np.empty_like(local)
    back = leave
    for k in range(rows - 1, -1, -1):
        both = ahead[k] * back
        chances[k] = both / both.sum(1, keepdims=True)
        here = local[k] * back
        before = ahead[k - 1] if k else enter
        weight = np.where(starts[k][:, 0], 0, 1 / np.maximum(((before @ step) * here).sum(1), 1e-30))
        pairs += step * ((before * weight[:, None]).T @ here)
        back = np.where(starts[k], 1.0, here @ step.T)
        back /= back.sum(1, keepdims=True)
    return chances.swapaxes(0, 1).reshape(-1, labels)[:n], pairs


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and mean probability of each text; texts are in lower case."""
        raw = [t.encode("utf-8", "replace") for t in texts]
        words = Words.of(b" ".join(raw))
        if not len(words.starts) or not self.labels:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        text = np.searchsorted(np.cumsum([len(r) + 1 for r in raw]), words.starts, "right")
        fresh = np.concatenate(([True], text[1:] != text[:-1]))
        chances, _ = forward_backward(words.scores(self.weights), self.transitions, fresh)
        begins = np.flatnonzero(fresh)
        means = np.add.reduceat(chances, begins, dtype=np.float64) / np.diff(np.append(begins, len(text)))[:, None]
        found, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for t, row in zip(text[begins], means):
            best = int(row.argmax())
            found[t], scores[t] = self.labels[best], min(1.0, row[best])
        return found, scores


def fit_language_model(texts: list[str], languages: list[str], seed: int = 0) -> LanguageModel:
    """Learn from texts in lower case by stochastic gradient, with steps that shrink per weight."""
    labels = sorted(set(languages))
    model = LanguageModel(labels, np.zeros((4 * _SLOTS, len(labels)), np.float32), np.zeros((len(labels),) * 2))
    if not labels:
        return model
    draw = np.random.default_rng(seed)
    runs = []
    for text, language in zip(texts, languages):
        split = text.split()
        while split:
            size = 1 + draw.poisson(SWITCH_WORDS)
            runs.append((" ".join(split[:size]).encode("utf-8", "replace"), labels.index(language), size))
            split = split[size:]
    seen, seen_moves = np.full_like(model.weights, 1e-6), np.full_like(model.transitions, 1e-6)
    per_batch = max(1, BATCH_WORDS // SWITCH_WORDS)
    for _ in range(EPOCHS):
        order = draw.permutation(len(runs))
        for at in range(0, len(order), per_batch):
            batch = [runs[i] for i in order[at:at + per_batch]]
            words = Words.of(b" ".join(b[0] for b in batch))
            if not len(words.starts):
                continue
            run = np.searchsorted(np.cumsum([len(b[0]) + 1 for b in batch]), words.starts, "right")
            truth = np.array([b[1] for b in batch])[run]
            fresh = np.zeros(len(truth), bool)
            fresh[0] = True
            chances, pairs = forward_backward(words.scores(model.weights), model.transitions, fresh)
            missing = -chances.astype(np.float64)
            missing[np.arange(len(truth)), truth] += 1
            sizes = np.diff(np.append(words.first, len(words.windows)))
            slots = np.concatenate([words.windows, words.single.T.ravel()])
            used, slots = np.unique(slots, return_inverse=True)
            for k in range(len(labels)):
                gains = np.concatenate([np.repeat(missing[:, k], sizes), np.tile(missing[:, k], 3)])
                gradient = np.bincount(slots, gains, len(used)) - DECAY * model.weights[used, k]
                seen[used, k] += gradient**2
                model.weights[used, k] += RATE * gradient / np.sqrt(seen[used, k])
            moves = -pairs
            np.add.at(moves, (truth[:-1], truth[1:]), 1)
            seen_moves += moves**2
            model.transitions += RATE * moves / np.sqrt(seen_moves)
    return model


def sample_labelled(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """(text, lang): up to ``SAMPLE_TEXTS`` texts per language, in an order that a hash of the id sets.

    Hashes alone are ranked first, so texts are only read for the rows chosen.
    """
    order = F.xxhash64(id_col)
    ranked = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), order.alias("order")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("order"))).where(F.col("rank") <= SAMPLE_TEXTS)
    last = ranked.groupBy("lang").agg(F.max("order").alias("last")).collect()
    if not last:
        return docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).limit(0)
    # The model holds every language anyway, so their last places fit into a condition.
    chosen = order <= F.create_map(*[F.lit(v) for r in last for v in r])[F.col(lang_col)]
    rows = docs.where(F.col(text_col).isNotNull() & chosen).select(
        F.lower(text_col).alias("text"), F.col(lang_col).alias("lang"), order.alias("order"))
    return rows.orderBy("order", "text").limit(100 * SAMPLE_TEXTS).select("text", "lang")


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> LanguageModel:
    sample = sample_labelled(labelled, text_col, lang_col, id_col).collect()
    return fit_language_model([r["text"] for r in sample], [r["lang"] for r in sample])


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, instead of columns of these names.

    A text that is null or has no letter gets ``und`` and score 0.
    """
    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    rows = docs.select(F.struct(*[F.col(c) for c in others]).alias("doc"))

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).field(text_col)
            chunk = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy()) // CHUNK
            edges = np.append(np.flatnonzero(np.diff(chunk, prepend=-1)), len(chunk)).tolist()
            for at, end in zip(edges, edges[1:]):
                now = [t if t and any(map(str.isalpha, t)) else "" for t in texts.slice(at, end - at).to_pylist()]
                found, scores = model.label([t.lower() for t in now])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, end - at), pa.array(found, pa.string()), pa.array(scores)],
                    ["doc", "lang_pred", "score"])

    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(labelled, f"doc {kind}, lang_pred string, score double").select("doc.*", "lang_pred", "score")


def is_held_out(doc_id: Column) -> Column:
    """A third of all documents, by id, which no model learns from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document: its predicted language, how sure that is, and whether it was held out from learning."""
    docs = read_text_table(spark, tables_dir)
    model = learn_languages(docs.where(~is_held_out(F.col("doc_id"))))
    found = predict_languages(docs.select("doc_id", "text", is_held_out(F.col("doc_id")).alias("held_out")).select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")
