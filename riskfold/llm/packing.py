"""Pack documents into token sequences of fixed length with little padding.

Documents stay in order and are joined into one stream of tokens.  The stream
may be cut at the end of a document, at a small price at the end of a sentence,
and at a higher one inside it.  Dynamic programming finds the cuts that
minimise padding plus these prices: the best last cut before a position is the
least of a sliding window of earlier ones, which a queue with rising values
gives at once.  Sequences are padded to full length unless a power of two long.

Every task packs its own part of the input, in bounded stretches, so nothing is
shuffled and memory does not grow with the table.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskfold.llm.text import read_text_table

SEQUENCE_TOKENS = 2048
SHORTEST = 256
END_OF_DOCUMENT = 1
#: Prices in tokens of padding: a cut after a sentence, a cut inside one, and a further sequence.
SENTENCE_CUT, INNER_CUT, SEQUENCE = 8.0, 32.0, 32.0
#: Sentences longer than this may be cut inside, at multiples of it.
INNER_STEP = 64
#: Tokens that are packed in one go.
STRETCH = 1 << 20
#: Characters of words whose ids are kept, each word counting 16 more.
_CACHED_CHARS = 8_000_000
_SPACES_MEET = re.compile(r" \s|[^\S ] ")
#: Byte-level vocabularies spell printable bytes as their Latin-1 characters and the others, in order, from U+0100 on.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_SPELLING = {byte: 256 + n for n, byte in enumerate(_UNPRINTABLE)}


class WordTokenizer:
    """A byte-level tokenizer that keeps the ids of words it has seen.

    This vocabulary never joins a single space with the word before it, so a
    text is the sum of its words, each with the space before it.  Texts where
    spaces touch other white space are tokenized whole.
    """

    def __init__(self, definition: str):
        # Spark already keeps every core busy with a task of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.stops = dict(zip(".,", self._encode([".", ","])))
        self.after_space: dict[str, bytes] = {}
        self.cached = 0

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters alone, each with a space before it.

        The tokenizer never splits these before merging, so its model can take them directly.
        """
        space = chr(_SPELLING[32])
        spelled = [space + (w if w.isascii() else w.encode().decode("latin-1").translate(_SPELLING)) for w in words]
        return [array("I", [t.id for t in self.model.tokenize(w)]).tobytes() for w in spelled]

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        if self.cached > _CACHED_CHARS:
            self.after_space, self.cached = {}, 0
        split = [[t] if t[:1] == " " or t[-1:] == " " or _SPACES_MEET.search(t) else t.split(" ") for t in texts]
        rest = [words[1:] for words in split]
        new = set().union(*rest).difference(self.after_space)
        # A full stop or comma after letters is a token of its own, so such words need only their letters encoded.
        stopped = [w for w in new if w[-1] in self.stops and w[:-1].isalpha()]
        plain = new.difference(stopped).union([w[:-1] for w in stopped]).difference(self.after_space)
        letters = list(filter(str.isalpha, plain))
        mixed = list(plain.difference(letters))
        self.after_space.update(zip(letters, self._encode_letters(letters)))
        self.after_space.update(zip(mixed, self._encode([" " + w for w in mixed])))
        self.after_space.update([(w, self.after_space[w[:-1]] + self.stops[w[-1]]) for w in stopped])
        self.cached += sum(map(len, new)) + 16 * len(new)
        begins = self._encode([words[0] for words in split])
        return [np.frombuffer(begin + b"".join(map(self.after_space.__getitem__, words)), "<u4")
                for begin, words in zip(begins, rest)]

    def sentence_ends(self) -> np.ndarray:
        """For each id, whether its token ends a sentence or a line."""
        ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, number in self.tokenizer.get_vocab().items():
            ends[number] = token.endswith((".", "!", "?", "Ċ"))  # the last stands for a line feed
        return ends


@lru_cache(1)
def _tokenizer(definition: str) -> tuple[WordTokenizer, np.ndarray]:
    """The tokenizer and its sentence ends, made once in each Python worker."""
    words = WordTokenizer(definition)
    return words, words.sentence_ends()


def best_cuts(positions: list[int], prices: list[float], longest: int = SEQUENCE_TOKENS,
              shortest: int = SHORTEST) -> list[int]:
    """Where to cut a stream so that padding plus prices is least.

    ``positions`` are the possible cuts in rising order, from 0 to the end of
    the stream, at most ``longest`` apart; returns the chosen ones.
    """
    places = np.array(positions)
    earlier = []
    length = longest // 2
    while length >= shortest:  # a sequence of this length needs no padding
        at = np.searchsorted(places, places - length)
        earlier.append(np.where(places[at] == places - length, at, -1).tolist())
        length //= 2
    cost, came_from, rank = [0.0], [0], [0.0]
    queue = deque([0])
    for j in range(1, len(positions)):
        here = positions[j]
        while here - positions[queue[0]] > longest:
            queue.popleft()
        i = queue[0]
        least = rank[i] + longest - here
        for unpadded in earlier:
            k = unpadded[j]
            if k >= 0 and cost[k] < least:
                i, least = k, cost[k]
        least += prices[j] + SEQUENCE
        cost.append(least)
        came_from.append(i)
        rank.append(least + here)
        while queue and rank[queue[-1]] >= rank[j]:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(positions) - 1
    while j:
        cuts.append(positions[j])
        j = came_from[j]
    return [0, *cuts[::-1]]


def _stretch_cuts(stream: np.ndarray, ends: np.ndarray, is_end: np.ndarray) -> np.ndarray:
    """Cuts of one stretch of tokens, in which documents end at ``ends``."""
    price = np.full(len(stream) + 1, np.inf)
    price[1:][is_end[stream]] = SENTENCE_CUT
    price[0] = price[ends] = 0.0
    known = np.flatnonzero(price < np.inf)
    for start, gap in zip(known[:-1], np.diff(known)):
        if gap > INNER_STEP:
            price[start + INNER_STEP:start + gap:INNER_STEP] = INNER_CUT
    positions = np.flatnonzero(price < np.inf)
    return np.array(best_cuts(positions.tolist(), price[positions].tolist()))


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of the packed sequences: (id, start, length, doc_tokens, sequence_id, offset, ids).

    A piece is a run of one document's tokens within one sequence: ``start``
    counts from the document's first token, ``offset`` from the sequence's, and
    ``ids`` holds the tokens as little-endian unsigned 32-bit integers.  Every
    document ends with token 1, so a null or empty text is that token alone.
    Repeated rows are packed each time; ``sequence_id`` is unique, not gapless.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    names = [id_col, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    kind = docs.schema[id_col].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, is_end = _tokenizer(definition)
        sequence = TaskContext.get().partitionId() << 33

        def pieces(ids: list, tokens: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            """Pieces of whole documents; a document longer than a stretch is cut at multiples of it."""
            nonlocal sequence
            stream = np.concatenate(tokens)
            ends = np.cumsum([len(t) for t in tokens])
            cuts = [np.zeros(1, np.int64)]
            for at in range(0, len(stream), 2 * STRETCH):
                part = stream[at:at + 2 * STRETCH]
                cuts.append(at + _stretch_cuts(part, ends[(ends > at) & (ends <= at + len(part))] - at, is_end)[1:])
            cuts = np.concatenate(cuts)
            starts = np.union1d(cuts[:-1], ends[:-1])
            lengths = np.diff(np.append(starts, len(stream)))
            doc = np.searchsorted(ends, starts, "right")
            begins = np.concatenate(([0], ends[:-1]))
            within = np.searchsorted(cuts, starts, "right") - 1
            raw = stream.tobytes()
            yield pa.RecordBatch.from_arrays([
                pa.array([ids[d] for d in doc], docs_type),
                pa.array(starts - begins[doc]), pa.array(lengths), pa.array((ends - begins)[doc]),
                pa.array(sequence + within), pa.array(starts - cuts[within]),
                pa.array([raw[4 * a:4 * (a + n)] for a, n in zip(starts.tolist(), lengths.tolist())], pa.binary()),
            ], names)
            sequence += len(cuts) - 1

        ids, tokens, held, docs_type = [], [], 0, None
        for batch in batches:
            docs_type = batch.schema.field(0).type
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256)
                ids += rows.column(0).to_pylist()
                for t in words.ids([t or "" for t in rows.column(1).to_pylist()]):
                    tokens.append(np.append(t, np.uint32(END_OF_DOCUMENT)))
                    held += len(tokens[-1])
                if held >= STRETCH:
                    yield from pieces(ids, tokens)
                    ids, tokens, held = [], [], 0
        if ids:
            yield from pieces(ids, tokens)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        packed, f"{id_col} {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its token ids."""
    pieces = pack_documents(read_text_table(spark, tables_dir), tokenizer_file or default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
