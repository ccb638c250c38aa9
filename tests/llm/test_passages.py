"""Removed passages against a comparison of all windows of all documents."""

from __future__ import annotations

import random

import pytest

from riskfold.llm import passages

SCHEMA = "doc_id long, text string, id int, text_key string, removed int"


def expected(rows, window):
    first = {}
    texts = [(i, (t or "").encode().split()) for i, t, *_ in rows]
    for i, words in texts:
        for a in range(len(words) - window + 1):
            key = tuple(words[a:a + window])
            first[key] = min(i, first.get(key, i))
    result = []
    for i, words in texts:
        gone = {k for a in range(len(words) - window + 1) if first[tuple(words[a:a + window])] < i for k in range(a, a + window)}
        result.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    prose = lambda n: " ".join(draw.choice("abcdefghijklmnopqrst") for _ in range(n))
    common, long = prose(6), prose(90)
    texts = [prose(draw.randint(0, 80)) for _ in range(30)]
    texts += [f"{prose(9)} {common}  {prose(9)}" for _ in range(30)]
    texts += [long, long, f"{prose(8)}\n{long[20:120]}\t{prose(8)}", f"{long[:60]} X {long[62:]}", f"{long[60:]} {long[:60]}"]
    texts += [None, "", " \n", "a " * 400, "a " * 20_000, "é " * 30, "é x " * 30]
    rows = [(i, t, 1, "x", 0) for i, t in enumerate(texts)]
    draw.shuffle(rows)
    return [*rows, rows[3], (62, long + " other end", 1, "x", 0)]


@pytest.mark.parametrize("size,frequent", [(1 << 23, False), (900, False), (900, True)])
def test_removed_words_against_all_windows(spark, rows, monkeypatch, size, frequent):
    monkeypatch.setattr(passages, "CHUNK", size)
    monkeypatch.setattr(passages, "BUCKET", size)
    monkeypatch.setattr(passages, "SAMPLE", 1.0 if frequent else 0.01)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = passages.drop_repeated_passages(docs, window=8, seed=3)
    assert found.columns == ["doc_id", "n_words", "removed", "kept"]
    got = sorted((r["doc_id"], r["n_words"], sum(s["end"] - s["start"] for s in r["removed"]), r["kept"]) for r in found.collect())
    assert got == expected(rows, 8)


def test_no_documents(spark, rows):
    assert passages.drop_repeated_passages(spark.createDataFrame(rows[:1], SCHEMA).where("doc_id < -1")).count() == 0
