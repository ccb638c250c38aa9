"""Phrase counts and collocations against plain counting of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from riskfold.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n long, words string, bucket int"


def expected(rows, least, top):
    counts, totals = {}, Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.setdefault(lang or "und", Counter()).update(
                tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    result = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if a >= frequent[p[i:i + k]]}
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        result += [(lang, i, p.decode(), -a, l, r, totals[lang], -score)
                   for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    vocabulary = ["of", "The", "and", "é", "und", "new", "york", "times", "a", "b c", "-"]
    texts = ["".join(draw.choice(vocabulary) + draw.choice([" ", " ", " ", "\t", "  ", ", ", ".\n"]) for _ in range(80)) for _ in range(60)]
    texts += ["in new york times square"] * 40 + ["same same " * 3000, "x" * 50_000, "", None, " ,.\n", "The"]
    return [(i, t, ["en", "de", None][i % 3], 5, "w", 1) for i, t in enumerate(texts)]


@pytest.mark.parametrize("bucket", [1 << 24, 2_000])
def test_collocations_against_counting_all_phrases(spark, rows, monkeypatch, bucket):
    monkeypatch.setattr(phrases, "BUCKET", bucket)
    monkeypatch.setattr(phrases, "CHUNK", 4_000)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = phrases.collocations(phrases.count_phrases(docs, min_count=12), top=30)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(rows, 12, 30)


def test_only_frequent_prefixes_are_followed():
    draw = np.random.default_rng(1)
    suffixes, counts = draw.integers(0, 5, (4, 3000)).astype(np.int32), draw.integers(1, 4, 3000)
    for k in range(1, 4):
        suffixes[k][suffixes[k - 1] == 0] = 0
    every = Counter()
    for suffix, n in zip(suffixes.T.tolist(), counts.tolist()):
        for k in range(1, 5):
            if suffix[k - 1]:
                every[tuple(suffix[:k])] += n
    found = {tuple(suffixes[:k, i].tolist()): n for i, k, n in phrases.frequent_prefixes(suffixes, counts, 60)}
    assert found == {p: n for p, n in every.items() if n >= 60}


def test_no_documents_have_no_phrases(spark, rows):
    nothing = spark.createDataFrame(rows[:1], SCHEMA).where("doc_id < 0")
    assert phrases.collocations(phrases.count_phrases(nothing)).count() == 0
