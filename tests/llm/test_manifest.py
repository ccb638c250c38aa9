"""The manifest of small tables against trees built in plain Python."""

from __future__ import annotations

import hashlib

import pytest

from riskfold.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, proof int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tree(digests):
    """Root, and for each leaf the digests beside its path, from the leaf up."""
    steps, nodes = [[] for _ in digests], [(d, [i]) for i, d in enumerate(digests)]
    while len(nodes) > 1:
        above = []
        for run in (nodes[a:a + 3] for a in range(0, len(nodes), 3)):
            for k, (_, leaves) in enumerate(run):
                for i in leaves:
                    steps[i].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1:])))
            above.append((digest(*[d for d, _ in run]), sum((leaves for _, leaves in run), [])))
        nodes = above
    return nodes[0][0], steps


def expected(rows):
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0], leaf(r))):
        groups.setdefault(r[1], []).append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf(r) for r in groups[s]]) for s in names]
    root, above = tree([t[0] for t in trees])
    return sorted((r[0], leaf(r), sub, root, steps + up) for s, (sub, paths), up in zip(names, trees, above)
                  for r, steps in zip(groups[s], paths))


@pytest.fixture(scope="module")
def rows():
    sizes = {"many": 60, "é": 28, "Z": 9, "one": 1, None: 4}
    rows = [(len(sizes) * i + k, s, "en" if i % 3 else None, None if i % 5 == 0 else i, f"line {i}\nend", "x", 1)
            for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    return [*rows, rows[7], rows[7], (900, "many", "en", 0, "", "x", 1), (901, "many", None, None, None, "x", 1),
            (902, "many", "en", 5, "é" * 50_000, "x", 1)]


@pytest.mark.parametrize("band", [2, 5])
def test_every_row_has_its_place_in_the_tree(spark, rows, monkeypatch, band):
    monkeypatch.setattr(manifest, "BAND", band)
    built = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA))
    assert built.columns == ["doc_id", "leaf", "subroot", "root", "proof"]
    assert sorted((*r[:4], [tuple(s) for s in r["proof"]]) for r in built.collect()) == expected(rows)


def test_changed_and_missing_rows_are_found(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    built = manifest.build_manifest(docs)
    found = docs.where("doc_id <> 10").selectExpr("*").replace("line 4\nend", "line 4 end", "text")
    checked = {r["doc_id"]: (r["folded_root"] is not None, r["verified"]) for r in manifest.verify_rows(found, built).collect()}
    changed = {r[0] for r in rows if r[4] == "line 4\nend"}
    assert {i for i, (_, ok) in checked.items() if not ok} == changed | {10} and checked[10] == (False, False)


def test_small_and_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows[:1], SCHEMA)
    alone = manifest.build_manifest(docs).first()
    assert alone["leaf"] == alone["subroot"] == alone["root"] == leaf(rows[0]) and alone["proof"] == []
    nothing = docs.where("doc_id < 0")
    assert manifest.verify_rows(nothing, manifest.build_manifest(nothing)).count() == 0
