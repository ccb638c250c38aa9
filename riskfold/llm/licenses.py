"""Find licence notices in texts and measure how far their wording departs from the standard one.

Words that mention licensing are cues.  The words around each, across line
breaks, are aligned with the standard wordings: a notice is any stretch that few
changed words turn into one, if it names the same licence and version.  Where
notices overlap, the one that agrees in most words stays.  How much a
dictionary of the licence's wordings shortens the stretch is given as well.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.text import read_text_table

#: Wordings in which a text is placed under each licence.
NOTICES = {
    "AGPL-3.0": ("Licensed under the GNU Affero General Public License, version 3.",),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ),
    "BSD": (
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC0-1.0": ("Released under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",),
    "LGPL-3.0": ("This work is licensed under the GNU Lesser General Public License, version 3.",),
    "MIT": (
        "Released under the MIT License.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "all rights reserved": ("All rights reserved.",),
}
CANDIDATE = (r"(?i)licen[cs]e|creative\W+commons|\bCC0?\b|rights\W+reserved|permission\W+is\W+hereby"
             r"|redistribution\W+and\W+use|waived\W+all\W+copyright")
#: The share of a wording's words that may differ.
MOST_DIFFERENT = 0.25
#: Words that tell licences apart, besides numbers; a notice must have those of the wording and no others.
NAMING = frozenset("affero apache bsd cc cc0 gnu lesser library mit mozilla nc nd noderivatives noncommercial sa sharealike".split())
_WORDS = re.compile(r"[\w.]*\w")
_VERSION = re.compile(r"^v(?=\d)|(?<=\d)\.0$")
_CHANGE = 1 << 32


def _normal(word: str) -> str:
    return _VERSION.sub("", word.lower())


def _names(words: list[str]) -> list[str]:
    return [w for w in words if w in NAMING or w[0].isdigit()]


def alignments(words: list[str], notice: list[str], most: float) -> Iterator[tuple[int, int, int]]:
    """(changes, start, end) of the best stretch up to each word, if at most ``most`` changes turn it into ``notice``.

    A change replaces, adds or drops a word.  Each entry of the column holds
    changes times ``_CHANGE`` less the start, so the least has fewest changes
    and is shortest among equals.
    """
    column = [i * _CHANGE for i in range(len(notice) + 1)]
    for at, word in enumerate(words, 1):
        diagonal, column[0] = column[0], -at
        for i, expected in enumerate(notice, 1):
            kept = diagonal if word == expected else diagonal + _CHANGE
            diagonal = column[i]
            column[i] = min(kept, diagonal + _CHANGE, column[i - 1] + _CHANGE)
        changes = -(-column[-1] // _CHANGE)
        if changes <= most:
            yield changes, changes * _CHANGE - column[-1], at


class LicenceScanner:
    def __init__(self, notices: dict[str, tuple[str, ...]]):
        settings = zstandard.ZstdCompressionParameters.from_level(3, write_content_size=False, write_dict_id=False)
        self.cue = re.compile(CANDIDATE)
        self.plain = zstandard.ZstdCompressor(compression_params=settings)
        self.known, self.wordings = {}, []
        for name, wordings in notices.items():
            raw = zstandard.ZstdCompressionDict("\n".join(wordings).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.known[name] = zstandard.ZstdCompressor(compression_params=settings, dict_data=raw)
            for wording in wordings:
                words = [_normal(w) for w in _WORDS.findall(wording)]
                self.wordings.append((name, words, _names(words)))
        longest = max((len(words) for _, words, _ in self.wordings), default=0)
        self.reach = int(longest * (1 + MOST_DIFFERENT)) + 1

    def _stretches(self, text: str, starts: list[int]) -> list[list[int]]:
        """First and last word, exclusive, of the surroundings of all cues."""
        found: list[list[int]] = []
        for cue in self.cue.finditer(text):
            at = bisect_right(starts, cue.start()) - 1
            first, last = max(0, at - self.reach), min(len(starts), at + self.reach + 1)
            if found and first <= found[-1][1]:
                found[-1][1] = last
            else:
                found.append([first, last])
        return found

    def notices(self, text: str) -> list[tuple[str, int, int, float, int, str]]:
        """Licence, start, end, size reduction, changed words and wording of every notice, by start."""
        spans = [m.span() for m in _WORDS.finditer(text)]
        chosen = []
        for first, last in self._stretches(text, [a for a, _ in spans]):
            words = [_normal(text[a:b]) for a, b in spans[first:last]]
            present, found = set(words), []
            for name, notice, names in self.wordings:
                if present.issuperset(names):
                    found += [(2 * changes - len(notice), start, end, changes, name)
                              for changes, start, end in alignments(words, notice, MOST_DIFFERENT * len(notice))
                              if _names(words[start:end]) == names]
            taken = bytearray(len(words))
            for _, start, end, changes, name in sorted(found):
                if not any(taken[start:end]):
                    taken[start:end] = b"\1" * (end - start)
                    chosen.append((name, spans[first + start][0], spans[first + end - 1][1], changes))
        return [(name, start, end, self._reduction(name, text[start:end]), changes, text[start:end])
                for name, start, end, changes in sorted(chosen, key=lambda c: c[1])]

    def _reduction(self, name: str, wording: str) -> float:
        raw = wording.encode("utf-8", "replace")
        return 1 - len(self.known[name].compress(raw)) / len(self.plain.compress(raw))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  notices: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """One row per licence notice: (id, license, start, end, reduction, changed_words, wording).

    ``start`` and ``end`` bound the notice in code points; ``reduction`` is the
    share of its compressed size that the licence's wording saves.  Null texts
    and texts without a notice have no rows; repeated rows have theirs each.
    """
    chosen = notices or NOTICES

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenceScanner(chosen)
        names = [id_col, "license", "start", "end", "reduction", "changed_words", "wording"]
        for batch in batches:
            rows, found = [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                notices = scanner.notices(text)
                rows += [i] * len(notices)
                found += notices
            columns = list(zip(*found)) or [[]] * 6
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *[pa.array(c, k) for c, k in zip(columns, kinds)]], names)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.where(F.col(text_col).rlike(CANDIDATE)).select(F.col(id_col), F.col(text_col)).mapInArrow(
        scanned, f"{id_col} {kind}, license string, start bigint, end bigint, reduction double, changed_words bigint, wording string")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with how its wording departs from the standard one."""
    return find_licences(read_text_table(spark, tables_dir))
