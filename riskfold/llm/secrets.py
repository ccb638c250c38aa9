"""Find credentials in texts, with SQL functions only.

Three patterns find what has a known form: assignments to a password-like
name, cloud access keys, and long lower-case hexadecimal strings.  What is
left of the text is searched for strings that look random: a window slides
over each candidate, its character counts change by one character in and one
out per step, and the highest Shannon entropy of any window is compared with
the limit of the candidate's character class.  An allow-list suppresses
well-known placeholders among these; it never suppresses the three patterns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.text import read_text_table

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_VALUE_MIN = 12
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"

#: Characters of random-looking strings, and how long such a string is at least.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
CANDIDATE = r"[A-Za-z0-9+/_-]{24,}"
WINDOW = 24
#: Parts of a candidate that are also judged by themselves, such as a key after a prefix.
PART = r"[A-Za-z0-9]{24,}"
#: Only strings with digits and letters are judged.
MIXED = r"^(?=.*[0-9])(?=.*[A-Za-z])"
#: Bits per character from which a window counts as random; the first class that fits a string decides.
#: About 99% of random windows over each alphabet reach its limit; for upper case that is base32.
CLASS_BITS = (
    (r"^[0-9A-Fa-f]+$", 3.0),
    (r"^[0-9A-Z]+$", 3.5),
    (r"^[0-9a-z]+$", 3.6),
    (r"^(?=.*[a-z])(?=.*[A-Z])", 3.85),
)
#: Strings of one case with symbols are often paths or titles in URLs.
OTHER_BITS = 4.0
ALLOWED = (
    r"(?i)example|sample|dummy|changeme|placeholder|your[_-]",
    r"(.)\1{7}",
    r"(?i)0123456789|abcdefghij",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
)

_BLOCK = 1024


def _totals_before(lengths: Column) -> Column:
    """For each element, the sum of those before it.

    Worked in blocks, since appending to an array copies it: the cost stays
    close to linear for texts with very many matches.
    """
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / _BLOCK).cast("int")),
        lambda b: F.slice(lengths, b * _BLOCK + 1, _BLOCK),
    )
    zero = F.lit(0).cast("long")

    def running(values: Column, start: Column, value: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            values,
            F.struct(start.alias("total"), F.array().cast("array<bigint>").alias("before")),
            lambda s, x: F.struct(
                (s["total"] + value(x)).alias("total"),
                F.concat(s["before"], F.array(s["total"])).alias("before"),
            ),
            lambda s: s["before"],
        )

    starts = running(blocks, zero, lambda b: F.aggregate(b, zero, lambda a, x: a + x))
    return F.flatten(F.zip_with(blocks, starts, lambda b, start: running(b, start, lambda x: x.cast("long"))))


def _spans(text: Column, pattern: str, kind: int, holds: Callable[[Column], Column]) -> Column:
    """``array<struct<start, kind, end>>`` of the matches that hold, in code points, end exclusive."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda p: F.length(p).cast("long"))
    gaps = F.slice(gaps, F.lit(1), F.size(hits))
    before = _totals_before(F.zip_with(gaps, hits, lambda g, h: g + F.length(h)))
    starts = F.zip_with(before, gaps, lambda b, g: b + g)
    found = F.zip_with(starts, hits, lambda at, hit: F.struct(
        at.alias("start"), F.lit(kind).alias("kind"), (at + F.length(hit)).alias("end"), holds(hit).alias("holds")))
    found = F.transform(F.filter(found, lambda s: s["holds"]),
                        lambda s: F.struct(s["start"], s["kind"], s["end"]))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return F.when(F.size(hits) > 0, found).otherwise(none)


def _replaced(text: Column, pattern: str, holds: Callable[[Column], Column],
              filler: Callable[[Column], Column]) -> Column:
    """``text`` with the matches that hold replaced."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    rebuilt = F.array_join(F.zip_with(
        F.split(text, pattern, -1), F.concat(hits, F.array(F.lit(""))),
        lambda piece, hit: F.concat(
            piece, F.when((hit != "") & holds(hit), filler(hit)).otherwise(hit))), "")
    return F.when(F.size(hits) > 0, rebuilt).otherwise(text)


def peak_entropy(candidate: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    With counts c, entropy is log2(window) - sum(c * log2(c)) / window; each
    step changes the counts of the character that enters and the one that
    leaves, and the sum by those two terms.
    """
    codes = F.transform(F.split(candidate, ""), lambda ch: F.instr(F.lit(ALPHABET), ch))
    term = lambda c: F.when(c > 1, c * F.log2(c.cast("double"))).otherwise(0.0)

    def step(s: Column, i: Column) -> Column:
        entering = F.get(codes, i)
        leaving = F.when(i >= window, F.get(codes, i - window)).otherwise(0)
        c_in = F.get(s["counts"], entering - 1)
        c_out = F.when(leaving > 0, F.get(s["counts"], leaving - 1)).otherwise(0)
        total = F.when(entering == leaving, s["total"]).otherwise(
            s["total"] + term(c_in + 1) - term(c_in) + term(c_out - 1) - term(c_out))
        return F.struct(
            F.transform(s["counts"], lambda c, k: c + (k == entering - 1).cast("int")
                        - (k == leaving - 1).cast("int")).alias("counts"),
            total.alias("total"),
            F.when(i >= window - 1, F.least(s["lowest"], total)).otherwise(s["lowest"]).alias("lowest"),
        )

    lowest = F.aggregate(
        F.sequence(F.lit(0), F.length(candidate) - 1),
        F.struct(F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("total"),
                 F.lit(float("inf")).alias("lowest")),
        step, lambda s: s["lowest"])
    return F.log2(F.lit(float(window))) - lowest / window


def _assigned(hit: Column) -> Column:
    return F.length(F.regexp_extract(hit, ASSIGN, 1)) >= ASSIGN_VALUE_MIN


def _always(hit: Column) -> Column:
    return F.lit(True)


def _least_bits(string: Column) -> Column:
    bits = F.lit(OTHER_BITS)
    for pattern, least in reversed(CLASS_BITS):
        bits = F.when(string.rlike(pattern), least).otherwise(bits)
    return bits


def _looks_random(allowed: tuple[str, ...]) -> Callable[[Column], Column]:
    def holds(hit: Column) -> Column:
        listed = F.lit(False)
        for pattern in allowed:
            listed = listed | hit.rlike(pattern)
        strings = F.array_distinct(F.concat(F.array(hit), F.regexp_extract_all(hit, F.lit(PART), F.lit(0))))
        return F.when(~hit.rlike(MIXED) | listed, False).otherwise(F.exists(
            F.filter(strings, lambda s: s.rlike(MIXED)), lambda s: peak_entropy(s) >= _least_bits(s)))

    return holds


def find_secrets(docs: DataFrame, text_col: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with ``secret_spans``: every secret's start, kind (index into ``KINDS``) and end, by start.

    Matches of one kind never overlap; the same characters may match several
    patterns.  A null text has no spans.  Repeated rows each get theirs.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    spaces = lambda hit: F.regexp_replace(hit, "(?s).", " ")
    rest = text
    for pattern, holds in ((ASSIGN, _assigned), (ACCESS, _always), (HEX, _always)):
        rest = _replaced(rest, pattern, holds, spaces)
    found = F.concat(
        _spans(text, ASSIGN, 0, _assigned),
        _spans(text, ACCESS, 1, _always),
        _spans(text, HEX, 2, _always),
        _spans(rest, CANDIDATE, 3, _looks_random(allowed)),
    )
    return docs.withColumn("secret_spans", F.sort_array(found))


def redact_secrets(docs: DataFrame, text_col: str = "text", mask: str = "<secret>",
                   allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; null texts stay null.

    Kinds are masked one after another, each in the text that earlier kinds left.
    """
    text = F.col(text_col)
    for pattern, holds in ((ASSIGN, _assigned), (ACCESS, _always), (HEX, _always),
                           (CANDIDATE, _looks_random(allowed))):
        text = _replaced(text, pattern, holds, lambda hit: F.lit(mask))
    return docs.withColumn(text_col, text)


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document: how many secrets of each known form its text holds, and where all of them are.

    ``spans`` lists kind:start:end by start; ``base_sha256`` is the hash of
    that list without the spans found by entropy alone.
    """
    docs = find_secrets(read_text_table(spark, tables_dir).select("doc_id", "text"))
    kinds = F.array(*[F.lit(k) for k in KINDS])
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long")
    return docs.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(listed(F.filter("secret_spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        listed(F.col("secret_spans")).alias("spans"),
    )
