"""Mix sources to target weights, with SQL functions only.

Every source gets a target number of words.  Within a source each document is
first due the same share of copies, such as 1.3.  Its whole part is taken for
certain; the fractional parts are settled by pivotal rounding: two documents
pass words between them, at random but without bias, until one of them stands
at no further copy or one whole copy.  The other goes on to the next pair.
Since what one gains the other loses, a source's total never moves.

Documents are dealt into groups of bounded size, each group leaves at most one
unsettled document, and these residuals meet in groups again, up a tree whose
depth grows with the logarithm of the source.  The last one of a source is
taken in part, which brings the source to its target to within a word.
All draws are hashes, so a rerun takes the same words.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.text import WORD, read_text_table, stored
from riskfold.operators.ranking import with_row_index

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_COPIES = 2.0
#: Documents that are settled together in one step of the tree.
GROUP = 512
_NEARLY = 1e-9


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """``sources`` (source, source_size) with ``target`` words.

    Weights repeat over the sources by code point, null last.  No target
    exceeds ``most_copies`` times its source; the excess is shared again by
    weight among the others.  Each round is one aggregate over the sources.
    """
    order = F.struct(F.col("source").isNull().alias("last"), F.coalesce("source", F.lit("")).alias("name"))
    numbered = with_row_index(sources.withColumn("order", order), "order", "position").drop("order")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("position") % len(weights)).cast("int"))
    weighed = stored(numbered.withColumn("weight", weight).withColumn("most", most_copies * F.col("source_size")))
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    per_weight, full = 0.0, -1
    while True:
        is_full = F.col("weight") * per_weight >= F.col("most")
        now = weighed.agg(
            F.coalesce(F.sum(is_full.cast("long")), F.lit(0)).alias("full"),
            F.coalesce(F.sum(F.when(is_full, F.col("most"))), F.lit(0.0)).alias("taken"),
            F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0.0)).alias("open"),
        ).first()
        if now["full"] == full or not now["open"]:
            break
        full, per_weight = now["full"], (total_share * total - now["taken"]) / now["open"]
    target = F.least(F.col("weight") * per_weight, F.col("most"))
    return weighed.select("source", "source_size", target.alias("target"))


def _chance(*parts: Column) -> Column:
    """A number in [0, 1) that depends on ``parts`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / float(1 << 53)


def _settle(level: int) -> Callable[[Column, Column], Column]:
    """One step through a group: the open document meets the next, and one of them is settled."""

    def step(s: Column, x: Column) -> Column:
        c = s["open"]
        size_c, size_x = c["unit"]["words"], x["unit"]["words"]
        to_c = F.least((1 - c["part"]) * size_c, x["part"] * size_x)
        to_x = F.least(c["part"] * size_c, (1 - x["part"]) * size_x)
        c_gains = F.coalesce(
            _chance(x["unit"], c["unit"], F.lit(level)) * (to_c + to_x) < to_x, F.lit(False))
        moved = F.when(c_gains, to_c).otherwise(-to_x)
        c_done = F.when(c_gains, to_c >= (1 - c["part"]) * size_c).otherwise(to_x >= c["part"] * size_c)
        whole = F.when(c_done == c_gains, 1.0).otherwise(0.0)
        new_c, new_x = c["part"] + moved / size_c, x["part"] - moved / size_x
        as_open = lambda unit, part: F.struct(
            unit.alias("unit"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), part)).alias("part"))
        done = F.struct(F.when(c_done, c["unit"]).otherwise(x["unit"]).alias("unit"), whole.alias("part"))
        still = F.when(c_done, as_open(x["unit"], new_x)).otherwise(as_open(c["unit"], new_c))
        return F.struct(F.concat(s["settled"], F.array(done)).alias("settled"), still.alias("open"))

    return step


def _round_up_tree(due: DataFrame, most_units: int, group: int = GROUP) -> DataFrame:
    """``due`` (source, unit, part) with every part settled to 0 or 1, but for one per source."""
    levels = max(1, math.ceil(math.log(max(2, most_units), group)))
    rows = due.withColumn("slot", F.pmod(F.xxhash64("unit"), F.lit(group**levels)))
    unit_type = due.schema["unit"].dataType.simpleString()
    none = F.array().cast(f"array<struct<unit:{unit_type},part:double>>")
    out = []
    for level in range(levels):
        groups = rows.withColumn("slot", F.floor(F.col("slot") / group).cast("long")).groupBy("source", "slot").agg(
            F.sort_array(F.collect_list(F.struct(F.xxhash64("unit").alias("order"), "unit", "part"))).alias("members"))
        first = F.get("members", F.lit(0))
        result = F.aggregate(
            F.slice("members", F.lit(2), F.size("members")),
            F.struct(none.alias("settled"), F.struct(first["unit"].alias("unit"), first["part"].alias("part")).alias("open")),
            _settle(level))
        groups = stored(groups.select("source", "slot", result.alias("r")))
        out.append(groups.select("source", F.inline("r.settled")))
        rows = groups.select("source", "slot", "r.open.unit", "r.open.part")
    out.append(rows.select("source", "unit", "part"))
    settled = out[0]
    for more in out[1:]:
        settled = settled.unionByName(more)
    return settled


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                most_copies: float = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document: (doc_id, source, size, rows, source_size, target, copies).

    One row per distinct (id, source, size) with the number of ``rows`` that
    share it; repeated rows are taken alike.  ``copies`` is whole but for one
    document per source.  A null text and one without words have size 0 and no
    copies; a null source is a source of its own.  An empty table gives none.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size"))
        .groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")))
    sources = sizes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("units"))
    most_units = sources.agg(F.max("units")).first()[0] or 1
    targets = stored(source_targets(sources.drop("units"), weights, total_share, most_copies))

    share = F.col("target") / F.col("source_size")
    due = sizes.where("size > 0").alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source")).select(
        "d.source",
        F.struct("doc_id", "size", "rows", (F.col("size") * F.col("rows")).alias("words")).alias("unit"),
        F.greatest(F.lit(0.0), share - F.floor(share + _NEARLY)).alias("part"))
    settled = _round_up_tree(due, most_units).select("source", "unit.doc_id", "unit.size", "unit.rows", "part")
    empty = sizes.where("size = 0").select("source", "doc_id", "size", "rows", F.lit(None).cast("double").alias("part"))
    taken = settled.unionByName(empty).alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source"))
    copies = F.coalesce(F.floor(share + _NEARLY) + F.col("part"), F.lit(0.0))
    return taken.select("s.doc_id", "s.source", "s.size", "s.rows", "t.source_size", "t.target", copies.alias("copies"))


def take_mix(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs`` repeated as often as ``mix_sources`` takes them.

    The document that a source takes in part keeps its first words, with the
    white space between them, in its last copy.
    """
    plan = mix_sources(docs).where("copies > 0").alias("plan")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.struct("*").alias("doc"), size.alias("words")).join(plan, F.expr(
        "doc.doc_id <=> plan.doc_id AND doc.source <=> plan.source AND words = plan.size"))
    text, copies = F.col("doc.text"), F.col("plan.copies")
    last_words = F.round((copies - F.floor(copies)) * F.col("words")).cast("int")
    whole = F.array_repeat(text, F.floor(copies).cast("int"))
    # Each piece is a word with the white space after it, so that joining pieces gives back the text.
    pieces = F.split(F.regexp_replace(text, r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    cut = F.array(F.array_join(F.slice(pieces, F.lit(1), last_words), ""))
    taken = rows.select("doc", F.explode(F.when(last_words > 0, F.concat(whole, cut)).otherwise(whole)).alias("taken"))
    return taken.select(*[
        F.col("taken").alias(c) if c == "text"
        else F.length("taken").cast(docs.schema[c].dataType).alias(c) if c == "n_chars"
        else F.col("doc")[c].alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document: its words, its source's words and target, and how many of its words the mix takes."""
    mix = mix_sources(read_text_table(spark, tables_dir))
    return mix.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("rows")))).select(
        "doc_id", "size", "source_size", "target", F.round(F.col("copies") * F.col("size")).cast("long").alias("taken"))
