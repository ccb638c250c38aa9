"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf; the leaves of a group form a tree whose nodes have up to
three children each, and the groups' roots form one more tree.  A row's proof
holds the digests beside its path, so whoever has the root can check one row alone.

A node is labelled with the interval ``[lo, hi)`` of leaf ranks that it covers.
``BAND`` levels make up a band: the nodes below one ancestor at its top are those
whose intervals lie in the ancestor's, so they meet by ``lo`` divided by its
width.  Their number is bounded however large a group is, and a band costs one
shuffle, not one for each level.  What a node's interval leaves of its parent's
are its siblings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.llm.text import stored
from riskfold.operators.ranking import prefix_sums

FAN_OUT = 3
#: Levels that are worked out together; at most FAN_OUT ** BAND nodes of the lowest one meet in a row.
BAND = 5
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
NO_STEPS = "array<struct<left:string,right:string>>"


def field(value: Column) -> Column:
    """A value that cannot run into its neighbours: its byte count and itself, or ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(columns: tuple[str, ...] = COLUMNS) -> Column:
    return F.sha2(F.concat(*[field(F.col(c)) for c in columns]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda done, step: F.sha2(F.concat(step["left"], done, step["right"]), 256))


def _digests(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def _parents(nodes: Column) -> Column:
    """The level above: each run of neighbours becomes the node that covers their intervals."""
    node = lambda run: F.struct(
        F.element_at(run, 1)["lo"].alias("lo"), F.element_at(run, -1)["hi"].alias("hi"),
        F.sha2(_digests(run), 256).alias("digest"))
    first = F.sequence(F.lit(1), F.size(nodes), F.lit(FAN_OUT))
    return F.transform(first, lambda i: node(F.slice(nodes, i, FAN_OUT)))


def _siblings(level: Column, leaf: Column, width: int) -> Column:
    """Beside the node of ``level`` that covers ``leaf``: what its parent's interval holds to the left and right."""
    start = F.element_at(level, 1)["lo"]
    run = F.slice(level, (F.floor((leaf["lo"] - start) / (width * FAN_OUT)) * FAN_OUT + 1).cast("int"), FAN_OUT)
    return F.struct(_digests(F.filter(run, lambda n: n["hi"] <= leaf["lo"])).alias("left"),
                    _digests(F.filter(run, lambda n: n["lo"] > leaf["lo"])).alias("right"))


def _prove(nodes: DataFrame, sizes: DataFrame, largest: int, finish: Callable[[DataFrame], DataFrame],
           width: int = 1) -> DataFrame:
    """(row, digest, proof, subroot, root) of the ``nodes`` (tree, lo, hi, digest, row) of one level.

    ``width`` leaves lie below a node and ``largest`` in the largest tree.
    ``finish`` adds what lies above the trees' own roots.
    """
    top = width * FAN_OUT ** BAND
    band = nodes.groupBy("tree", F.floor(F.col("lo") / top).alias("ancestor")).agg(
        F.sort_array(F.collect_list(F.struct("lo", "hi", "digest", "row"))).alias("level0"))
    for i in range(BAND):
        band = band.withColumn(f"level{i + 1}", _parents(F.col(f"level{i}")))
    # A tree ends with the node that covers all its leaves.
    levels = sum(((F.col("size") > width * FAN_OUT ** i).cast("int") for i in range(BAND)), F.lit(0))
    every = F.array(*[F.transform(f"level{i}", lambda n: F.struct(n["lo"], n["hi"], n["digest"])) for i in range(BAND + 1)])
    band = stored(band.join(sizes, "tree").withColumn("levels", levels).withColumn(
        "top", F.element_at(every, F.col("levels") + 1)[0]))
    above = band.select("tree", "top.*", F.struct("tree", "top.lo").alias("row"))
    above = _prove(above, sizes, largest, finish, top) if top < largest else finish(above)

    def proof(node: Column) -> Column:
        steps = [F.when(F.col("levels") > i, _siblings(F.col(f"level{i}"), node, width * FAN_OUT ** i)) for i in range(BAND)]
        return F.concat(F.filter(F.array(*steps), lambda s: s.isNotNull()), F.col("a.proof"))

    joined = band.alias("b").join(above.alias("a"), F.expr("b.tree = a.row.tree AND b.top.lo = a.row.lo"))
    proved = F.transform("level0", lambda n: F.struct(n["row"].alias("row"), n["digest"].alias("digest"), proof(n).alias("proof")))
    return joined.select(F.explode(proved).alias("node"), "subroot", "root").select("node.*", "subroot", "root")


def _prove_trees(leaves: DataFrame, order: Column, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``_prove`` for the ``leaves`` (tree, digest, row) of any number of trees, ranked by ``order`` within each."""
    ordered = leaves.withColumn("order", order).withColumn("one", F.lit(1).cast("long"))
    ranked = stored(prefix_sums(ordered, "order", ["one"], ["tree"]).select(
        "tree", F.col("one_before").alias("lo"), (F.col("one_before") + 1).alias("hi"), "digest", "row"))
    sizes = stored(ranked.groupBy("tree").agg(F.max("hi").alias("size")))
    return _prove(ranked, sizes, sizes.agg(F.max("size")).first()[0] or 0, finish)


def build_manifest(docs: DataFrame, id_col: str = "doc_id", group_col: str = "source",
                   columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """(id, leaf, subroot, root, proof): every row's digest, its group's, the dataset's, and the steps between.

    A leaf is the digest of ``columns``.  Leaves are ordered by id within their
    group and groups by name, nulls first.  Rows that share an id are ordered by
    digest; repeated rows are leaves of their own.  A step of ``proof`` holds the
    digests to the left and to the right on one level, from the leaf up.  An
    empty table has an empty manifest.
    """
    group = F.col(group_col).cast("string")
    leaves = stored(docs.select(field(group).alias("tree"), row_digest(columns).alias("digest"),
                                F.struct(F.col(id_col).alias("id")).alias("row"), group.alias("name")))
    names = leaves.groupBy("tree").agg(F.first("name").alias("name"))

    def dataset_root(tree: DataFrame) -> DataFrame:
        return tree.select("row", F.array().cast(NO_STEPS).alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))

    def over_groups(roots: DataFrame) -> DataFrame:
        subroots = roots.join(names, "tree").select(F.lit("").alias("tree"), "digest", F.struct("name", "row").alias("row"))
        proved = _prove_trees(subroots, F.struct("row.name"), dataset_root)
        return proved.select("row.row", "proof", F.col("digest").alias("subroot"), "root")

    proved = _prove_trees(leaves.drop("name"), F.struct("row.id", "digest"), over_groups)
    return proved.select(F.col("row.id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "proof")


def verify_rows(docs: DataFrame, manifest: DataFrame, id_col: str = "doc_id", columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """``manifest`` with ``folded_root``, to which the row found in ``docs`` leads, and whether that is the ``root``.

    A row that is gone has no ``folded_root`` and is not verified; rows that the
    manifest lacks are not reported.  Rows that share an id are compared in
    order of their digests.
    """
    copy = lambda digest: F.row_number().over(Window.partitionBy("id").orderBy(digest))
    found = docs.select(F.col(id_col).alias("id"), row_digest(columns).alias("found")).withColumn("copy", copy("found"))
    listed = manifest.withColumnRenamed(id_col, "id").withColumn("copy", copy("leaf"))
    both = listed.alias("m").join(found.alias("f"), F.expr("m.id <=> f.id AND m.copy = f.copy"), "left")
    folded = fold(F.col("found"), F.col("proof"))
    checked = both.select(F.col("m.id").alias(id_col), "leaf", "subroot", "root", "proof", folded.alias("folded_root"))
    return checked.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
