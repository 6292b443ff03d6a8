"""A Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it belongs to them.

Each group of rows is a tree of its own, and the trees' roots form the top
tree. Every level is a table of nodes, known by tree and place. A join of the
level with itself brings each node its siblings, whose places follow from its
own; then the first node of each run gives the parent. On the way back down,
each node hands its path to the root to its children, so that a level costs in
proportion to its nodes.

Digests are SHA-256 as lower-case hexadecimal text, and a parent is the digest
of its children's texts in a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import materialize

#: Nodes that become one parent.
ARITY = 2
#: One in this many documents is changed in the report, to show that its proof then fails.
TAMPERED = 7

_ROW_BITS = 33
_NO_PATH = "array<struct<before:binary,after:binary>>"


def row_digest(columns: Sequence[Column]) -> Column:
    """Digest of a row: each value's size in UTF-8, a colon and the value; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _in_order(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``tree``, a number that grows with ``group``, ``place`` in the group from 0, and ``n``, the group's size.

    Rows are sorted into ranges, so no group lies in one task; only one row per
    group and range is summed up in order.
    """
    sort = [F.col(group).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in order]]
    ranged = rows.repartitionByRange(*sort).sortWithinPartitions(*sort)
    # Stored, so that every use reads the same numbers even if a task runs again.
    ranged = materialize(ranged.withColumn("row", F.monotonically_increasing_id()), "leaves")
    ranged = ranged.withColumn("part", F.shiftright("row", _ROW_BITS))
    sizes = ranged.groupBy(group, "part").agg(F.count(F.lit(1)).alias("size"), F.min("row").alias("first"))
    own = Window.partitionBy(group)
    before = own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        F.col(group).alias("of"),
        F.col("part").alias("within"),
        F.min("first").over(own).alias("tree"),
        (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("size").over(own).alias("n"),
    )
    same = (F.col("part") == F.col("within")) & F.col(group).eqNullSafe(F.col("of"))
    placed = ranged.join(starts, same).withColumn("place", F.col("row") + F.col("shift"))
    return placed.select(*rows.columns, "tree", "place", "n")


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add ``before`` and ``after``: the digests of a node's siblings on either side, in a row."""
    slot = F.col("place") % arity
    before, after = [], []
    joined = nodes
    for offset in range(1, arity):
        sibling = F.col("place").bitwiseXOR(F.lit(1)) if arity == 2 else F.col("place") - slot + (slot + offset) % arity
        other = nodes.select("tree", F.col("place").alias("at"), F.col("digest").alias(f"sibling{offset}"))
        joined = joined.withColumn("at", sibling).join(other, ["tree", "at"], "left").drop("at")
        # An offset that passes the end of the run leads to its start.
        before.append(F.when(slot + offset >= arity, F.col(f"sibling{offset}")))
        after.append(F.when(slot + offset < arity, F.col(f"sibling{offset}")))
    return joined.select(*nodes.columns, F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))


def _grow(nodes: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels of all trees over ``nodes`` (``tree``, ``place``, ``n``, ``digest``), and the root of each tree."""
    levels, roots = [], nodes.filter("n = 1").select("tree", "digest")
    highest = nodes.agg(F.max("n")).first()[0] or 0
    nodes = nodes.filter("n > 1")
    while highest > 1:
        level = materialize(_with_siblings(nodes, arity), "tree-level")
        levels.append(level)
        parents = level.filter(F.col("place") % arity == 0).select(
            "tree",
            F.floor(F.col("place") / arity).alias("place"),
            F.ceil(F.col("n") / arity).alias("n"),
            F.sha2(F.concat("digest", "after"), 256).alias("digest"),
        )
        roots = roots.union(parents.filter("n = 1").select("tree", "digest"))
        nodes, highest = parents.filter("n > 1"), -(-highest // arity)
    return levels, roots


def _hand_down(leaves: DataFrame, levels: list[DataFrame], above: DataFrame, arity: int) -> DataFrame:
    """The leaves with their ``subroot`` and ``path``: their siblings level by level, and then those ``above`` their tree."""
    known = above.select("tree", F.lit(-1).cast("long").alias("parent"), "subroot", "path")
    below = None
    for level in reversed(levels):
        parent = F.when(F.col("n") <= arity, -1).otherwise(F.floor(F.col("place") / arity))  # -1: the root of the tree
        if below is not None:
            below = materialize(below, "tree-paths").select("tree", F.col("place").alias("parent"), "subroot", "path")
        joined = level.withColumn("parent", parent).join(known if below is None else known.union(below), ["tree", "parent"])
        siblings = F.array(F.struct(F.unhex("before").alias("before"), F.unhex("after").alias("after")))
        below = joined.withColumn("path", F.concat(siblings, "path")).drop("parent", "before", "after")
    single = leaves.filter("n = 1").join(above, "tree")
    return single if below is None else single.unionByName(below)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings."""

    def parent(digest: Column, siblings: Column) -> Column:
        before, after = (F.lower(F.hex(siblings[side])) for side in ("before", "after"))
        return F.sha2(F.concat(before, digest, after), 256)

    return F.aggregate(path, leaf, parent)


def proof_digest(path: Column) -> Column:
    """Digest of all siblings of a path, from the leaf up and from left to right."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda s: F.lower(F.hex(F.concat(s["before"], s["after"]))))), 256)


def merkle_manifest(
    rows: DataFrame, columns: Sequence[str], group: str, order: str, arity: int = ARITY, keep: Sequence[Column] = ()
) -> DataFrame:
    """``order``, ``leaf``, ``subroot``, ``root`` and ``path`` of every row, and the columns ``keep``.

    ``leaf`` is the digest of ``columns``. The leaves of each value of
    ``group`` stand in the order of the column ``order`` and form a tree with
    the root ``subroot``; the subroots, in the order of ``group``, form the tree with
    the root ``root``. A null comes first in each order. ``path`` holds, for each
    level from the leaf to the root, the digests of the siblings ``before`` and
    ``after`` as bytes, as many as there are. Rows with equal ids stand in the order of their digests, so
    a dataset has the same root however it is stored. An only row is its own root. An empty table gives no rows.
    """
    if arity < 2:
        raise ValueError(f"arity must be at least 2, got {arity}")
    leaves = rows.select(
        F.col(group).alias("group"),
        F.col(order).alias("id"),
        row_digest([F.col(c) for c in columns]).alias("digest"),
        F.struct(F.lit(0), *keep).alias("kept"),
    )
    leaves = materialize(leaves, "digests")  # sorting reads its rows twice, which should not be whole texts
    leaves = materialize(_in_order(leaves, "group", ["id", "digest"]).drop("group"), "placed-leaves")
    levels, subroots = _grow(leaves, arity)

    subroots = subroots.select(F.lit(0).alias("all"), F.col("tree").alias("own"), "digest")
    top = materialize(_in_order(subroots, "all", ["own"]).drop("all"), "subroots")
    top_levels, root = _grow(top, arity)
    root = materialize(root.select("tree", F.col("digest").alias("subroot"), F.array().cast(_NO_PATH).alias("path")), "root")
    above = _hand_down(top, top_levels, root, arity).select(F.col("own").alias("tree"), F.col("digest").alias("subroot"), "path")

    found = _hand_down(leaves, levels, materialize(above, "top-paths"), arity)
    one = root.first()
    digest = F.lit(one["subroot"] if one else None)
    kept = [F.col(f"kept.{c}") for c in leaves.schema["kept"].dataType.names[1:]]
    return found.select(F.col("id").alias(order), F.col("digest").alias("leaf"), "subroot", digest.alias("root"), "path", *kept)


def manifest_report(spark, root: str) -> DataFrame:
    """Digests and proofs of all documents, in one tree per language, and whether each is found unchanged.

    Some documents are changed after the manifest is made: their ``n_chars`` grows by one.
    """
    documents = spark.read.parquet(f"{root}/documents.parquet")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % TAMPERED == 0
    values = [F.when(changed, F.col(c) + 1).otherwise(F.col(c)) if c == "n_chars" else F.col(c) for c in columns]
    manifest = merkle_manifest(documents, columns, "lang", "doc_id", keep=[row_digest(values).alias("found")])
    folded = manifest.withColumn("folded_root", fold(F.col("found"), F.col("path")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
