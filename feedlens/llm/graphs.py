"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for all nodes of ``links`` (columns ``a`` and ``b``).

    Alternates two steps that hang a node's neighbours on the smallest one,
    until every component is a star around its smallest node. Each step is a
    grouped minimum and a join back, so a node may have any number of links.
    A link from a node to itself makes the node appear alone.
    """
    nodes = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, state = _stored(nodes)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        hung = both.filter("b >= a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        hung = hung.union(least.select("a", F.col("low").alias("b"))).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("low"))
        flat = hung.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        flat = flat.union(least.select("a", F.col("low").alias("b"))).filter("a >= b").distinct()
        edges, new_state = _stored(flat)
        if new_state == state:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        state = new_state


def _stored(edges: DataFrame):
    """The edges as a stored table, and a fingerprint that changes with them."""
    stored = materialize(edges, "links")
    low = F.xxhash64("a", "b").bitwiseAND(F.lit((1 << 40) - 1))
    return stored, tuple(stored.agg(F.count(F.lit(1)), F.sum(low)).first())
