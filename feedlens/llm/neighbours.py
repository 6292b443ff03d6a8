"""Nearest vectors by cosine, with a forest of hash-string trees.

A tree hashes each vector to a string of symbols: after a random rotation, the
axis closest to the vector and its direction. Sorted by their strings, vectors
with a common prefix lie next to each other. A query descends to its longest
prefix in every tree and then ascends in all trees at once, one symbol at a
time, until enough vectors are found; these are compared exactly.

Vectors are dealt into blocks that a task can hold, and each block has its own
forest. Every block of queries meets every block of vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: With 40 trees, a neighbour of cosine 0.45 in 64 dimensions shares a first symbol with the query 19 times in 20.
TREES, SYMBOLS = 40, 3
#: An ascent goes on until it has this many vectors and this part of the block.
LEAST, PART = 2_000, 1 / 8
BLOCK_VECTORS, BLOCK_QUERIES = 50_000, 4_000


class PrefixForest:
    """Sorted arrays of hash strings over distinct unit vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, symbols: int = SYMBOLS) -> None:
        self.vectors, self.base = vectors, 2 * vectors.shape[1]
        random = np.random.Generator(np.random.PCG64(11))
        size = vectors.shape[1]
        self.rotations = [
            [np.linalg.qr(random.normal(size=(size, size)))[0] for _ in range(symbols)] for _ in range(trees)
        ]
        self.order, self.strings = [], []
        for tree in self.rotations:
            strings = self._hash(vectors, tree)
            self.order.append(np.argsort(strings, kind="stable"))
            self.strings.append(strings[self.order[-1]])

    def _hash(self, vectors: np.ndarray, tree: list[np.ndarray]) -> np.ndarray:
        """Strings as numbers in base ``self.base``, the first symbol in the highest place."""
        total = np.zeros(len(vectors), np.int64)
        for rotation in tree:
            turned = vectors @ rotation
            axis = np.abs(turned).argmax(axis=1)
            total = total * self.base + 2 * axis + (turned[np.arange(len(turned)), axis] > 0)
        return total

    def candidates(self, queries: np.ndarray):
        """For each query, the positions of the vectors to compare it with."""
        enough = max(LEAST, PART * len(self.vectors))
        ranges = []  # by level, tree and query: first and last place in the sorted array
        hashed = [self._hash(queries, tree) for tree in self.rotations]
        for level in range(len(self.rotations[0])):
            width = self.base**level
            low = [np.searchsorted(s, h // width * width) for s, h in zip(self.strings, hashed, strict=True)]
            high = [np.searchsorted(s, (h // width + 1) * width) for s, h in zip(self.strings, hashed, strict=True)]
            ranges.append((np.array(low), np.array(high)))
        for q in range(len(queries)):
            found = np.arange(len(self.vectors))  # the root of every tree
            for low, high in ranges:
                if (high[:, q] - low[:, q]).sum() < enough:
                    continue
                seen = np.zeros(len(self.vectors), bool)
                for order, a, b in zip(self.order, low[:, q], high[:, q], strict=True):
                    seen[order[a:b]] = True
                if seen.sum() >= enough:
                    found = np.flatnonzero(seen)
                    break
            yield found


def _nearest_in_block(k: int):
    def nearest(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(rows):
            rows = rows.sort_values("id")
            original = np.stack(rows["vector"]).astype(np.float64)
            unit = original / np.linalg.norm(original, axis=1, keepdims=True)
            distinct, kind, copies = np.unique(unit, axis=0, return_inverse=True, return_counts=True)
            ids, start = rows["id"].to_numpy()[np.argsort(kind.reshape(-1), kind="stable")], np.cumsum(copies) - copies
            # Of equal vectors only the smallest ids can be among the nearest; one of them may be the query itself.
            members = [ids[a : a + min(n, k + 1)].tolist() for a, n in zip(start, copies, strict=True)]
            asked = np.stack(queries["vector"]).astype(np.float64)
            asked /= np.linalg.norm(asked, axis=1, keepdims=True)
            for own, vector, near in zip(queries["id"], asked, PrefixForest(distinct).candidates(asked), strict=True):
                score = distinct[near] @ vector
                if len(near) > k + 1:
                    best = score >= np.partition(score, -k - 1)[-k - 1]
                    near, score = near[best], score[best]
                pairs = [(-s, i) for s, n in zip(score, near, strict=True) for i in members[n] if i != own]
                for s, i in sorted(pairs)[:k]:
                    found["query_id"].append(own)
                    found["vec_id"].append(i)
                    found["score"].append(-s)
        return pd.DataFrame(found).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return nearest


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``score`` is the cosine in double precision; ties go to the smaller id. A
    row is no neighbour of a query with the same id. Repeated rows count once.
    Rows without id, and vectors that are null, zero, or hold null, NaN or
    infinite components, take no part. Vectors of different length are never
    compared. Fewer than ``k`` candidates are all returned.
    """

    def usable(table: DataFrame) -> DataFrame:
        vector = F.col(vector_column)
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        chosen = table.filter(F.col(id_column).isNotNull() & finite & F.exists(vector, lambda x: x != 0))
        chosen = chosen.select(F.col(id_column).cast("long").alias("id"), vector.cast("array<double>").alias("vector"))
        return chosen.distinct().withColumn("size", F.size("vector"))

    rows, asked = usable(vectors), usable(queries)
    row_blocks = F.lit(-(-vectors.count() // BLOCK_VECTORS) or 1).cast("long")
    query_blocks = F.lit(-(-asked.count() // BLOCK_QUERIES) or 1).cast("long")
    first = F.lit(0).cast("long")
    rows = rows.withColumn("row_block", F.pmod(F.xxhash64("id"), row_blocks))
    rows = rows.withColumn("query_block", F.explode(F.sequence(first, query_blocks - 1)))
    asked = asked.withColumn("query_block", F.pmod(F.xxhash64("id"), query_blocks))
    asked = asked.withColumn("row_block", F.explode(F.sequence(first, row_blocks - 1)))
    keys = ("size", "row_block", "query_block")
    near = asked.groupBy(*keys).cogroup(rows.groupBy(*keys))
    near = near.applyInPandas(_nearest_in_block(k), "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def neighbours_report(spark, root: str) -> DataFrame:
    """The 5 nearest vectors of every vector whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
