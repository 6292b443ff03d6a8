"""Deal documents into shards of nearly equal bytes, words and rows.

Equal texts form a group and stay together unless one shard can't hold them. Groups are placed one by one where the dot product of their size with
the shard's free capacity is highest. To place any number of groups, only the
large ones count singly; the others are first dealt into a fixed number of
lots by a hash of their text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.frames import free_name, number_within, utf8_bytes
from feedlens.session import materialize

SHARDS = 40
#: Bytes of a document beside its text.
ROW_BYTES = 16
#: Lots for small groups, per shard.
LOTS = 400
#: A group with this part of a shard's bytes or rows is placed on its own.
SINGLE = 1 / 400
#: A group that no shard can hold is split into this many parts, which are placed on their own.
PARTS = 256


def place_groups(sizes: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each group of sizes in several measures, the largest groups first.

    A group goes where the dot product of its size and the residual capacity
    is highest, in parts of the total. What remains after the last group is
    evened out in the first measure by moving the groups that help most.
    """
    parts = sizes / np.maximum(sizes.sum(axis=0), 1)
    free = np.full((shards, sizes.shape[1]), 1 / shards)
    shard = np.zeros(len(sizes), np.int64)
    for i in np.argsort(-parts.max(axis=1), kind="stable"):
        shard[i] = np.argmax(free @ parts[i])
        free[shard[i]] -= parts[i]
    for _ in range(20 * shards):
        low, high = np.argmin(free[:, 0]), np.argmax(free[:, 0])
        movable = np.flatnonzero(shard == low)
        excess = (free[high, 0] - free[low, 0]) / 2
        change = np.abs(parts[movable, 0] - excess)
        if not len(movable) or change.min() >= excess:
            break
        best = movable[np.argmin(change)]
        free[low] += parts[best]
        free[high] -= parts[best]
        shard[best] = high
    return shard


def _shard_of(keys: np.ndarray, places: np.ndarray):
    """The column function that looks up the place of a key."""

    @F.arrow_udf("int")
    def find(key: pa.Array) -> pa.Array:
        return pa.array(places[np.searchsorted(keys, np.asarray(key))], pa.int32())

    return find


def assign_shards(
    documents: DataFrame,
    shards: int = SHARDS,
    text_column: str = "text",
    words: Column | None = None,
    name: str = "shard",
) -> DataFrame:
    """Add the column ``name``, from 0 to ``shards - 1``; bytes are equal to about a thousandth of a shard where sizes allow.

    ``words`` counts a document's tokens (by default its parts between
    spaces). Documents with null texts form a group without bytes and words.
    Repeated rows belong to one group; a group too large for a shard is split by
    a hash of the documents' other columns. An empty table stays empty. The driver
    handles one row per lot and large group, whose number does not depend on
    that of the documents.
    """
    text = F.col(text_column)
    if words is None:
        spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))
        words = F.when(F.octet_length(text) > 0, spaces + 1)
    group, part = free_name(documents, "text_group"), free_name(documents, "group_part")
    others = [c for c, kind in documents.dtypes if kind in ("bigint", "int", "string") and c != text_column]
    keyed = documents.withColumn(group, F.xxhash64(text)).withColumn(part, F.pmod(F.xxhash64(*others), F.lit(PARTS)))
    measures = ("bytes", "words", "rows")
    groups = materialize(
        keyed.groupBy(F.col(group).alias("g"), F.col(part).alias("p")).agg(
            F.sum(utf8_bytes(text) + ROW_BYTES).alias("bytes"),
            F.sum(F.coalesce(words, F.lit(0))).cast("long").alias("words"),
            F.count(F.lit(1)).alias("rows"),
        ),
        "text-groups",
    )
    total = groups.agg(*[F.sum(m).alias(m) for m in measures]).first()
    if not total["rows"]:
        return documents.withColumn(name, F.lit(0))
    whole = groups.groupBy("g").agg(*[F.sum(m).alias(m) for m in measures])
    share = F.greatest(*[F.col(m) * shards / F.lit(max(1, total[m])) for m in measures])
    large = whole.withColumn("share", share).filter(F.col("share") > SINGLE)  # at most 3 * shards / SINGLE rows
    large = {r["g"]: r["share"] for r in large.collect()}
    split = [g for g, s in large.items() if s > 1]
    known, divided = np.array(sorted(large), np.int64), np.array(sorted(split), np.int64)

    @F.arrow_udf("bigint")
    def lot(of: pa.Array, part_of: pa.Array) -> pa.Array:
        g, p = np.asarray(of), np.asarray(part_of)
        number = np.searchsorted(known, g)
        single = np.isin(g, known)
        own = shards * LOTS + number * PARTS + np.where(np.isin(g, divided), p, 0)
        return pa.array(np.where(single, own, (g.view(np.uint64) % np.uint64(shards * LOTS)).astype(np.int64)))

    lots = groups.groupBy(lot("g", "p").alias("lot")).agg(*[F.sum(m).alias(m) for m in measures])
    lots = sorted(lots.collect())
    keys = np.array([r["lot"] for r in lots], np.int64)
    places = place_groups(np.array([[r[m] for m in measures] for r in lots], float), shards)
    return keyed.withColumn(name, _shard_of(keys, places)(lot(group, part))).drop(group, part)


def write_shards(documents: DataFrame, path: str, **options) -> None:
    """Write the documents as Parquet with one folder per shard."""
    shard = free_name(documents, "shard")
    assign_shards(documents, name=shard, **options).write.partitionBy(shard).parquet(path)


def sharding_report(spark, root: str) -> DataFrame:
    """Shard and place of every document, for 40 shards of equal bytes."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    size = utf8_bytes(F.col("text")) + ROW_BYTES
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    placed = assign_shards(documents).select("doc_id", size.alias("size"), crc.alias("text_crc32"), "shard")
    placed = materialize(placed, "sharded")
    numbered = number_within(placed, ["shard"], ["doc_id", "text_crc32", "size"], "slot")
    return numbered.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
