"""Groups of near-duplicate documents by the similarity of their word shingles.

1. One pass hashes each text's shingles once (one-permutation MinHash): the
   smallest hash of each bin, with empty bins filled from others by a fixed
   random order (optimal densification). Runs of bins form band keys. Equal
   sets are one node from here on.
2. Each bucket of equal band keys links its members to its smallest node only,
   so a bucket of n nodes gives n - 1 candidate edges. Their components are
   the families, outside of which no link is expected.
3. Families are compared on their full sets, in blocks of bounded size, and
   what is linked becomes the groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.frames import free_name, in_small_batches
from feedlens.llm.graphs import connected_components
from feedlens.llm.words import SPACED, hash_words, mix, shingle_sets, text_slices
from feedlens.session import materialize

#: 48 bands of 5 bins miss a pair of similarity 0.8 once in about 10^8.
BANDS, BAND_BINS = 48, 5
#: Sets up to this size have too few values for the bins. They use their smallest shingles as keys instead, of
#: which two sets similar enough always share one; sets up to a quarter larger have both kinds of keys.
SMALL_SET = 16
#: Shingles of the sets that one task compares with each other.
BLOCK_SHINGLES = 300_000

_SIGNATURE = pa.struct([("n_shingles", pa.int64()), ("node", pa.int64()), ("keys", pa.list_(pa.int64()))])


@cache
def _donors() -> np.ndarray:
    """For each attempt and bin, the bin to copy from if it is filled."""
    return np.random.Generator(np.random.PCG64(7)).integers(0, BANDS * BAND_BINS, (4096, BANDS * BAND_BINS))


def band_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two similar sets share at least one, for a set of sorted distinct hashes."""
    n, keys = len(shingles), []
    if n <= SMALL_SET * 100 // percent:
        keys.append(mix(shingles[: n - -(-n * percent // 100) + 1] + np.uint64(1)))
    if n > SMALL_SET:
        bins = ((shingles >> np.uint64(32)) * np.uint64(BANDS * BAND_BINS) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(bins, prepend=-1))
        values, filled = np.zeros(BANDS * BAND_BINS, np.uint64), np.zeros(BANDS * BAND_BINS, bool)
        values[bins[first]], filled[bins[first]] = shingles[first], True
        empty = np.flatnonzero(~filled)
        for donors in _donors():
            if not len(empty):
                break
            source = donors[empty]
            found = filled[source]
            values[empty[found]] = values[source[found]]
            empty = empty[~found]
        bands = values.reshape(BANDS, BAND_BINS)
        total = np.arange(1, BANDS + 1, dtype=np.uint64) << np.uint64(20)
        for k in range(BAND_BINS):
            total = mix(total + bands[:, k])
        keys.append(total)
    return np.concatenate(keys)


def _signatures(percent: int, words: int):
    @F.arrow_udf("struct<n_shingles:bigint,node:bigint,keys:array<bigint>>")
    def signature(texts: pa.Array) -> pa.Array:
        rows = []
        for part in text_slices(texts):
            for s in shingle_sets(hash_words(part, SPACED), words):
                keys = band_keys(s, percent).view(np.int64) if len(s) else None
                rows.append({"n_shingles": len(s), "node": _node(s), "keys": keys})
        return pa.array(rows, _SIGNATURE)

    return signature


def _node(shingles: np.ndarray) -> int | None:
    """A set's number: equal for equal sets. Null for the empty set."""
    digest = hashlib.blake2b(shingles.tobytes(), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True) if len(shingles) else None


def _full_sets(words: int):
    """For mapInArrow: node and shingles of each text, some at a time."""

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                sets = list(shingle_sets(hash_words(part, SPACED), words))
                nodes = pa.array(map(_node, sets), pa.int64())
                shingles = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([nodes, shingles], ["node", "shingles"])

    return full_sets


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the smallest position it reaches over pairs with ``percent`` or more of their union in common."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    ends = np.cumsum(sizes)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(token, kind="stable")]
    count = np.bincount(token)
    start = np.cumsum(count) - count
    label = np.arange(len(sets))
    for i, (end, size) in enumerate(zip(ends, sizes, strict=True)):
        own = token[end - size : end]
        own = own[count[own] > 1]
        n = count[own]
        places = np.repeat(start[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
        common = np.bincount(holders[places], minlength=len(sets))
        near = 100 * common >= percent * (sizes + size - common)
        near[i] = True
        labels = np.unique(label[near])
        if len(labels) > 1:
            label[np.isin(label, labels)] = labels[0]
    return label


def near_duplicate_groups(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80, words: int = 5
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Words are what lies between white space, with A-Z in lower case; a text's
    set holds its distinct runs of ``words`` words, or the whole text if it is
    shorter. Documents are linked if their sets have ``percent`` or more of
    their union in common. ``component_id`` is the smallest id that links
    reach, and ``kept`` marks the document of that id.

    A null, empty or blank text has an empty set and no link. Repeated rows
    are linked like other copies, so all rows with the kept id are kept. A row
    without id has a link to its copies but is never kept unless it is alone.
    """
    docs = in_small_batches(documents).select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    signed = docs.select("doc_id", _signatures(percent, words)("text").alias("s")).select("doc_id", "s.*")
    signed = materialize(signed, "signatures")
    sets = signed.filter("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("keys").alias("keys")
    )
    keys = materialize(sets, "shingle-sets")
    members = keys.select("node", F.explode("keys").alias("key"))
    hubs = members.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).filter("hub < last")
    stars = members.join(hubs.select("key", "hub"), "key").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    families = connected_components(stars)

    chosen = families.join(keys.select("node", "doc_id", "size"), "node")
    blocks = chosen.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    chosen = materialize(chosen.join(blocks, "component"), "families")
    # Hashes of ids suffice: a text too many belongs to no family below. Stored, so only these texts are cut into sets.
    ids = chosen.select(F.xxhash64("doc_id").alias("id")).distinct()
    texts = docs.join(ids, F.xxhash64("doc_id") == F.col("id"), "left_semi").select("text")
    full = materialize(texts, "family-texts").mapInArrow(_full_sets(words), "node bigint, shingles array<bigint>")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != F.col("block"))
    ))
    placed = chosen.select("node", "component", "blocks", block.alias("block")).withColumn("other", other)
    placed = placed.select(
        "node", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node")
        node = rows["node"].to_numpy()
        return pd.DataFrame({"a": node, "b": node[link_sets(list(rows["shingles"]), percent)]})

    links = placed.join(full, "node").groupBy("component", "low", "high").applyInPandas(compare, "a bigint, b bigint")
    groups = connected_components(links).join(keys.select("node", "doc_id"), "node")
    smallest = groups.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    found = groups.join(smallest, "component").select("node", "smallest")
    nodes = keys.select("node", F.col("doc_id").alias("own")).join(found, "node", "left")
    nodes = nodes.select("node", F.coalesce("smallest", "own").alias("component_id"))
    result = signed.select("doc_id", "n_shingles", "node").join(nodes, "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return result.select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """One document of each group of near-duplicates, with its columns unchanged.

    Ids may be repeated or null: a document is known by its id and text. Of
    repeated rows one stays, and a row without id only if no near copy has one.
    """
    own, text = F.col(id_column), F.col(text_column)
    # Ordered so that rows with an id come first, then by id.
    key = F.struct(own.isNull().alias("unnamed"), own.alias("id"), F.xxhash64(text).alias("text"))
    keyed = documents.select(key.alias("key"), text.alias("text"))
    name = free_name(documents, "kept_key")
    kept = near_duplicate_groups(keyed, "key", "text", **options).filter("kept").select(F.col("doc_id").alias(name))
    chosen = documents.join(kept.distinct(), key.eqNullSafe(F.col(name)), "left_semi")
    return chosen.dropDuplicates([id_column, text_column])


def near_duplicate_report(spark, root: str) -> DataFrame:
    """Near-duplicate group of every document, on runs of four words."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"), words=4)
