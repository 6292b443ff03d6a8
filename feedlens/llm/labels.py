"""Labelled texts that classifiers learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One in this many documents is never learned from, by the CRC-32 of its id.
FOLDS = 5
#: Labelled documents a classifier learns from at most. They are chosen by a hash of their id.
SAMPLE_ROWS = 20_000


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring a classifier."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_texts(
    documents: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS, longest: int | None = None
) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` documents that are not held out, in the order of a hash of their id.

    Null labels, ids and texts are left out, and texts of over ``longest``
    bytes if that is given. An id labelled more than once counts with its largest label.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    usable = F.col("text").isNotNull() if longest is None else F.octet_length("text") <= longest
    texts = documents.select("doc_id", "text").filter(usable)
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")  # at most ``rows`` pairs of numbers
