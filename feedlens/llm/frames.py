"""Small DataFrame helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Texts that Spark hands to Python at a time. Spark's own limit of 10,000 is meant for rows of a few numbers.
BATCH_TEXTS = 500
#: Parts into which the rows of one key are dealt for numbering.
NUMBERING_PARTS = 256


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts``, in a session that hands at most ``BATCH_TEXTS`` rows to Python at a time."""
    conf, name = texts.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= BATCH_TEXTS:
        conf.set(name, BATCH_TEXTS)
    return texts


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called so (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def number_within(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps among the rows of each key.

    A key may hold most of the table. Its rows are therefore dealt into parts
    by a hash of ``order``; each part is numbered on its own and starts where
    the parts before it end. ``df`` is read twice, so it should be a stored
    table. Rows equal in every ``order`` column take numbers in any order.
    """
    part, start = free_name(df, "part"), free_name(df, "part_start")
    dealt = df.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(NUMBERING_PARTS)))
    sizes = dealt.groupBy(*keys, part).agg(F.count(F.lit(1)).alias(start))
    before = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn(start, F.coalesce(F.sum(start).over(before), F.lit(0)))
    own = Window.partitionBy(*keys, part).orderBy(*order)
    numbered = dealt.withColumn(name, F.row_number().over(own).cast("long") - 1)
    return numbered.join(starts, [*keys, part]).withColumn(name, F.col(name) + F.col(start)).drop(part, start)


def utf8_bytes(text: Column) -> Column:
    """Size of a text in UTF-8; 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
