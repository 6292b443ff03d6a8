"""Whiten vectors: rotate and scale them so that their components have variance one and no correlation.

The covariance is exact. Entries become integers, and each task cuts those of
a block of vectors into bit planes: for each dimension and bit, the bits of
all vectors in a row, 64 to a word. The product of two planes is the number of
bits set in both, so the products of two dimensions add up from counts
weighted by powers of two. Totals are centred as integers of any size before
anything is divided.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.frames import free_name

#: Entries are counted in units of one part in ``SCALE``, and ``SHIFT`` is added.
SCALE, SHIFT = 64, 1_000_000
#: Components of a whitened vector.
COMPONENTS = 32
#: Vectors whose bit planes are held at a time.
BLOCK_VECTORS = 8192
#: Larger entries can't be counted exactly in a double.
LARGEST = 2.0**53 / SCALE
#: A variance below this part of the largest one is rounding error.
LEAST_VARIANCE = 1e-12


def is_usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them are numbers that can be counted."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < LARGEST))
    return F.coalesce(good & (F.size(vector) > 0), F.lit(False))


def as_integers(vectors: pa.Array, scale: int, shift: int) -> np.ndarray:
    """Vectors of equal length as rows of integers."""
    entries = np.asarray(vectors.flatten(), np.float64)
    return np.floor(scale * entries).astype(np.int64).reshape(len(vectors), -1) + shift


def cross_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` of integers below 2**62, as Python integers, from counts of common bits."""
    low = rows.min(axis=0)
    above = (rows - low).astype(np.uint64)
    bits = [int(top).bit_length() for top in above.max(axis=0)]
    dimension = np.repeat(np.arange(len(bits)), bits)
    if not len(dimension):
        shifted = np.zeros((len(bits), len(bits)), object)
    else:
        place = np.concatenate([np.arange(n) for n in bits]).astype(np.uint64)
        plane = np.packbits((above[:, dimension] >> place & np.uint64(1)).astype(np.uint8).T, axis=1)
        words = np.pad(plane, ((0, 0), (0, -plane.shape[1] % 8))).view(np.uint64)
        both = np.zeros((len(words), len(words)), np.int64)
        for p in range(len(words)):
            both[p, p:] = np.bitwise_count(words[p:] & words[p]).sum(axis=1, dtype=np.int64)
        both += np.triu(both, 1).T
        # Counts weigh 2 to the power of both places; numbers of any size where 64 bits could overflow.
        fits = 2 * max(bits) + len(rows).bit_length() < 63
        weight = np.array([1 << int(k) for k in place], np.int64 if fits else object)
        first = np.flatnonzero(np.diff(dimension, prepend=-1))
        summed = np.add.reduceat(np.add.reduceat(both * weight * weight[:, None], first, axis=0), first, axis=1)
        shifted = np.zeros((len(bits), len(bits)), object)
        used = dimension[first]
        shifted[np.ix_(used, used)] = summed.astype(object)
    base, extra = low.astype(object), above.sum(axis=0, dtype=object)
    return shifted + np.outer(base, extra) + np.outer(extra, base) + len(rows) * np.outer(base, base)


def _total_products(scale: int, shift: int):
    """For mapInArrow: products of all pairs of dimensions, summed over the vectors of a task.

    A dimension of ones stands in front, so the number of vectors and the sums of their entries are products too.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held, waiting = 0, [], 0

        def add() -> np.ndarray:
            rows = np.concatenate(held)
            return cross_products(np.column_stack([np.ones(len(rows), np.int64), rows]))

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = as_integers(batch.column(0), scale, shift)
            for at in range(0, len(rows), BLOCK_VECTORS):
                held.append(rows[at : at + BLOCK_VECTORS])
                waiting += len(held[-1])
                if waiting >= BLOCK_VECTORS:
                    total, held, waiting = total + add(), [], 0
        if held:
            total = total + add()
        if not isinstance(total, int):
            i, j = np.triu_indices(len(total))
            sums = pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), sums], ["i", "j", "total"])

    return products


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector ``x`` of integers: ``(n * x - sums) / n`` times ``projection``."""

    n: int
    sums: np.ndarray  # Python integers
    projection: np.ndarray  # a column for each component, by falling variance
    explained: np.ndarray  # each component's part of the total variance
    identity_error: float  # largest difference between the covariance of whitened vectors and the identity
    scale: int = SCALE
    shift: int = SHIFT


def fit_whitening(
    vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS, scale: int = SCALE, shift: int = SHIFT
) -> Whitening | None:
    """Learn a whitening from all usable vectors; None if there are none.

    Usable vectors have no null or non-finite entry. If their lengths differ, those of
    the most frequent length count (the greater one in a tie). Repeated vectors
    count each time. There are at most ``components`` components, and none for directions
    in which the vectors do not vary. The driver receives one number per pair of dimensions.
    """
    usable = vectors.select(F.col(column).alias("v")).filter(is_usable(F.col("v")))
    lengths = usable.groupBy(F.size("v").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    common = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    if common is None:
        return None
    same = usable.filter(F.size("v") == common["length"])
    totals = same.mapInArrow(_total_products(scale, shift), "i int, j int, total decimal(38,0)")
    size = common["length"] + 1
    products = np.zeros((size, size), object)
    for r in totals.groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        products[r["i"], r["j"]] = products[r["j"], r["i"]] = int(r["total"])
    n, sums = products[0, 0], products[0, 1:]
    centred = n * products[1:, 1:] - np.outer(sums, sums)
    covariance = np.array([[value / n**2 for value in row] for row in centred], float)
    variance, directions = np.linalg.eigh(covariance)
    order = [k for k in np.argsort(-variance)[:components] if variance[k] > LEAST_VARIANCE * variance[-1]]
    variance, directions = variance[order], directions[:, order]
    projection = directions / np.sqrt(variance)
    error = np.abs(projection.T @ covariance @ projection - np.eye(len(order))).max(initial=0)
    trace = sum(centred.diagonal()) / n**2
    return Whitening(n, sums, projection, variance / trace if trace else variance, float(error), scale, shift)


def _deviation(centred: np.ndarray) -> list[Decimal]:
    """Sum of squares of each row, exact."""
    largest = max(int(centred.max(initial=0)), -int(centred.min(initial=0)))
    if largest**2 * centred.shape[1] < 2**63:
        return [Decimal(int(v)) for v in (centred**2).sum(axis=1)]
    return [Decimal(v) for v in (centred.astype(object) ** 2).sum(axis=1)]


def _whiten(model: Whitening):
    largest = max(map(abs, model.sums), default=0)
    limit = (2**62 - largest) // model.n

    @F.arrow_udf("struct<values:array<double>,deviation:decimal(38,0)>")
    def whiten(vectors: pa.Array) -> pa.Array:
        known = np.flatnonzero(np.asarray(vectors.is_valid()))
        values, deviation = [None] * len(vectors), [None] * len(vectors)
        if len(known):
            rows = as_integers(vectors.take(pa.array(known)), model.scale, model.shift)
            if np.abs(rows).max() > limit:
                rows = rows.astype(object)
            centred = model.n * rows - model.sums.astype(rows.dtype)
            found = (centred / model.n).astype(float) @ model.projection
            for k, own, d in zip(known, found, _deviation(centred), strict=True):
                values[k], deviation[k] = own, d
        columns = [pa.array(values, pa.list_(pa.float64())), pa.array(deviation, pa.decimal128(38, 0))]
        return pa.StructArray.from_arrays(columns, ["values", "deviation"])

    return whiten


def apply_whitening(
    vectors: DataFrame, model: Whitening, column: str = "embedding", name: str = "whitened", deviation: str = "deviation"
) -> DataFrame:
    """Add the components of each vector as ``name``, and the exact sum of ``(n * x - sums) ** 2`` as ``deviation``.

    Both are null for a vector that is not usable or has another length than those learned from.
    A name that the table has already is an error.
    """
    taken = {c.lower() for c in vectors.columns} & {name.lower(), deviation.lower()}
    if taken:
        raise ValueError(f"the table already has the columns {sorted(taken)}")
    found = free_name(vectors, "whitening")
    fits = is_usable(F.col(column)) & (F.size(column) == len(model.sums))
    whitened = vectors.withColumn(found, _whiten(model)(F.when(fits, F.col(column))))
    return whitened.select(*vectors.columns, F.col(f"{found}.values").alias(name), F.col(f"{found}.deviation").alias(deviation))


REPORT = (
    "vec_id {id}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
)


def whitening_report(spark, root: str) -> DataFrame:
    """The first 32 whitened components of every embedding, a row each, with what they explain."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    model = fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], REPORT.format(id=vectors.schema["vec_id"].dataType.simpleString()))
    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    rows = apply_whitening(vectors, model).filter("whitened IS NOT NULL")
    rows = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"),
        F.col("value").alias("whitened"),
        explained[F.col("place")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
