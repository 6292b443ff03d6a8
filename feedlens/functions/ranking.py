"""Global 1-based positions in a sort order, computed without a single-task window.

``row_number()`` over a window with no partition moves every row into one
task. Reports here number rows the distributed way instead: range-partition
by the sort order, number rows inside each partition, then add the row count
of all earlier partitions. Only one number per partition reaches the offset
step, so the work stays spread over the cluster whatever the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import materialize

_ROW = "_position_row"
_PART = "_position_part"
#: Spark's row ids hold the partition above this many bits, and the row's number in it below.
_ROW_BITS = 33


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Prepend ``name``: the row's 1-based rank in ``order``.

    ``order`` must be a total order (end it with the key columns) so that the
    numbering is the same on every run.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Stored once, so that both uses below read the same ids even if a task runs again.
    numbered = materialize(ranged.withColumn(_ROW, F.monotonically_increasing_id()), "positions")
    numbered = numbered.withColumn(_PART, F.shiftright(_ROW, _ROW_BITS))
    sizes = numbered.groupBy(_PART).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    joined = numbered.join(F.broadcast(offsets), _PART)
    return joined.select(
        (F.col("_offset") + F.col(_ROW).bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + 1).cast("int").alias(name), *[F.col(c) for c in df.columns]
    )
