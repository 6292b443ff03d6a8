"""Session settings the jobs rely on.

Jobs receive a session they did not build. They set only what changes results
(the UTC clock, how JSON is read) and otherwise leave the cluster's configuration alone.
"""

from __future__ import annotations

import atexit
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

_CREATED: list[tuple[object, object]] = []


def prepare(spark: SparkSession) -> SparkSession:
    """Pin what changes results: the UTC clock of all feed timestamps, and that the last of repeated JSON keys counts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    ``spark.checkpoint.dir`` names it. A session without that setting uses a
    folder under ``spark.sql.warehouse.dir``, which all executors share too.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark).rstrip('/')}/feedlens/{label}-{uuid.uuid4().hex[:12]}"


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


@atexit.register
def _delete_intermediate() -> None:
    for files, path in _CREATED:
        try:
            files.delete(path, True)
        except (Py4JError, OSError):
            return  # the JVM has ended before Python; its files stay in the shared folder


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Cuts lineage like ``checkpoint()``, but computes the plan a single time
    and keeps the result readable by every executor if one is lost. The copy
    is deleted when the program ends, since results read it lazily.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    _CREATED.append((target.getFileSystem(spark._jsc.hadoopConfiguration()), target))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
