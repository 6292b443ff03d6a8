"""Readers for the monitor's input tables.

Each table is a Parquet dataset named ``<name>.parquet`` under one root
folder. Readers only name the columns a job needs, so Spark prunes the rest
at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.schemas import INPUT_SCHEMAS

TABLE_NAMES = (
    "feed_sources",
    "source_updates",
    "batch_manifests",
    "batch_records",
    "record_drops",
    "incident_state",
)
#: Deliveries sent again line by line; a deployment without them lacks these tables.
RESEND_TABLES = ("resend_manifests", "resend_lines")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def declared_types(name: str) -> dict[str, T.DataType]:
    """Column name to declared Spark type of an input table."""
    pairs = (column.strip().split() for column in INPUT_SCHEMAS[name].split(","))
    return {column: _TYPES[kind] for column, kind in pairs}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root``."""
    if name not in INPUT_SCHEMAS:
        raise ValueError(f"unknown table {name!r}; expected one of {', '.join(INPUT_SCHEMAS)}")
    return as_declared(spark.read.parquet(table_path(root, name)), name)


def as_declared(df: DataFrame, name: str) -> DataFrame:
    """Cast an input table to its declared types.

    Feed times are UTC wall-clock values, read as session (UTC) timestamps.
    Columns beyond the declaration are kept so audits can report them.
    """
    declared = declared_types(name)
    return df.select(
        *[
            F.col(f.name).cast(declared[f.name]).alias(f.name)
            if f.name in declared and f.dataType != declared[f.name]
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


class FeedTables:
    """Lazy access to the input tables under one root folder.

    ``stored`` tables take the place of the input tables of the same name.
    With ``metrics`` among them, reports show these instead of measuring.
    """

    def __init__(self, spark: SparkSession, root: str, stored: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._read: dict[str, DataFrame] = dict(stored or {})
        self.stored_metrics = self._read.get("metrics")

    def __getattr__(self, name: str) -> DataFrame:
        if name in (*TABLE_NAMES, *RESEND_TABLES):
            # One reader per table and job: the file listing and schema are resolved once.
            if name not in self._read:
                self._read[name] = read_table(self.spark, self.root, name)
            return self._read[name]
        raise AttributeError(name)

    def register_views(self) -> None:
        """Expose every table as a temporary view of the same name."""
        for name in dict.fromkeys([*TABLE_NAMES, *self._read]):
            table = self._read[name] if name in self._read else getattr(self, name)
            table.createOrReplaceTempView(name)
