"""The monitor's stored tables, kept as Parquet under one warehouse folder.

Plain Parquet has no MERGE or DELETE. Every write therefore makes a new folder
``<table>/v=<n>`` and never touches older ones. A small log file then names the
folders that make up the table from now on. It appears in one step, so a
reader never sees a part of a write, and a write that stops halfway changes
nothing. Each log file is complete, so reading a table takes as long after a
thousand writes as after one.

* Tables keyed by batch (jobs, batches, metrics, incidents) are partitioned by
  ``batch_date``. A merge writes the dates it touches, in full; the log names
  the folder of each date.
* The registry and published marts are written whole, in one folder.
* Streams append what arrives and what they find out about it; the newest
  finding about a delivery counts. Each row carries the number ``v`` of its write, and
  small folders are merged as they add up.
* Records are appended, too. Each row of the batches table names the write that
  brought its records, so replacing a batch, even by an empty delivery, replaces
  all of its records in the same step. ``compact_records`` rewrites the table without replaced ones.

Folders that no longer belong to a table stay until you delete them;
``unused_folders`` lists them. The library deletes no data that it did not make in the same run.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.schemas import INCIDENT_COLUMNS, METRICS_TABLE_COLUMNS, RECORD_TABLE_SCHEMA
from feedlens.session import scratch_path

# Tables partitioned by batch_date, with their column order.
DATED_TABLES = {
    "jobs": ("source_id", "batch_date", "started_at", "finished_at", "status", "error_message", "inserted_records"),
    "batches": (
        "source_id", "batch_date", "batch_id", "received_at", "schema_version", "schema_hash",
        "expected_schema_hash", "row_count", "created_at", "records_version",
    ),
    "metrics": METRICS_TABLE_COLUMNS,
    "incidents": INCIDENT_COLUMNS,
}
#: Kept in the batches table to find a batch's records; not part of what it returns.
RECORDS_VERSION = "records_version"
#: Column of appended rows that holds the number of their write.
WRITE = "_write"
#: Folders of about equal age that are merged into one.
MERGE = 10


class Warehouse:
    """The stored tables of one monitor deployment under ``root``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or scratch_path(spark, "warehouse")).rstrip("/")

    # ---- file system ---------------------------------------------------------

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def exists(self, path: str) -> bool:
        """Whether a file or folder exists, on any file system Spark can reach."""
        fs, hpath = self._fs(path)
        return bool(fs.exists(hpath))

    # ---- log -------------------------------------------------------------------

    def _log_path(self, table: str, name: object) -> str:
        return f"{self.root}/_log/{table}/{name}"

    def _read_file(self, path: str) -> str:
        fs, hpath = self._fs(path)
        stream = fs.open(hpath)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _write_file(self, path: str, text: str) -> None:
        fs, hpath = self._fs(path)
        stream = fs.create(hpath, True)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def _log_number(self, table: str) -> int:
        """Number of the newest log file; 0 if there is none.

        A hint names a recent one. It may lag behind, so the next numbers are
        tried as well; without a usable hint, the files are listed.
        """
        try:
            number = int(self._read_file(self._log_path(table, "recent")))
        except (Py4JJavaError, ValueError):
            fs, folder = self._fs(f"{self.root}/_log/{table}")
            names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
            number = max((int(n[:-5]) for n in names if n.endswith(".json")), default=0)
        while self.exists(self._log_path(table, f"{number + 1}.json")):
            number += 1
        return number

    def _state(self, table: str) -> dict:
        """What the newest log file of a table says; ``folders`` has the folder of each part."""
        number = self._log_number(table)
        if not number:
            return {"log": 0, "last": 0, "folders": {}}
        return json.loads(self._read_file(self._log_path(table, f"{number}.json"))) | {"log": number}

    def _commit(self, table: str, state: dict, last: int, folders: dict) -> None:
        """Make ``folders`` the table, unless somebody else has changed it since ``state`` was read."""
        number = state["log"] + 1
        fs, target = self._fs(self._log_path(table, f"{number}.json"))
        draft = self._fs(self._log_path(table, f"draft-{uuid.uuid4().hex}"))[1]
        self._write_file(draft.toString(), json.dumps({"last": last, "folders": folders}))
        if fs.exists(target) or not fs.rename(draft, target):
            raise RuntimeError(f"another job has written {table!r} under {self.root} at the same time")
        self._write_file(self._log_path(table, "recent"), str(number))

    def _folder(self, table: str, number: int) -> str:
        return f"{self.root}/{table}/v={number:08d}"

    def _next(self, table: str, state: dict) -> int:
        """A number above those of all writes, finished or not."""
        number = state["last"] + 1
        while self.exists(self._folder(table, number)):
            number += 1
        return number

    def unused_folders(self) -> list[str]:
        """Folders of earlier writes that no table needs any more, and those of writes that stopped halfway.

        Readers that began before the last write may still use them. Do not
        delete any while a job is writing to this warehouse.
        """
        fs, root = self._fs(self.root)
        tables = [s.getPath() for s in fs.listStatus(root) if s.isDirectory()] if fs.exists(root) else []
        unused = []
        for path in tables:
            table = path.getName()
            written = [s.getPath().getName() for s in fs.listStatus(path)]
            written = {int(name[2:]) for name in written if name.startswith("v=")}
            parts = self._state(table)["folders"].values() if written else ()
            used = {part if isinstance(part, int) else part["folder"] for part in parts}
            unused += [self._folder(table, number) for number in written - used]
        return sorted(unused)

    # ---- keyed tables --------------------------------------------------------

    def has(self, table: str) -> bool:
        return bool(self._state(table)["folders"])

    def _read_dated(self, table: str) -> DataFrame:
        dates = self._state(table)["folders"]
        if not dates:
            raise FileNotFoundError(f"table {table!r} has not been written under {self.root}")
        folders = [f"{self._folder(table, dates[name])}/{name}" for name in sorted(dates)]
        stored = self.spark.read.option("basePath", f"{self.root}/{table}").parquet(*folders)
        return stored.select(
            *[F.col(c).cast("date").alias(c) if c == "batch_date" else F.col(c) for c in DATED_TABLES[table]]
        )

    def read(self, table: str) -> DataFrame:
        """A stored table as of its last committed write."""
        if table in DATED_TABLES:
            return self._read_dated(table).drop(RECORDS_VERSION)
        folders = self._state(table)["folders"]
        if not folders:
            raise FileNotFoundError(f"table {table!r} has no committed version under {self.root}")
        return self.spark.read.parquet(self._folder(table, folders["whole"]))

    def existing_dates(self, table: str, dates: DataFrame) -> DataFrame:
        """Stored rows of ``table`` on the batch dates listed in ``dates`` (pruned to those partitions)."""
        return self._read_dated(table).join(dates.select("batch_date").distinct(), "batch_date", "left_semi")

    def write_dates(self, table: str, df: DataFrame) -> None:
        """Replace the batch dates present in ``df`` by its rows, all in one step; other dates stay.

        ``df`` must hold the complete new content of every date it contains.
        Rows are grouped by date so each date gets few files.
        """
        state = self._state(table)
        number = self._next(table, state)
        rows = df.select(*DATED_TABLES[table]).hint("rebalance", "batch_date")
        rows.write.partitionBy("batch_date").parquet(self._folder(table, number))
        fs, written = self._fs(self._folder(table, number))
        names = [s.getPath().getName() for s in fs.listStatus(written)]
        dates = {name: number for name in names if name.startswith("batch_date=")}
        self._commit(table, state, number, state["folders"] | dates)

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version of ``table`` and return it as read back."""
        if table in DATED_TABLES:
            raise ValueError(f"{table!r} is partitioned by batch_date; use write_dates")
        state = self._state(table)
        number = self._next(table, state)
        df.write.parquet(self._folder(table, number))
        self._commit(table, state, number, {"whole": number})
        return self.spark.read.parquet(self._folder(table, number))

    def stored_inputs(self) -> dict[str, DataFrame]:
        """What this warehouse holds, under the names by which reports know the tables."""
        names = {"sources": "feed_sources", "incidents": "incident_state"}
        tables = ("sources", "incidents", "metrics", "batches", "jobs")
        stored = {names.get(table, table): self.read(table) for table in tables if self.has(table)}
        if "batches" in stored and self.has("records"):
            stored["records"] = self.records()
        if self.has("redelivery_failures"):
            stored["redelivery_failures"] = self.read("redelivery_failures")
        return stored

    # ---- appended tables -------------------------------------------------------

    def append(self, table: str, df: DataFrame, partition: str | None = None) -> int:
        """Store rows beside those of earlier writes; returns the number ``v`` of this write.

        ``MERGE`` folders of about equal age are merged into one. Each row is
        therefore written again only a few times, and the table has few folders.
        """
        state = self._state(table)
        number = self._next(table, state)
        self._write_part(df.withColumn("v", F.lit(number)), table, number, partition)
        parts = state["folders"] | {str(number): {"folder": number, "writes": 1}}
        self._commit(table, state, number, parts)
        while self._merge_folders(table, df, partition):
            pass
        return number

    def _write_part(self, rows: DataFrame, table: str, number: int, partition: str | None) -> None:
        rows = rows.withColumnRenamed("v", WRITE)  # the folder's own number reads as a column ``v``
        if partition:
            rows.hint("rebalance", partition).write.partitionBy(partition).parquet(self._folder(table, number))
        else:
            rows.write.parquet(self._folder(table, number))

    def _merge_folders(self, table: str, like: DataFrame, partition: str | None) -> bool:
        """Merge folders that hold about as many writes each, if there are enough of them."""
        state = self._state(table)
        parts, sizes = state["folders"], {}
        for last, part in parts.items():
            sizes.setdefault(len(str(part["writes"])), []).append(last)
        chosen = next((lasts for lasts in sizes.values() if len(lasts) >= MERGE), None)
        if chosen is None:
            return False
        number = self._next(table, state)
        rows = self._rows(table, like.schema, [parts[last]["folder"] for last in chosen])
        self._write_part(rows if partition else rows.hint("rebalance"), table, number, partition)
        merged = {"folder": number, "writes": sum(parts[last]["writes"] for last in chosen)}
        kept = {last: part for last, part in parts.items() if last not in chosen}
        self._commit(table, state, number, kept | {max(chosen, key=int): merged})
        return True

    def _rows(self, table: str, schema: T.StructType | str, folders: list[int]) -> DataFrame:
        fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
        if not folders:
            return self.spark.createDataFrame([], T.StructType([*fields, T.StructField("v", T.IntegerType())]))
        reader = self.spark.read.schema(T.StructType([*fields, T.StructField(WRITE, T.IntegerType())]))
        rows = reader.option("basePath", f"{self.root}/{table}").parquet(*[self._folder(table, n) for n in sorted(folders)])
        return rows.select(*[f.name for f in fields], F.col(WRITE).alias("v"))

    def appended(self, table: str, schema: T.StructType | str) -> DataFrame:
        """The rows of every committed write of a table, with the number of the write as ``v``."""
        return self._rows(table, schema, [part["folder"] for part in self._state(table)["folders"].values()])

    def of_write(self, table: str, schema: T.StructType | str, number: int) -> DataFrame:
        """The rows that one write appended, read only from the folder that has them."""
        parts = self._state(table)["folders"]
        part = parts[min((last for last in parts if int(last) >= number), key=int)]
        return self._rows(table, schema, [part["folder"]]).where(F.col("v") == number).drop("v")

    def newest(self, table: str, schema: T.StructType | str, key: str) -> DataFrame:
        """The row of each ``key`` from the last write that has one, for writes with one row per key."""
        rows = self.appended(table, schema)
        carried = [c for c in rows.columns if c not in (key, "v")]
        last = rows.groupBy(key).agg(F.max(F.struct("v", *carried)).alias("_last"))
        return last.select(key, *[f"_last.{c}" for c in carried])

    # ---- records ---------------------------------------------------------------

    def append_records(self, records: DataFrame) -> int:
        """Store records by batch date and return the number of the write, by which the batches table refers to them."""
        amount = F.col("amount")
        if isinstance(records.schema["amount"].dataType, (T.DoubleType, T.FloatType)):
            amount = F.when(F.isnan(amount), F.lit(None)).otherwise(amount)
        columns = {f.name: F.col(f.name) for f in RECORD_TABLE_SCHEMA.fields}
        columns["amount"] = amount
        # Amounts are stored with two decimals; NaN is stored as NULL.
        typed = records.select(*[columns[f.name].cast(f.dataType).alias(f.name) for f in RECORD_TABLE_SCHEMA.fields])
        return self.append("records", typed, "batch_date")

    def all_record_rows(self) -> DataFrame:
        """Every stored record of every delivery, current or replaced, with the number ``v`` of its write."""
        return self.appended("records", RECORD_TABLE_SCHEMA)

    def _current_rows(self) -> DataFrame:
        current = self._read_dated("batches").select("batch_id", F.col(RECORDS_VERSION).alias("v"))
        return self.all_record_rows().join(current, ["batch_id", "v"], "left_semi")

    def records(self) -> DataFrame:
        """Stored records of the current delivery of every batch key.

        A delivery is identified by its batch_id alone (a record may carry a
        batch_date other than its manifest's).
        """
        return self._current_rows().select(*[f.name for f in RECORD_TABLE_SCHEMA.fields])

    def compact_records(self, expired: DataFrame | None = None) -> None:
        """Rewrite the records table without replaced records and those of ``expired`` deliveries (``batch_id``).

        Records that are stored while this runs are not lost: the rewritten
        table then is not committed, and an error says so.
        """
        state = self._state("records")
        if not state["folders"]:
            return
        rows = self._current_rows()
        if expired is not None:
            rows = rows.join(expired.select("batch_id"), "batch_id", "left_anti")
        number = self._next("records", state)
        self._write_part(rows.select(*RECORD_TABLE_SCHEMA.names, "v"), "records", number, "batch_date")
        writes = sum(part["writes"] for part in state["folders"].values())
        self._commit("records", state, number, {str(number): {"folder": number, "writes": writes}})
