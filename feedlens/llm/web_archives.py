"""Write web pages to WARC archives and read such archives in parallel.

Each record is a gzip member of its own. A reading task gets a byte range,
looks for the first bytes of a gzip member in it, and takes a place for a
record only if what it decodes to begins like one. It reads every record that
starts in its range to its end, so each record is read once, however the
archive is split.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.frames import utf8_bytes
from feedlens.session import materialize, scratch_path

#: Payloads of at least so many bytes are stored once.
REVISIT_BYTES = 1000
SPLIT_BYTES = 8 << 20
#: Tasks that read archives; more splits than this share tasks.
MAX_READERS = 50_000
#: Bytes of an archive that are read at a time, decoded at a time, and enough to tell a record.
_CHUNK, _PIECE, _HEAD = 1 << 20, 1 << 14, 1 << 9
_MEMBER = b"\x1f\x8b\x08"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def _open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    if match := re.match(r"file:/+(.*)", uri):
        return fs.LocalFileSystem(), f"/{match[1]}"
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str(page_id))}>"


def _record(page: dict, date: str) -> bytes:
    """One WARC record as a gzip member."""
    payload = (page["html"] or "").encode()
    digest = hashlib.sha1(payload)
    revisits = page["revisits"]
    head = _HTTP.format(len(payload)).encode()
    block = head if revisits else head + payload
    fields = {
        "WARC-Type": "revisit" if revisits else "response",
        "WARC-Record-ID": _record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", page["url"] or ""),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest.digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-Id": page["page_id"],
        "Payload-Length": len(payload),
        "Payload-Sha1": digest.hexdigest(),
    }
    if revisits:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(page["refers_to"]),
            "Refers-To-Page-Id": page["refers_to"],
        }
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + squeeze.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write the pages (``page_id``, ``url``, ``html``) as archives and return ``path`` and ``size`` of each file.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, the one
    with the largest id is stored, and the others refer to it; repeated rows of
    that page are all stored. A null html counts as empty, a null url has no
    characters, and a page without id refers to others but is only referred to
    if none of them has an id. Nothing is written for an empty table.

    A task that runs again writes another file. Only files in the result
    belong to the archive.
    """
    digest = F.when(utf8_bytes(F.col("html")) >= REVISIT_BYTES, F.sha1("html"))
    pages = pages.select("page_id", "url", "html", digest.alias("digest"))
    stored = pages.filter("digest is not null").groupBy("digest")
    stored = stored.agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    typed = pages.join(stored, "digest", "left").select(
        "page_id", "url", "html", "refers_to", (F.col("page_id") != F.col("refers_to")).alias("differs")
    )
    revisits = F.coalesce("differs", F.col("page_id").isNull() & F.col("refers_to").isNotNull())
    typed = typed.select("page_id", "url", "html", "refers_to", revisits.alias("revisits"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_store(folder)
        path, size = f"{root}/pages-{uuid.uuid4().hex}.warc.gz", 0
        out = None
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                size += out.write(_record(batch.slice(i, 1).to_pylist()[0], date))
        if out is not None:
            out.close()
            name = f"{folder}/{path.rpartition('/')[2]}"
            yield pa.RecordBatch.from_pydict({"path": [name], "size": pa.array([size], pa.int64())})

    return materialize(typed.mapInArrow(write, "path string, size bigint"), "archives")


class Buffered:
    """A file that is read forwards, ``_CHUNK`` bytes at a time, so neighbouring records share a read."""

    def __init__(self, file, size: int) -> None:
        self.file, self.size, self.start, self.data = file, size, 0, b""

    def load(self, place: int, least: int) -> int:
        """Hold at least ``least`` bytes from ``place`` on (or all up to the end); returns where they are in ``data``."""
        least = min(least, self.size - place)
        if not (self.start <= place and place + least <= self.start + len(self.data)):
            self.start, self.data = place, self.file.read_at(min(_CHUNK, max(self.size - place, 0)), place)
        return place - self.start


def _inflate(file: Buffered, start: int) -> tuple[bytes, int]:
    """What the gzip member at ``start`` holds, and where it ends."""
    inflate, parts, at = zlib.decompressobj(31), [], start
    while not inflate.eof:
        place = file.load(at, 1)
        piece = file.data[place : place + _PIECE]
        if not piece:
            raise zlib.error("the archive ends within a record")
        at += len(piece)
        parts.append(inflate.decompress(piece))
    return b"".join(parts), at - len(inflate.unused_data)


def _is_record(file: Buffered, start: int) -> bool:
    place = file.load(start, _HEAD)
    try:
        return zlib.decompressobj(31).decompress(file.data[place : place + _HEAD], 5) == b"WARC/"
    except zlib.error:
        return False


def _next_record(file: Buffered, start: int, end: int) -> int | None:
    """The first place from ``start`` to before ``end`` where a record starts."""
    while start < end:
        place = file.load(start, len(_MEMBER))
        found = file.data.find(_MEMBER, place, place + end - start + len(_MEMBER) - 1)
        if found < 0:  # the first bytes of a member may lie on the border
            start = max(start + 1, file.start + len(file.data) - len(_MEMBER) + 1)
        elif _is_record(file, start := start + found - place):
            return start
        else:
            start += 1
    return None


def records_in_range(file, start: int, end: int, size: int) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Place, header fields and payload of each record that starts from ``start`` to before ``end``."""
    file = Buffered(file, size)
    at = _next_record(file, start, end)
    while at is not None:
        data, after = _inflate(file, at)
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
        block = rest[: int(fields["Content-Length"])]
        if fields.get("Content-Type", "").startswith("application/http"):
            block = block.partition(b"\r\n\r\n")[2]
        yield at, fields, block
        at = _next_record(file, after, end)


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of gzipped WARC files: ``path``, ``start``, ``fields`` and ``payload``.

    ``files`` has the ``path`` and ``size`` of each. Bytes between records are
    skipped; an archive that ends within a record is an error. The payload of
    an HTTP record comes without its HTTP header.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long"))
    splits = files.select("path", "size", F.explode(starts).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [("path", pa.string()), ("start", pa.int64())]
        kinds += [("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())]
        for split in (row for batch in batches for row in batch.to_pylist()):
            store, path = _open_store(split["path"])
            with store.open_input_file(path) as file:
                rows, held = [], 0
                end = min(split["start"] + split_bytes, split["size"])
                for start, fields, payload in records_in_range(file, split["start"], end, split["size"]):
                    row = {"path": split["path"], "start": start, "fields": list(fields.items()), "payload": payload}
                    rows.append(row)
                    held += len(payload)
                    if held > _CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    schema = "path string, start bigint, fields map<string,string>, payload binary"
    # The rows are tiny but stand for much work: a fixed number keeps Spark from merging their partitions.
    readers = min(max(splits.count(), 1), MAX_READERS)
    return splits.repartition(readers, "path", "start").mapInArrow(read, schema)


def archive_report(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives in the shared folder and report what reading them finds."""
    files = write_archives(spark.read.parquet(f"{root}/pages.parquet"), scratch_path(spark, "warc"))
    records = read_archives(files)
    fields = F.col("fields")
    is_stored = fields["WARC-Type"] == "response"
    return records.select(
        fields["Page-Id"].cast("long").alias("page_id"),
        F.coalesce(F.when(is_stored, F.octet_length("payload")), fields["Payload-Length"]).cast("long").alias("payload_bytes"),
        F.when(is_stored, F.sha1("payload")).otherwise(fields["Payload-Sha1"]).alias("payload_digest"),
        fields["WARC-Type"].alias("record_type"),
        fields["Refers-To-Page-Id"].cast("long").alias("refers_to"),
    )
