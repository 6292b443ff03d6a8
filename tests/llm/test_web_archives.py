import hashlib
import random
from pathlib import Path

from feedlens.llm.web_archives import _CHUNK, archive_report, read_archives, records_in_range, write_archives
from feedlens.session import scratch_path


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


BIG = "<p>größer</p>" * 100
ROWS = [(1, "http://a/ b\r\n", BIG), (3, None, BIG), (2, "http://b", BIG), (None, "c", BIG), (4, "d", "small"), (5, "e", "small")]
ROWS += [(6, "f", None), (7, "g", ""), (8, "h", "\x1f\x08 and more " * 9000)]


def test_round_trip(spark, tables):
    found = archive_report(spark, tables(pages=pages(spark, ROWS))).collect()
    expected = []
    for page_id, _, html in ROWS:
        raw = (html or "").encode()
        revisit = html == BIG and page_id != 3
        kind = ("revisit", 3) if revisit else ("response", None)
        expected.append((page_id, len(raw), hashlib.sha1(raw).hexdigest(), *kind))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_any_split_reads_each_record_once(spark):
    files = write_archives(pages(spark, ROWS).coalesce(1), scratch_path(spark, "test-archive"))
    whole = read_archives(files).collect()
    assert len(whole) == len(ROWS)
    for split in (97, 1000):
        assert sorted((r.start, r.payload) for r in read_archives(files, split).collect()) == sorted(
            (r.start, r.payload) for r in whole
        )
    assert write_archives(pages(spark, []), scratch_path(spark, "test-empty")).count() == 0


class Counted:
    """One archive made of several, which counts the bytes read from it."""

    def __init__(self, paths):
        self.data, self.read = b"".join(Path(p).read_bytes() for p in paths), 0

    def read_at(self, n, at):
        part = self.data[at : at + n]
        self.read += len(part)
        return part


def test_an_archive_is_read_about_once(spark):
    draw = random.Random(1)
    rows = [(i, "u", draw.randbytes(draw.choice([50, 3000, 40_000])).hex()) for i in range(400)] + [(400, "u", draw.randbytes(10**6).hex())]
    files = write_archives(pages(spark, rows), scratch_path(spark, "test-reads")).collect()
    archive = Counted(f["path"].removeprefix("file:") for f in files)
    size = len(archive.data)
    assert size == sum(f["size"] for f in files) > 5 * _CHUNK
    for split in (size, 1_500_000):
        archive.read, found = 0, 0
        starts = range(0, size, split)
        for start in starts:
            found += sum(1 for _ in records_in_range(archive, start, min(start + split, size), size))
        assert found == len(rows)
        assert archive.read <= 1.2 * size + len(starts) * _CHUNK
