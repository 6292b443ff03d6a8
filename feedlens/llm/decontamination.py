"""Find and remove passages of evaluation benchmarks in training texts.

The items' word windows are hashed into one sorted array that every task
holds. A task slides windows over its texts, looks their hashes up, compares
the words of each hit, and marks the words that hits cover. Nothing is
shuffled: documents stay where they are read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.frames import free_name, in_small_batches
from feedlens.llm.words import ALPHANUMERIC, hash_words, run_hashes, text_slices
from feedlens.session import materialize

WINDOW = 10
#: Item text that one pass over the documents may hold in memory. More items take more passes.
PASS_BYTES = 16 << 20

_FOUND = (
    "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint,first_byte:bigint,end_byte:bigint>>,"
    "items:array<string>>"
)
_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "end", "first_byte", "end_byte")]))),
        ("items", pa.list_(pa.string())),
    ]
)


class WindowIndex:
    """The windows of benchmark items by length and hash."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], length: int) -> None:
        owners: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        hashes: dict[int, list[np.ndarray]] = defaultdict(list)
        for item_id, text in items:
            batch = hash_words([(text or "").encode()], ALPHANUMERIC)
            n = min(length, len(batch.hashes))
            if not n:
                continue
            hashes[n].append(run_hashes(batch.hashes, n))
            for i in range(len(batch.hashes) - n + 1):
                owners[n][_words(batch, i, n)] |= {item_id} - {None}
        self.owners = {n: dict(x) for n, x in owners.items()}
        self.hashes = {n: np.unique(np.concatenate(x)) for n, x in hashes.items()}

    def find(self, texts: list[bytes]) -> list[tuple]:
        """For each text: its number of words, the merged spans of hit words, and the items that were hit."""
        batch = hash_words(texts, ALPHANUMERIC)
        change = np.zeros(len(batch.hashes) + 1, np.int32)
        items: dict[int, set[str]] = defaultdict(set)
        for n, known in self.hashes.items():
            runs = run_hashes(batch.hashes, n)
            near = known[np.minimum(np.searchsorted(known, runs), len(known) - 1)]
            hits = np.flatnonzero(near == runs)
            owner = np.searchsorted(batch.first, hits, "right") - 1
            for i, text in zip(hits, owner, strict=True):
                if i + n <= batch.first[text + 1] and (words := _words(batch, i, n)) in self.owners[n]:
                    items[text] |= self.owners[n][words]
                    change[i] += 1
                    change[i + n] -= 1
        covered = np.cumsum(change) > 0
        found = []
        for text, (low, high) in enumerate(zip(batch.first[:-1], batch.first[1:], strict=True)):
            edges = np.flatnonzero(np.diff(covered[low:high].astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
            spans = [
                {
                    "start": int(a),
                    "end": int(b),
                    "first_byte": int(batch.starts[low + a] - batch.offsets[text]),
                    "end_byte": int(batch.ends[low + b - 1] - batch.offsets[text]),
                }
                for a, b in edges
            ]
            found.append((int(high - low), spans, sorted(items[text]) if text in items else []))
        return found


def _words(batch, first: int, n: int) -> bytes:
    """Words ``first`` to ``first + n`` in lower case, one space apart."""
    plain = ALPHANUMERIC[np.frombuffer(batch.text, np.uint8, batch.ends[first + n - 1] - batch.starts[first], batch.starts[first])]
    plain[plain == 0] = 0x20
    return b" ".join(plain.tobytes().split())


def _item_blocks(benchmark: DataFrame, id_column: str, text_column: str, limit: int):
    """Items in blocks of at most ``limit`` bytes of text (or of one longer item)."""
    block, held = [], 0
    for item_id, text in benchmark.select(F.col(id_column).cast("string"), F.col(text_column)).toLocalIterator():
        if block and held + len(text or "") > limit:
            yield block
            block, held = [], 0
        block.append((item_id, text))
        held += len(text or "")
    yield block


def find_benchmark_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    name: str = "benchmark_hits",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Add the struct ``name`` to every document: ``n_words``, ``spans`` and ``items``.

    Words are runs of digits, letters and non-ASCII characters in lower case. A
    window is ``window`` consecutive words of an item, or a shorter item as a
    whole. ``spans`` are the maximal runs of document words inside occurrences
    of windows, by word and by byte; ``items`` the sorted ids of items with
    such windows. A null or empty text has no words; a null or empty item has
    no window; an item without id marks words but is not listed; repeated items
    and documents count as they are. Other columns stay, whatever their names.

    A benchmark over ``pass_bytes`` is searched in several passes, so the index
    that tasks hold stays bounded.
    """
    result = in_small_batches(documents)
    for k, block in enumerate(_item_blocks(benchmark, item_id_column, item_text_column, pass_bytes)):
        search = _search(documents.sparkSession.sparkContext.broadcast(WindowIndex(block, window)))
        if k == 0:
            result = result.withColumn(name, search(F.col(text_column)))
            continue
        more = free_name(result, "more_hits")
        result = materialize(result, "decontamination-pass").withColumn(more, search(F.col(text_column)))
        result = result.withColumn(name, _merged(F.col(name), F.col(more))).drop(more)
    return result


def _search(index):
    """The column function that finds the windows of a broadcast index."""

    @F.arrow_udf(_FOUND)
    def search(texts: pa.Array) -> pa.Array:
        found = [x for part in text_slices(texts) for x in index.value.find(part)]
        return pa.array([{"n_words": n, "spans": s, "items": i} for n, s, i in found], _ARROW)

    return search


def _merged(a, b):
    """Union of two results over the same text."""
    spans = F.array_sort(F.concat(a["spans"], b["spans"]))
    joined = F.aggregate(
        spans,
        F.slice(spans, 1, 0),
        lambda done, s: F.when(
            (F.size(done) > 0) & (s["start"] <= F.try_element_at(done, F.lit(-1))["end"]),
            F.concat(
                F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))),
                F.array(
                    F.struct(
                        F.try_element_at(done, F.lit(-1))["start"].alias("start"),
                        F.greatest(F.try_element_at(done, F.lit(-1))["end"], s["end"]).alias("end"),
                        F.try_element_at(done, F.lit(-1))["first_byte"].alias("first_byte"),
                        F.greatest(F.try_element_at(done, F.lit(-1))["end_byte"], s["end_byte"]).alias("end_byte"),
                    )
                ),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )
    items = F.array_sort(F.array_union(a["items"], b["items"]))
    return F.struct(a["n_words"].alias("n_words"), joined.alias("spans"), items.alias("items"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that share no window with the benchmark, with their columns unchanged."""
    hits = free_name(documents, "benchmark_hits")
    return find_benchmark_spans(documents, benchmark, hits, **options).filter(F.size(F.col(hits)["spans"]) == 0).drop(hits)


def cut_contaminated(documents: DataFrame, benchmark: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """All documents, with the benchmark passages cut out of their texts."""
    hits = free_name(documents, "benchmark_hits")

    @F.arrow_udf("string")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        kept = []
        for text, hit in zip(texts.cast(pa.large_binary()), found, strict=True):
            raw = text.as_py()
            for span in reversed(hit.as_py()["spans"]):
                raw = raw[: span["first_byte"]] + raw[span["end_byte"] :]
            kept.append(raw)
        return pa.array(kept, pa.large_binary()).cast(pa.large_string()).cast(pa.string())

    found = find_benchmark_spans(documents, benchmark, hits, text_column, **options)
    clean = F.when(F.size(F.col(hits)["spans"]) > 0, cut(F.col(text_column), F.col(hits))).otherwise(F.col(text_column))
    return found.withColumn(text_column, clean).drop(hits)


def contamination_report(spark, root: str) -> DataFrame:
    """How much of every document repeats the benchmark, and which items."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_spans(documents, spark.read.parquet(f"{root}/benchmark.parquet"), "hits")
    hit = F.aggregate("hits.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        F.col("hits.n_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        F.col("hits.items").alias("items"),
    )
