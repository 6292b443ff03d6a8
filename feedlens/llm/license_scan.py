"""Find licence notices in texts, whole or slightly reworded.

Texts and templates are compared by their shingles:

1. Overlapping windows of a text are hashed by MinHash. A template is looked
   for only where a window has one of its band keys. Windows are at most a few
   times as long as the template, and there are enough bands that a window
   with a notice shares one of them almost certainly.
2. In these windows the template's shingles are counted exactly; where enough
   lie close together, its notice stands.

Related licences differ in a word or two, so the words that tell them apart
must agree, and of notices that overlap the one with most words in common counts.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Mapping
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.frames import in_small_batches
from feedlens.llm.license_notices import NOTICES
from feedlens.llm.words import ALPHANUMERIC, hash_words, run_hashes, text_slices

SHINGLE = 5
#: Part of a template's shingles that a text must contain.
CONTAINED = 0.8
#: Names that a notice has if and only if its template has them.
NAMES = "affero lesser library sharealike noncommercial noderivatives noderivs endorse"
#: Numbers of versions, which a notice must have if its template has them.
NUMBERS = "0 1 2 3 4 5 v1 v2 v3"

_FOUND = "array<struct<license:string,containment:double,first_byte:bigint,end_byte:bigint>>"
_ARROW = pa.list_(
    pa.struct([("license", pa.string()), ("containment", pa.float64()), ("first_byte", pa.int64()), ("end_byte", pa.int64())])
)
#: Greatest chance that a window with a notice shares no band key with its template.
MISSED = 1e-8
#: Bits of a band key that a first, coarse look-up uses.
_COARSE = np.uint64((1 << 16) - 1)
_LAST = np.uint64((1 << 64) - 1)


def _words(text: str) -> np.ndarray:
    return hash_words([text.encode()], ALPHANUMERIC).hashes


def _step(width: int) -> int:
    """Places from one window of ``width`` shingles to the next."""
    return max(1, width // 8)


def _banding(size: int) -> tuple[int, int]:
    """Width of the windows for a template of ``size`` shingles, and the number of bands, each of one minimum.

    An occurrence is at most twice as long as its template, and lies whole in one of the windows.
    """
    longest, width = 2 * size if size > 1 else 1, 1
    while width - _step(width) + 1 < longest:
        width *= 2
    common = ceil(CONTAINED * size - 1e-9)
    different = 1 - common / (size + width - common)
    return width, ceil(log(MISSED) / log(different)) if different else 1


def _factors(bands: int) -> np.ndarray:
    """An odd number for each band; multiplied by it, hash values take another order."""
    return np.random.Generator(np.random.PCG64(5)).integers(0, 1 << 63, bands, np.uint64) * np.uint64(2) + np.uint64(1)


def _window_minima(values: np.ndarray, widths: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each width, a power of 2, the smallest value in each window; window ``i`` starts at ``i * _step(width)``."""
    width, longest = 1, max(widths)
    low = np.concatenate([values, np.full(longest, _LAST)])  # windows may reach beyond the end
    while True:
        if width in widths:
            yield width, low
        if width == longest:
            return
        shift = width // _step(width)
        low = np.minimum(low[:-shift], low[shift:])
        low, width = low[:: _step(2 * width) // _step(width)], 2 * width


class BandTable:
    """Band keys of the templates that are looked for in windows of one width, for one band."""

    def __init__(self) -> None:
        self.added: list[tuple[int, int]] = []

    def add(self, key: int, template: int) -> None:
        self.added.append((key, template))

    def close(self) -> None:
        self.added.sort()
        self.keys = np.array([key for key, _ in self.added], np.uint64)
        self.owners = np.array([template for _, template in self.added])
        self.coarse = np.zeros(int(_COARSE) + 1, bool)
        self.coarse[self.keys & _COARSE] = True

    def matches(self, minima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows and the templates whose key they have."""
        near = np.flatnonzero(self.coarse[minima & _COARSE])
        low, high = (np.searchsorted(self.keys, minima[near], side) for side in ("left", "right"))
        n = high - low
        return np.repeat(near, n), self.owners[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]


class TemplateIndex:
    """Shingles and band keys of templates, by the number of words in a shingle."""

    def __init__(self, notices: Mapping[str, Iterable[str]]) -> None:
        self.names, self.numbers = _words(NAMES), _words(NUMBERS)
        self.templates: list[tuple[str, np.ndarray, np.ndarray, np.ndarray]] = []
        #: By length of shingles and band: a table for each width of windows.
        self.bands: dict[int, list[dict[int, BandTable]]] = {}
        for name, texts in notices.items():
            for text in texts:
                words = _words(text)
                length = min(SHINGLE, len(words))
                if length:
                    own = np.unique(run_hashes(words, length))
                    width, bands = _banding(len(own))
                    tables = self.bands.setdefault(length, [])
                    tables.extend({} for _ in range(bands - len(tables)))
                    for table, factor in zip(tables, _factors(bands), strict=False):
                        table.setdefault(width, BandTable()).add(int((own * factor).min()), len(self.templates))
                    named, numbered = np.isin(self.names, words), self.numbers[np.isin(self.numbers, words)]
                    self.templates.append((name, own, named, numbered))
        for tables in self.bands.values():
            for table in (t for by_width in tables for t in by_width.values()):
                table.close()

    def _retrieve(self, runs: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
        """Templates that may occur, each with the places of its own shingles in the windows that share a band key."""
        bands = self.bands[length]
        found: list[np.ndarray] = []
        for tables, factor in zip(bands, _factors(len(bands)), strict=True):
            for width, minima in _window_minima(runs * factor, tables):
                windows, templates = tables[width].matches(minima)
                found.append(templates * len(runs) + windows * _step(width))
        template, start = np.divmod(np.unique(np.concatenate(found)), len(runs))
        edges = np.flatnonzero(np.diff(template, prepend=-1, append=-1))
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            own = self.templates[template[low]][1]
            # Windows overlap: each begins where the one before ends, if that is later.
            end = np.minimum(start[low:high] + _banding(len(own))[0], len(runs))
            begin = np.maximum(start[low:high], np.concatenate([[0], end[:-1]]))
            n = np.maximum(end - begin, 0)
            places = np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
            yield template[low], places[np.isin(runs[places], own)]

    def find(self, texts: list[bytes]) -> list[list[dict]]:
        """The notices in each text, in order of their place."""
        batch = hash_words(texts, ALPHANUMERIC)
        found: list[list[tuple[int, dict]]] = [[] for _ in texts]
        for length in self.bands:
            runs = run_hashes(batch.hashes, length)
            for template, places in self._retrieve(runs, length) if len(runs) else ():
                name, own, named, numbered = self.templates[template]
                text = np.searchsorted(batch.first, places, "right") - 1
                whole = places + length <= batch.first[text + 1]
                places, text = places[whole], text[whole]
                edges = np.flatnonzero(np.diff(text, prepend=-1, append=-1))
                for a, b in zip(edges[:-1], edges[1:], strict=True):
                    for first, last, common in _occurrences(places[a:b], runs, len(own)):
                        words = batch.hashes[first : last + length]
                        if np.array_equal(np.isin(self.names, words), named) and np.isin(numbered, words).all():
                            offset = batch.offsets[text[a]]
                            start, end = int(batch.starts[first] - offset), int(batch.ends[last + length - 1] - offset)
                            notice = {"license": name, "containment": common / len(own), "first_byte": start, "end_byte": end}
                            found[text[a]].append((common + length - 1, notice))
        return [_best(f) for f in found]


def _occurrences(places: np.ndarray, runs: np.ndarray, size: int) -> Iterator[tuple[int, int, int]]:
    """First and last place of each occurrence of a template, and how many of its ``size`` shingles it has."""
    i = 0
    while len(places) - i >= CONTAINED * size:
        window = places[i : np.searchsorted(places, places[i] + 2 * size)]
        _, new = np.unique(runs[window], return_index=True)
        if len(new) >= CONTAINED * size:
            window = window[: new.max() + 1]
            # What comes again later in the window belongs to the later place.
            _, last = np.unique(runs[window[::-1]], return_index=True)
            yield window[len(window) - 1 - last.max()], window[-1], len(new)
            i += len(window)
        else:
            i += 1


def _best(found: list[tuple[int, dict]]) -> list[dict]:
    """Of notices that overlap, the one with most words in common; those of one licence are joined."""
    chosen: list[dict] = []
    for _, notice in sorted(found, key=lambda f: (-f[0], -f[1]["containment"], f[1]["first_byte"], f[1]["license"])):
        low = bisect_right(chosen, notice["first_byte"], key=lambda x: x["end_byte"])
        high = bisect_left(chosen, notice["end_byte"], key=lambda x: x["first_byte"])
        over = chosen[low:high]
        if all(x["license"] == notice["license"] for x in over):
            joined = [notice, *over]
            first, end = min(x["first_byte"] for x in joined), max(x["end_byte"] for x in joined)
            part = max(x["containment"] for x in joined)
            chosen[low:high] = [notice | {"containment": part, "first_byte": first, "end_byte": end}]
    return chosen


def find_licenses(
    documents: DataFrame,
    name: str = "licenses",
    text_column: str = "text",
    notices: Mapping[str, Iterable[str]] = NOTICES,
) -> DataFrame:
    """Add ``name``: the licence notices of each text, with the part of the wording found and its place in bytes.

    Words are runs of digits, letters and non-ASCII characters, without regard
    to case. Notices never overlap; a template of fewer than five words must
    occur whole. A null or empty text has none. Other
    columns and repeated rows stay as they are.
    """
    shared = documents.sparkSession.sparkContext.broadcast(TemplateIndex(notices))

    @F.arrow_udf(_FOUND)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([x for part in text_slices(texts) for x in shared.value.find(part)], _ARROW)

    return in_small_batches(documents).withColumn(name, find(F.col(text_column)))


def license_report(spark, root: str) -> DataFrame:
    """One row for each licence notice in a document."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return find_licenses(documents).select("doc_id", F.explode("licenses").alias("found")).select("doc_id", "found.*")
