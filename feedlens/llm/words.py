"""Hashed words and shingles of text batches, computed on whole byte arrays.

A text is UTF-8. A byte table gives each byte its lower-case form, or 0 where
it separates words. Each word becomes one 64-bit number, a polynomial over
random values of its bytes, so no Python object per word is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at a time; bounds the memory of a task.
SLICE = 1 << 20

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_VALUES = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _table(separators: list[int]) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[separators] = 0
    return table


#: Words are what lies between white space.
SPACED = _table([0x20, *range(0x09, 0x0E)])
SPACED[0] = ord("A")  # a NUL byte belongs to a word; lower-cased text has no A
#: Words are digits, letters and everything beyond ASCII.
ALPHANUMERIC = _table([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


@cache
def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


@dataclass
class WordBatch:
    """Words of several texts: text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    text: bytes
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray  # where each text starts in ``text``


def mix(x: np.ndarray) -> np.ndarray:
    """Spread hash values over all 64 bits."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def text_slices(column: pa.Array, size: int = SLICE) -> Iterator[list[bytes]]:
    """The texts of an Arrow column as UTF-8, some MB at a time; null counts as empty."""
    part: list[bytes] = []
    held = 0
    for value in column.cast(pa.large_binary()):
        text = value.as_py() or b""
        if part and held + len(text) > size:
            yield part
            part, held = [], 0
        part.append(text)
        held += len(text)
    if part:
        yield part


def hash_words(texts: list[bytes], table: np.ndarray) -> WordBatch:
    """Find and hash the words of ``texts``."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    offsets = np.concatenate([[0], np.cumsum(sizes + 1)])
    joined = b"\x20".join(texts) + b"\x20"
    plain = table[np.frombuffer(joined, np.uint8)]
    within = np.zeros(len(plain) + 1, np.int8)
    within[1:] = plain != 0
    edges = np.flatnonzero(np.diff(within, append=np.int8(0)))
    starts, ends = edges[0::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        low = starts[done]
        upto = max(done + 1, np.searchsorted(ends, low + SLICE, "right"))
        piece = plain[low : ends[upto - 1]]
        room = max(SLICE, 1 << int(len(piece)).bit_length())
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[piece] * _powers(_BASE, room)[: len(piece)], out=sums[1:])
        own = slice(done, upto)
        hashes[own] = (sums[ends[own] - low] - sums[starts[own] - low]) * _powers(_BASE_INVERSE, room)[starts[own] - low]
        done = upto
    return WordBatch(joined, mix(hashes), starts, ends, np.searchsorted(starts, offsets), offsets)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One number for each run of ``length`` consecutive words."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, _PLACE_VALUES[-length], np.uint64)
    for k in range(length):
        total += hashes[k : k + n] * _PLACE_VALUES[k]
    return mix(total)


def shingle_sets(batch: WordBatch, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; a shorter text is one shingle, a text without words has none."""
    runs = run_hashes(batch.hashes, length)
    for low, high in zip(batch.first[:-1], batch.first[1:], strict=True):
        if high - low >= length:
            yield np.unique(runs[low : high - length + 1])
        else:
            yield run_hashes(batch.hashes[low:high], high - low) if high > low else runs[:0]
