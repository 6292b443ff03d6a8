"""Pack tokenized documents into training sequences of fixed length with as little room left over as possible.

Only the number of pieces of each length matters for the plan, so it is made
from one count per length, whatever the number of documents. Gaps are closed
exactly where one, two or three available pieces add up to them; other gaps
take the longest piece that fits. Each step of the plan holds for as many
sequences as the counts allow.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.frames import in_small_batches, number_within
from feedlens.session import materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
#: Distinct words whose token ids a Python worker remembers.
REMEMBERED_WORDS = 200_000

#: A single space between other characters always starts a new token, so texts may be tokenized in parts cut there.
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
_ODD_SPACE = re.compile(r" \s|\s |^ | $")


#: How byte-level BPE cuts a text before it merges bytes.
_PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer words are left to the tokenizers library, whose time does not grow with the square of their length.
_LONG_WORD = 200


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokenizer:
    """A byte-level BPE tokenizer that encodes each distinct word once.

    Words are merged by tiktoken, several times faster than by the tokenizers
    library, from the vocabulary in the tokenizer's own file. In such a
    vocabulary ids have the order of the merges, so both give the same ids.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        import tiktoken
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.special = [t.content for t in self.model.get_added_tokens_decoder().values()]
        vocabulary = self.model.get_vocab(with_added_tokens=False)
        byte = _byte_of()
        ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in self.special}
        self.merger = tiktoken.Encoding("words", pat_str=_PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        self.starts_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.starts_word[[i for token, i in ranks.items() if token.startswith(b" ")]] = True
        self.words: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.model.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        if len(self.words) + len(words) > REMEMBERED_WORDS:
            self.words.clear()
        self.words.update((w, self._ids(" " + w)) for w in words if len(w) > _LONG_WORD)
        words = [w for w in words if len(w) <= _LONG_WORD]
        for i in range(0, len(words), 5000):
            some = words[i : i + 5000]
            ids = self.merger.encode_to_numpy(" " + " ".join(some), disallowed_special=()).astype("<u4")
            starts = np.flatnonzero(self.starts_word[ids])
            if len(starts) == len(some):
                raw, ends = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
                self.words.update((w, raw[a:b]) for w, a, b in zip(some, ends, ends[1:], strict=False))
            else:  # some words have more than one token that starts with a space
                self.words.update((w, self._ids(" " + w)) for w in some)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit numbers."""
        whole = [any(s in t for s in self.special) for t in texts]
        parts = [
            [] if w else _SAFE_CUT.split(t) if _ODD_SPACE.search(t) else t.split(" ")
            for t, w in zip(texts, whole, strict=True)
        ]
        new = set().union(*(p[1:] for p in parts)) - self.words.keys()
        if len(self.words) + len(new) > REMEMBERED_WORDS:
            new = set().union(*(p[1:] for p in parts))
        if new:
            self._learn(list(new))
        return [
            self._ids(t) if w else self._ids(p[0]) + b"".join(map(self.words.__getitem__, p[1:]))
            for t, w, p in zip(texts, whole, parts, strict=True)
        ]


@cache
def tokenizer_at(path: str) -> WordTokenizer:
    """The tokenizer that all tasks of this Python worker share."""
    return WordTokenizer(path)


def cut(tokens: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a document; only the first may be shorter than ``capacity`` if there are more."""
    first = tokens % capacity or min(tokens, capacity)
    return [(0, first), *((start, capacity) for start in range(first, tokens, capacity))]


def _pieces(path: str, capacity: int, with_ids: bool):
    kinds = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    names = "piece:int,start:bigint,length:bigint,ids_crc32:bigint"
    if with_ids:
        kinds, names = [*kinds, ("ids", pa.list_(pa.int32()))], names + ",ids:array<int>"
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    @F.arrow_udf(f"array<struct<{names}>>")
    def pieces(texts: pa.Array) -> pa.Array:
        tokenizer, rows = tokenizer_at(path), []
        for i in range(0, len(texts), 500):
            for ids in tokenizer.encode([t or "" for t in texts[i : i + 500].to_pylist()]):
                ids += end
                own = []
                for k, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    part = ids[4 * start : 4 * (start + length)]
                    own.append({"piece": k, "start": start, "length": length, "ids_crc32": zlib.crc32(part)})
                    if with_ids:
                        own[-1]["ids"] = np.frombuffer(part, "<i4")
                rows.append(own)
        return pa.array(rows, pa.list_(pa.struct(kinds)))

    return pieces


def _exact(gap: int, free: np.ndarray) -> list[int]:
    """One, two or three lengths with free pieces that add up to ``gap``; empty if there are none."""
    if free[gap]:
        return [gap]
    there = free > 0
    pair = np.flatnonzero(there[1:gap] & there[gap - 1 : 0 : -1]) + 1
    pair = pair[(pair * 2 != gap) | (free[pair] > 1)]
    if len(pair):
        return [int(pair[-1]), gap - int(pair[-1])]
    lengths = np.flatnonzero(there[:gap])
    for longest in lengths[::-1]:
        if 3 * longest < gap:
            break
        rest = gap - longest
        second = lengths[(lengths < rest) & (lengths <= longest)]
        third = rest - second
        need = 1 + (second == longest) + 0 * third
        fits = there[third] & (free[second] >= need) & (free[third] >= 1 + (third == second) + (third == longest))
        if fits.any():
            k = np.flatnonzero(fits)[-1]
            return [int(longest), int(second[k]), int(third[k])]
    return []


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, dict[int, int]]]:
    """How to fill sequences with pieces of which there are ``counts[length]``.

    Each step is a number of sequences and, for each of them, the number of
    pieces of each length, from the longest to the shortest.
    """
    free = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        free[length] = n
    steps = []
    longest = capacity
    while longest:
        if not free[longest]:
            longest -= 1
            continue
        content = {longest: 1}
        free[longest] -= 1
        gap = capacity - longest
        while gap:
            more = _exact(gap, free)
            if not more:
                fitting = np.flatnonzero(free[: gap + 1])
                if not len(fitting):
                    break
                more = [int(fitting[-1])]
            for length in more:
                content[length] = content.get(length, 0) + 1
                free[length] -= 1
            gap -= sum(more)
        times = min(int(free[length]) // n for length, n in content.items())
        for length, n in content.items():
            free[length] -= times * n
        steps.append((times + 1, content))
    return steps


def _runs(steps: Iterable[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Rows of length, first piece of that length, pieces in a sequence, first sequence and offset, by length and piece."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for times, content in steps:
        offset = 0
        for length, n in content.items():
            rows.append((length, used.get(length, 0), n, sequence, offset))
            used[length] = used.get(length, 0) + times * n
            offset += length * n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _places(runs: np.ndarray):
    first = (runs[:, 0] << 48) + runs[:, 1]

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        size, k = np.asarray(length), np.asarray(number)
        run = runs[np.searchsorted(first, (size << 48) + k, "right") - 1]
        nth = k - run[:, 1]
        return pa.StructArray.from_arrays(
            [pa.array(run[:, 3] + nth // run[:, 2]), pa.array(run[:, 4] + nth % run[:, 2] * size)],
            ["sequence_id", "offset"],
        )

    return place


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = False,
) -> DataFrame:
    """Place every document in a sequence: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    ``tokenizer`` is the path of a byte-level BPE in the tokenizers format. A
    document is its token ids and then id 0. One longer than ``capacity`` is
    cut into full pieces, of which the first may be shorter. A null text counts
    as empty: one piece of one token. Repeated rows are packed as often as they
    come. ``with_ids`` adds each piece's token ids as ``ids``.
    """
    pieces = _pieces(tokenizer, capacity, with_ids)(F.col(text_column))
    table = in_small_batches(documents).select(F.col(id_column).alias("doc_id"), F.explode(pieces).alias("p")).select("doc_id", "p.*")
    table = materialize(table, "pieces")
    counts = {r["length"]: r["count"] for r in table.groupBy("length").count().collect()}  # one row per length
    numbered = number_within(table, ["length"], ["doc_id", "piece", "start", "ids_crc32"], "number")
    placed = numbered.withColumn("place", _places(_runs(plan_sequences(counts, capacity)))("length", "number"))
    return placed.select(*table.columns, "place.*")


def join_sequences(packed: DataFrame) -> DataFrame:
    """The sequences of ``pack_documents(..., with_ids=True)``: ``sequence_id``, the ``doc_ids`` of its pieces in order, and ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))  # never more tokens than a sequence holds
    joined = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return joined.select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.flatten("parts.ids").alias("ids"))


def packing_report(spark, root: str) -> DataFrame:
    """Place of every document's pieces in sequences of 2048 tokens."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
