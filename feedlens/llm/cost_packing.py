"""Pack tokenized documents into sequences that cost a model about the same.

A piece of ``n`` tokens costs ``n`` plus a part that grows with its square,
since each token attends to those before it. Pieces are placed from the longest
to the shortest, each in the sequence with the lowest cost so far among those
with room for it. What fits nowhere whole is cut at the largest room left.

Documents are first dealt out at random, so each task packs a fair sample of
the corpus on its own, a block of some million tokens at a time. A block's last
tokens fill sequences of a power of two, which need no padding.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.frames import free_name, in_small_batches
from feedlens.llm.packing import _byte_of
from feedlens.session import materialize

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
#: Tokens that a task packs at a time.
BLOCK_TOKENS = 4_000_000
#: Width of the model whose costs are estimated: attention to ``6 * width`` tokens costs as much as all other work on a token.
MODEL_WIDTH = 1024
#: Distinct words whose token ids a Python worker remembers.
REMEMBERED_WORDS = 200_000

#: Lower-case letters up to U+00FF.
_LETTERS = "a-zß-öø-ÿ"
#: Parts of a word that are merged on their own, or a line end.
_PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|\n|[^\s{_LETTERS}0-9]+")
#: Words with other characters, or with what may be a special token, are left to the tokenizers library.
_UNUSUAL = re.compile(r"[^!-~À-ÖØ-öø-ÿ]|<\|")


class LowerCaseTokenizer:
    """A byte-level BPE with word ends that lower-cases texts and drops white space, in the tokenizers format.

    Since no token crosses white space, each distinct word is encoded once.
    Usual words are merged by tiktoken, which is several times faster. It knows no word ends, so a
    space stands for them here: ``e</w>`` becomes the bytes ``e`` and space, which merge before all others.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        import tiktoken
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        byte, tokens = _byte_of(), {}
        for token, i in self.model.get_vocab(with_added_tokens=False).items():
            ends = token.endswith("</w>") and len(token) > 4
            tokens[bytes(byte[c] for c in (token[:-4] if ends else token)) + b" " * ends] = i
        ranked = sorted(tokens, key=lambda t: (len(t) != 2 or t[1:] != b" ", tokens[t]))
        self.id_of_rank = np.array([tokens[t] for t in ranked], "<u4")
        ranks = {t: rank for rank, t in enumerate(ranked)}
        self.line_end = ranks[b"\n "]
        self.merger = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.words: dict[str, bytes] = {}
        self.repeated: set[str] = set()

    def _learn(self, words: list[str]) -> None:
        odd = [w for w in words if len(w) > 200 or "<|" in w or not (w.isascii() and w.isprintable())]
        unusual = [w for w in odd if len(w) > 200 or _UNUSUAL.search(w)]
        for i in range(0, len(unusual), 1000):
            some = unusual[i : i + 1000]
            found = self.model.encode_batch(some, add_special_tokens=False)
            self.words.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(some, found, strict=True))
        usual = [w for w in words if w not in self.words] if unusual else words
        for i in range(0, len(usual), 5000):
            some = usual[i : i + 5000]
            parts = _PARTS.findall("\n".join(some).lower() + "\n")
            ranks = self.merger.encode_to_numpy(" ".join(parts) + " ", disallowed_special=())
            ends = np.flatnonzero(ranks == self.line_end)
            raw = self.id_of_rank[ranks].tobytes()
            starts = [0, *(4 * ends[:-1] + 4).tolist()]
            own = map(raw.__getitem__, map(slice, starts, (4 * ends).tolist()))
            self.words.update(zip(some, own, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit numbers."""
        parts = [t.replace("\n", " ").replace("\t", " ").split(" ") for t in texts]
        needed = set().union(*parts)
        known = needed & self.words.keys()
        new = needed - known
        self.repeated |= known
        if len(self.words) + len(new) > REMEMBERED_WORDS:
            # Most words come once only; those that came again are worth keeping.
            kept = self.repeated if len(self.repeated) + len(new) <= REMEMBERED_WORDS else known
            self.words = {w: self.words[w] for w in kept}
            self.repeated = known
        if new:
            self._learn(list(new))
        return [b"".join(map(self.words.__getitem__, p)) for p in parts]


@cache
def tokenizer_at(path: str) -> LowerCaseTokenizer:
    """The tokenizer that all tasks of this Python worker share."""
    return LowerCaseTokenizer(path)


def attention_cost(tokens: int, width: int = MODEL_WIDTH) -> float:
    """Work of a model on a piece of ``tokens`` tokens, in units of the work on one token that attends to nothing."""
    return tokens + tokens * tokens / (6 * width)


def balance(lengths: Iterable[int], capacity: int, width: int = MODEL_WIDTH) -> list[tuple[int, int, int, int, int]]:
    """Document, start, length, sequence and offset of every piece, for documents of some ``lengths``.

    All sequences are full: of ``capacity`` tokens, but for the last ones, which have powers of two.
    Documents longer than half a sequence are cut into equal pieces, as one
    such piece alone costs more than a sequence of shorter ones can.
    """
    pieces, total = [], 0
    for document, tokens in enumerate(lengths):
        total += tokens
        parts = -(-2 * tokens // capacity)
        cuts = [tokens * k // parts for k in range(parts + 1)]
        pieces += [(a - b, document, a) for a, b in zip(cuts, cuts[1:], strict=False)]
    heapq.heapify(pieces)
    rooms = [capacity] * (total // capacity)
    rooms += [1 << k for k in reversed(range(capacity.bit_length())) if total % capacity >> k & 1]
    sizes = rooms.copy()
    fitting: list[tuple[float, int]] = []  # cost and number of the sequences with room for the piece in hand
    waiting = defaultdict(list)  # the other sequences, by room
    for sequence, room in enumerate(rooms):
        waiting[room].append((0.0, sequence))
    longest = capacity + 1
    placed = []
    while pieces:
        tokens, document, start = pieces[0]
        tokens = -tokens
        while longest > tokens:
            longest -= 1
            for sequence in waiting.pop(longest, ()):
                heapq.heappush(fitting, sequence)
        if fitting:
            heapq.heappop(pieces)
            cost, sequence = heapq.heappop(fitting)
        else:
            room = tokens - 1
            while not waiting.get(room):
                room -= 1
            heapq.heapreplace(pieces, (room - tokens, document, start + room))
            tokens = room
            cost, sequence = waiting[room].pop()
        placed.append((document, start, tokens, sequence, sizes[sequence] - rooms[sequence]))
        rooms[sequence] -= tokens
        state = (cost + attention_cost(tokens, width), sequence)
        if rooms[sequence] >= longest:
            heapq.heappush(fitting, state)
        elif rooms[sequence]:
            waiting[rooms[sequence]].append(state)
    return placed


def _packer(path: str, capacity: int, width: int, with_ids: bool):
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def packed(names: pa.Array, tokens: list[bytes], first: int) -> pa.RecordBatch:
        lengths = [len(t) // 4 for t in tokens]
        rows = np.array(balance(lengths, capacity, width), np.int64)
        rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
        document, start, length, sequence, offset = rows.T
        parts = [tokens[d][4 * a : 4 * (a + n)] for d, a, n in rows[:, :3].tolist()]
        columns = {
            "doc_id": names.take(pa.array(document)),
            "start": start,
            "length": length,
            "ids_crc32": np.fromiter(map(zlib.crc32, parts), np.int64, len(parts)),
            "doc_tokens": np.array(lengths, np.int64)[document],
            "sequence_id": sequence + first,
            "offset": offset,
        }
        if with_ids:
            columns["ids"] = pa.array([np.frombuffer(p, "<i4") for p in parts], pa.list_(pa.int32()))
        return pa.RecordBatch.from_pydict(columns)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_at(path)
        first = TaskContext.get().partitionId() << 33  # leaves room for the sequences of a task
        names, tokens, held = [], [], 0
        for batch in batches:
            names.append(batch.column(0))
            tokens += [ids + end for ids in tokenizer.encode([t or "" for t in batch.column(1).to_pylist()])]
            held += sum(map(len, tokens[-batch.num_rows :])) // 4 if batch.num_rows else 0
            if held >= BLOCK_TOKENS:
                yield packed(pa.concat_arrays(names), tokens, first)
                first += held // capacity + capacity.bit_length()
                names, tokens, held = [], [], 0
        if tokens:
            yield packed(pa.concat_arrays(names), tokens, first)

    return pack


def pack_by_cost(
    documents: DataFrame,
    tokenizer: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    width: int = MODEL_WIDTH,
    with_ids: bool = False,
) -> DataFrame:
    """Place every token in a sequence: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``tokenizer`` is the path of a lower-casing byte-level BPE with word ends
    in the tokenizers format. A document is its token ids and then id 2.
    ``capacity`` is a power of two. All sequences are full; a few of each task are
    shorter powers of two. ``with_ids`` adds each piece's token ids as ``ids``.

    A null text counts as empty: one token. Repeated rows and ids are packed
    as often as they come. An empty table gives no rows. Other columns of
    ``documents`` are not read.
    """
    if capacity < 2 or capacity & (capacity - 1):
        raise ValueError(f"capacity must be a power of two, got {capacity}")
    texts = in_small_batches(documents).select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    deal = free_name(texts, "deal")
    # Dealt by the number of the row, so equal texts and ids spread like all others.
    dealt = texts.withColumn(deal, F.xxhash64(F.monotonically_increasing_id())).repartition(deal).drop(deal)
    schema = (
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, start bigint, length bigint, ids_crc32 bigint, "
        "doc_tokens bigint, sequence_id bigint, offset bigint" + ", ids array<int>" * with_ids
    )
    # Stored, as a task that runs again may get its documents in another order.
    return materialize(dealt.mapInArrow(_packer(tokenizer, capacity, width, with_ids), schema), "cost-packed")


def cost_packing_report(spark, root: str) -> DataFrame:
    """Place of every piece of the documents in sequences of 4096 tokens with balanced costs."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return pack_by_cost(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
