import os
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlens.llm.packing import join_sequences, pack_documents, plan_sequences

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    None,
    "",
    "Plain words, and more of them.",
    "  two  spaces \n\n and\ttabs   here ",
    "a<|endoftext|>b",
    "Größe naïve 東京   wide \xa0 space it's",
    "long" * 200,
    "word " * 9000,
    "word " * 2048,
    "Plain words, and more of them.",
]


def test_ids_and_places(spark, documents):
    packed = pack_documents(documents(TEXTS), TOKENIZER, with_ids=True)
    rows = packed.orderBy("doc_id", "piece").collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc_id, text in enumerate(TEXTS):
        own = [r for r in rows if r.doc_id == doc_id]
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [i for r in own for i in r.ids] == ids
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert all(r.length == 2048 for r in own[1:]) and own[0].length <= 2048
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 2048
    joined = join_sequences(packed)
    assert joined.agg(F.sum(F.size("ids"))).first()[0] == sum(r.length for r in rows)
    for sequence in joined.collect():
        own = sorted((r for r in rows if r.sequence_id == sequence.sequence_id), key=lambda r: r.offset)
        assert sequence.doc_ids == [r.doc_id for r in own]
        assert sequence.ids == [i for r in own for i in r.ids]
    assert pack_documents(documents([]), TOKENIZER).count() == 0


def test_plan_uses_every_piece_and_fills_exact_gaps():
    counts = {10: 3, 7: 4, 3: 4, 5: 1, 2: 1, 1: 2}
    steps = plan_sequences(counts, 10)
    used = {n: sum(times * content.get(n, 0) for times, content in steps) for n in counts}
    assert used == counts
    assert sum(times for times, _ in steps) == -(-sum(n * c for n, c in counts.items()) // 10)
    assert plan_sequences({1: 10**12}, 10) == [(10**11, {1: 10})]
