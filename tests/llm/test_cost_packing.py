import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from feedlens.llm.cost_packing import LowerCaseTokenizer, attention_cost, balance, pack_by_cost

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    None,
    "",
    " \n ",
    "Plain WORDS, and don't they're 1234 more!?",
    "a<|endoftext|>b <| İstanbul ΣΑΣ é ½ ²",
    "Größe\tnaïve 東京 \xa0 wide\x00space",
    "long" * 200,
    "word " * 9000,
    "Plain WORDS, and don't they're 1234 more!?",
]


def test_words_are_encoded_like_by_the_library():
    random.seed(5)
    letters = "abcdeéßüñ'\"-,.!?019ABÖ" + "\x00Σ½ı"
    words = ["".join(random.choices(letters, k=random.randrange(1, 14))) for _ in range(20_000)]
    model = Tokenizer.from_file(TOKENIZER)
    found = LowerCaseTokenizer(TOKENIZER).encode(words)
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [e.ids for e in model.encode_batch(words, add_special_tokens=False)]


def test_words_at_line_ends_are_learned_like_others():
    text = "One two\nthree\tone\n\ntwo three"
    tokenizer = LowerCaseTokenizer(TOKENIZER)
    (found,) = tokenizer.encode([text])
    assert np.frombuffer(found, "<u4").tolist() == tokenizer.model.encode(text, add_special_tokens=False).ids
    assert tokenizer.words.keys() == {"One", "two", "three", "one", ""}


def test_every_id_lies_in_one_full_sequence(spark, documents):
    docs = documents(TEXTS).withColumnRenamed("source", "deal").repartition(2)
    rows = pack_by_cost(docs, TOKENIZER, capacity=512, with_ids=True).orderBy("doc_id", "start").collect()
    model = Tokenizer.from_file(TOKENIZER)
    for doc_id, text in enumerate(TEXTS):
        own = [r for r in rows if r.doc_id == doc_id]
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 2]
        assert [i for r in own for i in r.ids] == ids
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert all(r.length == len(r.ids) and r.doc_tokens == len(ids) for r in own)
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        total = sum(n for _, n in own)
        assert total <= 512 and total & (total - 1) == 0
    assert pack_by_cost(documents([]), TOKENIZER).count() == 0


def test_costs_of_sequences_are_close():
    random.seed(6)
    lengths = [min(20_000, int(random.lognormvariate(5.5, 1.2)) + 1) for _ in range(8000)]
    placed = balance(lengths, 4096)
    assert sum(p[2] for p in placed) == sum(lengths)
    full = sum(lengths) // 4096
    cost = np.zeros(full + 13)
    for _, _, tokens, sequence, _ in placed:
        cost[sequence] += attention_cost(tokens)
    in_order = np.zeros(full + 1)  # sequences filled with documents in the order they come
    at = 0
    for tokens in lengths:
        while tokens:
            part = min(tokens, 4096 - at % 4096)
            in_order[at // 4096] += attention_cost(part)
            at, tokens = at + part, tokens - part
    assert cost[:full].std() < in_order[:full].std() / 3
    assert len(placed) < 1.1 * sum(-(-n // 2048) for n in lengths)  # few documents are cut for want of room
