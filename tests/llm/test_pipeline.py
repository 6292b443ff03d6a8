import os
import random

from tokenizers import Tokenizer

import corpus_pipeline

PARTS = "an ber cho dor el fin gar hul is jam kor lun mer nox".split()


def prose(rng, n=60):
    return " ".join("".join(rng.choices(PARTS, k=rng.randint(1, 3))) for _ in range(n))


def test_sequences_hold_the_texts_that_all_stages_leave(spark, documents, tables):
    """Made-up prose; shouted texts are labelled bad, and the credential is invented."""
    rng = random.Random(8)
    good = [prose(rng) for _ in range(300)]
    bad = [prose(rng).upper().replace(" ", "!! ") for _ in range(300)]
    item = prose(rng, 20)
    special = [
        good[0] + " again",  # near copy of document 0
        prose(rng) + " " + item + " " + prose(rng),
        prose(rng) + " password = hunter2hunter2 " + prose(rng),
        prose(rng, 3000),
    ]
    texts = good + bad + special
    labels = spark.createDataFrame([(i, int(i < 300), 0) for i in range(600)], "doc_id bigint, quality int, toxic int")
    benchmark = spark.createDataFrame([("q1", item)], "item_id string, text string")
    sequences = corpus_pipeline.run(spark, tables(documents=documents(texts), labels=labels, benchmark=benchmark)).collect()

    kept = {i for s in sequences for i in s.doc_ids}
    assert kept == {*range(300), 602, 603}
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    decoded = [model.decode(s.ids) for s in sequences]  # id 0, which ends a document, reads as "!"
    want = {i: texts[i].replace("password = hunter2hunter2", "[secret]") for i in kept}
    assert all(any(text + "!" in d for d in decoded) for i, text in want.items() if i != 603)
    assert sum(map(len, decoded)) == sum(len(text) + 1 for text in want.values())
    assert len(model.encode(texts[603]).ids) > 2048 and any(d.endswith(texts[603][-1000:] + "!") for d in decoded)
    assert all(len(s.ids) <= 2048 for s in sequences)
