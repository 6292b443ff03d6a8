import random
import zlib

import numpy as np
import pytest

from feedlens.llm.labels import training_texts
from feedlens.llm.quality import keep_good, quality_report, text_features
from feedlens.llm.toxicity import drop_toxic, fit_toxicity_model, toxicity_report

PARTS = "an ber cho dor el fin gar hul is jam kor lun mer nox".split()


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def sentence(rng, n=40):
    return " ".join("".join(rng.choices(PARTS, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Made-up prose: every third text is shouted, every fourth has an invented insult."""
    rng = random.Random(1)
    rows = []
    for i in range(900):
        words = sentence(rng).split()
        if i % 4 == 0:
            words[rng.randrange(40)] = rng.choice(["grumbling", "zwackelkopf"])
        text = " ".join(words)
        rows.append((text.upper().replace(" ", "!! ") if i % 3 == 0 else text, int(i % 3 != 0), int(i % 4 == 0)))
    return rows


@pytest.fixture(scope="module")
def root(spark, documents, tables, corpus):
    labels = [(i, q, t) for i, (_, q, t) in enumerate(corpus)] + [(None, 1, 1), (5, None, None), (10**6, 0, 1)]
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    return tables(documents=documents([t for t, _, _ in corpus] + [None, "", "x" * 100_000]), labels=labels)


@pytest.mark.parametrize("report, label", [(quality_report, 1), (toxicity_report, 2)])
def test_held_out_accuracy(spark, corpus, root, report, label):
    rows = {r.doc_id: r for r in report(spark, root).collect()}
    assert len(rows) == len(corpus) + 3
    assert all(0 <= r.score <= 1 and r.held_out == held_out(i) for i, r in rows.items())
    right = [rows[i].predicted == x[label] for i, x in enumerate(corpus) if held_out(i)]
    assert sum(right) >= 0.95 * len(right)


def test_filters_keep_columns_and_handle_missing_labels(spark, documents, root):
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    assert keep_good(docs, labels).columns == docs.columns
    assert 0 < drop_toxic(docs, labels).count() < docs.count()
    assert keep_good(docs, labels.limit(0)).count() == docs.count()
    assert drop_toxic(docs.limit(0), labels).count() == 0


def test_insults_with_inserted_characters(corpus):
    model = fit_toxicity_model([t.encode() for t, _, _ in corpus], np.array([float(x[2]) for x in corpus]))
    plain = sentence(random.Random(2)).encode()
    altered = [b" grumbling ", b" g-r-u-m-b-l-i-n-g ", b" g r u m b l i n g ", b" grumxbling "]
    assert model.score([plain])[0] < 0.5
    assert all(model.score([plain + a + plain])[0] > 0.5 for a in altered)


def test_features_do_not_depend_on_neighbours():
    texts = [b"", b"One two two.", b"AB!! cd", "größe 12".encode()]
    together = text_features(texts)
    assert all((text_features([t])[0] == row).all() for t, row in zip(texts, together, strict=True))


def test_long_texts_are_learned_from(spark, documents):
    docs = documents(["short", "long " * 50_000, "", None])
    labels = spark.createDataFrame([(i, 1) for i in range(4)], "doc_id bigint, quality int")
    want = {len(t) for i, t in enumerate(["short", "long " * 50_000, ""]) if not held_out(i)}
    assert 250_000 in want
    assert {len(r.text) for r in training_texts(docs, labels, "quality").collect()} == want
    assert {len(r.text) for r in training_texts(docs, labels, "quality", longest=1000).collect()} == want - {250_000}
