import hashlib
import re

from pyspark.sql import functions as F

from feedlens.llm.decontamination import contamination_report, cut_contaminated, drop_contaminated, find_benchmark_spans

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
ITEM = "One two three four five six seven eight nine ten eleven, twelve."
SHORT = "Größe zählt nicht"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(texts, items, length=10):
    windows = {}
    for item_id, text in items:
        w = words(text)
        n = min(length, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k : k + n]), set()).add(item_id)
    rows = []
    for doc_id, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k : k + n])]
        named = ",".join(sorted(found - {None}))
        rows.append((doc_id, len(w), len(hit), hashlib.sha256(named.encode()).hexdigest(), bool(hit)))
    return rows


TEXTS = [
    None,
    "",
    "...",
    ITEM,
    f"Before it. {ITEM.upper()} And after it.",
    "two three four five six seven eight nine ten",
    "zero two three four; five six seven eight nine ten eleven twelve and " + SHORT.replace(" ", " -- "),
    "GRÖSSE zählt nicht",
    ITEM,
    "filler " * 200_000 + ITEM,
]
ITEMS = [("b", ITEM), ("a", ITEM), ("a", ITEM), ("c", SHORT), ("d", None), ("e", "!"), (None, "nameless item")]


def test_matches_brute_force_in_one_and_in_many_passes(spark, documents, tables):
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    docs = documents(TEXTS)
    report = contamination_report(spark, tables(documents=docs, benchmark=items)).orderBy("doc_id")
    expected = brute_force(TEXTS, ITEMS)
    assert [(r.doc_id, r.n_words, r.n_hit, r.items_sha256, r.contaminated) for r in report.collect()] == expected
    one = find_benchmark_spans(docs, items, "found").orderBy("doc_id").collect()
    many = find_benchmark_spans(docs, items, "found", pass_bytes=1).orderBy("doc_id").collect()
    assert one == many


def test_passages_are_cut_and_documents_dropped(spark, documents):
    docs = documents(["keep this", f"Start {ITEM[:-1]} end", None]).withColumn("benchmark_hits", F.lit("own column"))
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    cut = cut_contaminated(docs, items)
    assert cut.columns == docs.columns
    assert {r.doc_id: r.text for r in cut.collect()} == {0: "keep this", 1: "Start  end", 2: None}
    assert sorted(r.doc_id for r in drop_contaminated(docs, items).collect()) == [0, 2]


def test_empty_tables(spark, documents):
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    assert drop_contaminated(documents([]), items).count() == 0
    assert drop_contaminated(documents(TEXTS), items.limit(0)).count() == len(TEXTS)
