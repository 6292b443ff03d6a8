import random

from pyspark.sql import functions as F

from feedlens.llm.graphs import connected_components
from feedlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def shingles(text, n):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set()


def brute_force(texts, n):
    sets = [shingles(t, n) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(i, len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


def test_groups_match_all_pairs(spark, documents):
    random.seed(3)
    texts = [None, "", " \n ", "one two", "One  two", "one two three four five", "\x00 a b c d"]
    for size in (5, 9, 18, 25, 80, 300):
        base = [f"w{random.randrange(10**6)}" for _ in range(size)]
        for _ in range(12):  # chains of copies that drift away from the first
            texts.append(" ".join(base))
            base = list(base)
            base[random.randrange(size)] = "changed"
        texts.append(texts[-1].upper())
    found = near_duplicate_groups(documents(texts), words=4).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == brute_force(texts, 4)


def test_one_document_of_each_group_stays(spark, documents):
    text = " ".join(map(str, range(50)))
    docs = documents([text, text + " more", "other", None, None]).withColumn("kept_id", F.lit(1))
    docs = docs.union(docs.filter("doc_id = 0"))
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [0, 2, 3, 4]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_near_copies_with_repeated_or_null_ids_go(spark):
    a, b, c = (" ".join(f"{letter}{i}" for i in range(50)) for letter in "abc")
    rows = [(1, a), (2, b), (2, a + " more"), (3, c), (3, c + " more"), (None, "alone"), (None, b + " more"), (None, None)]
    left = drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(left) == 5
    assert {(r.doc_id, r.text) for r in left} >= {(1, a), (2, b), (None, "alone"), (None, None)}
    assert [r.text in (c, c + " more") for r in left if r.doc_id == 3] == [True]


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 150)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (200, 200)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)} | {200: 200}
