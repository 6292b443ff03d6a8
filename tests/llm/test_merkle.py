import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from feedlens.llm.merkle import fold, manifest_report, merkle_manifest, proof_digest


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def grow(nodes, arity):
    """The root over some digests, and the siblings of each from the bottom up."""
    siblings = [[] for _ in nodes]
    runs = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, members = [], []
        for at in range(0, len(nodes), arity):
            run = nodes[at : at + arity]
            for k, below in enumerate(runs[at : at + arity]):
                for i in below:
                    siblings[i] += run[:k] + run[k + 1 :]
            parents.append(sha(*run))
            members.append(sum(runs[at : at + arity], []))
        nodes, runs = parents, members
    return nodes[0], siblings


def expected(rows, arity=2):
    """Leaf, subroot, root and proof of rows of id, source, lang, n_chars and text, by id."""
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r[0], leaf_of(r)) for r in rows if r[2] == lang)
        trees[lang] = ([i for i, _ in own], [d for _, d in own], *grow([d for _, d in own], arity))
    root, above = grow([trees[lang][2] for lang in langs], arity)
    return {
        i: (leaf, trees[lang][2], root, sha(*path, *more))
        for lang, more in zip(langs, above, strict=True)
        for i, leaf, path in zip(*trees[lang][:2], trees[lang][3], strict=True)
    }


ROWS = [
    (i, None if i % 11 == 0 else f"s{i % 3}", [None, "", "de", "en", "en", "en", "é", "x"][i % 7 if i != 50 else 7], i if i % 5 else None, "é" * (i % 4) or None)
    for i in random.Random(2).sample(range(100), 60)
] + [(200, "s", "only", 3, "one")]
SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


@pytest.mark.parametrize("arity", [2, 3])
def test_digests_and_proofs(spark, arity):
    documents = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    keep = [F.col("text").alias("place"), F.length("source").alias("n")]
    found = merkle_manifest(documents, COLUMNS, "lang", "doc_id", arity, keep)
    found = found.select("*", proof_digest(F.col("path")).alias("proof"), fold(F.col("leaf"), F.col("path")).alias("folded"))
    rows = found.collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof) for r in rows} == expected(ROWS, arity)
    assert len(rows) == len(ROWS) and all(r.folded == r.root for r in rows)
    assert {r.doc_id: r.place for r in rows} == {r[0]: r[4] for r in ROWS}


def test_report_finds_changed_rows(spark, tables):
    root = tables(documents=spark.createDataFrame(ROWS, SCHEMA))
    want = expected(ROWS)
    rows = manifest_report(spark, root).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in rows} == want
    number = {r[0]: r[3] for r in ROWS}
    changed = {i for i in want if zlib.crc32(str(i).encode()) % 7 == 0 and number[i] is not None}
    assert changed and {r.doc_id for r in rows if not r.verified} == changed
    assert all((r.folded_root == r.root) == r.verified for r in rows)


def test_small_and_odd_tables(spark):
    def roots(rows):
        found = merkle_manifest(spark.createDataFrame(rows, SCHEMA), COLUMNS, "lang", "doc_id")
        return [(r.doc_id, r.leaf == r.root, len(r.path), r.root) for r in found.orderBy("doc_id").collect()]

    assert roots([]) == []
    assert [r[:3] for r in roots([(None, None, None, None, None)])] == [(None, True, 0)]
    repeated = [(1, "a", "en", 1, "x"), (1, "a", "en", 1, "x"), (1, "b", "en", 1, "x")]
    assert len(roots(repeated)) == 3
    assert {r[3] for r in roots(repeated)} == {r[3] for r in roots(repeated[::-1])}
