import zlib

from pyspark.sql import functions as F

from feedlens.llm.sharding import assign_shards, sharding_report


def test_bytes_are_equal_and_copies_stay_together(spark, documents, tables):
    texts = [f"text {i} " * (1 + i % 50) for i in range(4000)] + ["copy of one text"] * 60 + [None, "", ""]
    rows = sharding_report(spark, tables(documents=documents(texts))).collect()
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in rows) == [
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)
    ]
    total = {s: sum(r["size"] for r in rows if r.shard == s) for s in range(40)}
    assert max(total.values()) < 1.01 * min(total.values())
    for s in range(40):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert len({r.shard for r in rows if texts[r.doc_id] == "copy of one text"}) == 1


def test_a_text_that_fills_most_rows_is_split(spark, documents):
    docs = documents(["the same"] * 3000 + [f"other {i}" for i in range(1000)]).withColumn("text_group", F.lit(0))
    placed = assign_shards(docs, shards=8)
    assert placed.columns == [*docs.columns, "shard"]
    counts = [r["count"] for r in placed.groupBy("shard").count().collect()]
    assert len(counts) == 8 and max(counts) < 1.1 * min(counts)
    assert assign_shards(docs.limit(0)).count() == 0
