import numpy as np

from feedlens.llm.neighbours import PrefixForest, nearest_neighbours


def test_small_tables_are_exact(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 340)] + [rows[5]]
    bad = [(None, rows[1][1]), (900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0])]
    table = spark.createDataFrame(rows + bad, "vec_id bigint, embedding array<double>")
    found = nearest_neighbours(table, table.filter("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    ids, x = np.array([r[0] for r in rows[:340]]), np.array([r[1] for r in rows[:340]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    expected = []
    for q in range(0, 340, 50):
        score = np.round(x @ x[q], 9)
        order = [i for i in np.lexsort((ids, -score)) if i != q][:5]
        expected += [(q, k + 1, int(ids[i])) for k, i in enumerate(order)]
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == expected
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_recall_in_a_large_block():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(3000, 64))
    x = np.repeat(centres, 5, axis=0) + rng.normal(size=(15000, 64))  # cosine within a centre is about 0.5
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q, near in zip(range(0, 15000, 150), PrefixForest(x).candidates(x[::150]), strict=True):
        assert len(near) < 0.6 * len(x)
        hits += np.isin(np.argsort(-(x @ x[q]))[1:5], near).sum()
    assert hits >= 0.9 * 400
