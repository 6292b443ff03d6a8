import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm.whitening import apply_whitening, cross_products, fit_whitening, whitening_report


@pytest.mark.parametrize("top", [1, 2, 1000, 2**40, 2**61])
def test_products_equal_those_of_python(top):
    random.seed(top)
    rows = np.array([[random.randrange(-top, top + 1) for _ in range(5)] + [7, -top] for _ in range(130)], np.int64)
    exact = rows.astype(object)
    assert (cross_products(rows) == exact.T @ exact).all()
    assert (cross_products(rows[:1]) == exact[:1].T @ exact[:1]).all()


def vectors_of(spark, rows):
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "vec_id bigint, embedding array<float>")


def integers(rows):
    return np.floor(64 * np.array(rows, np.float32).astype(float)).astype(int) + 1_000_000


def test_report_equals_a_plain_computation(spark, tables):
    rng = np.random.default_rng(4)
    good = (rng.normal(size=(300, 40)) @ rng.normal(size=(40, 40)) + 3).astype("f4").tolist()
    bad = [None, [None] * 40, [float("nan")] * 40, [*good[0][:-1], float("inf")], [], [1.0, 2.0]]
    rows = good[:150] + bad + good[150:] + good[:5]
    found = whitening_report(spark, tables(embeddings=vectors_of(spark, rows).repartition(3))).collect()
    kept = [i for i, r in enumerate(rows) if r not in bad and not any(r is b for b in bad)]
    x = integers([rows[i] for i in kept])
    n, sums = len(x), x.sum(axis=0)
    variance, directions = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    want = (x - sums / n) @ directions[:, ::-1][:, :32] / np.sqrt(variance[::-1][:32])
    assert len(found) == 32 * n and {r.n for r in found} == {n}
    place = {v: k for k, v in enumerate(kept)}
    values = np.zeros_like(want)
    for r in found:
        values[place[r.vec_id], r.component - 1] = r.whitened
        assert r.deviation == sum(int(v) ** 2 for v in n * x[place[r.vec_id]] - sums)
        assert r.explained == pytest.approx(variance[::-1][r.component - 1] / variance.sum(), rel=1e-9)
    signs = np.sign((values * want).sum(axis=0))
    np.testing.assert_allclose(values * signs, want, atol=1e-6)
    measured = np.abs(np.cov(values.T, bias=True) - np.eye(32)).max()
    assert measured < 1e-9 and {r.identity_error for r in found}.pop() < 1e-9


def test_vectors_without_variance_or_of_huge_entries(spark, tables):
    assert whitening_report(spark, tables(embeddings=vectors_of(spark, [None, []]))).collect() == []
    assert fit_whitening(vectors_of(spark, [[1.0, 2.0]] * 3)).projection.shape == (2, 0)
    line = [[float(k), 2.0 * k, 5.0] for k in range(9)]
    assert fit_whitening(vectors_of(spark, line)).projection.shape == (3, 1)
    huge = vectors_of(spark, [[1e13, 1.0], [-1e13, 0.0], [3e13, 1.0], [1e30, 1.0]])
    model = fit_whitening(huge)
    rows = apply_whitening(huge.withColumn("whitening", F.lit(1)), model).orderBy("vec_id").collect()
    assert model.n == 3 and rows[3].whitened is None
    x = [[int(v) for v in row] for row in integers([[1e13, 1.0], [-1e13, 0.0], [3e13, 1.0]])]
    sums = [sum(c) for c in zip(*x, strict=True)]
    assert [int(r.deviation) for r in rows[:3]] == [sum((3 * v - s) ** 2 for v, s in zip(r, sums, strict=True)) for r in x]
    with pytest.raises(ValueError, match="deviation"):
        apply_whitening(huge.withColumn("Deviation", F.lit(1)), model)
