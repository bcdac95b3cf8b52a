"""Whitening against numpy's own eigenvectors and Python's exact whole numbers."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catfold.llm import whitening


def random_matrix(kind):
    rng = np.random.default_rng(5)
    if kind == "equal":  # every direction is an eigenvector
        return np.eye(12) * 3.0
    if kind == "clusters":
        turn = np.linalg.qr(rng.standard_normal((40, 40)))[0]
        return turn @ np.diag([9, 9, 9, 9 - 1e-12, 5, 5, *rng.random(34)]) @ turn.T
    if kind == "blocks":
        return np.kron(np.diag([1.0, 2.0, 2.0]), [[2.0, 1.0], [1.0, 2.0]])
    if kind == "rank one":
        line = rng.standard_normal(20)
        return np.outer(line, line)
    rows = rng.standard_normal((300, 64))
    return rows.T @ rows


@pytest.mark.parametrize("kind", ["equal", "clusters", "blocks", "rank one", "random"])
def test_leading_components(kind):
    matrix = random_matrix(kind)
    values, vectors = whitening.leading_components(matrix, 6)
    want = np.linalg.eigvalsh(matrix)[::-1][:6]
    scale = np.abs(want).max()
    assert np.allclose(values, want, atol=1e-12 * scale)
    assert np.allclose(vectors @ vectors.T, np.eye(6), atol=1e-9)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-10 * scale)


def test_small_matrices():
    for size in (0, 1, 2):
        matrix = np.diag(np.arange(1.0, size + 1))
        values, vectors = whitening.leading_components(matrix, 8)
        assert values.tolist() == pytest.approx(list(range(size, 0, -1))) and vectors.shape == (size, size)


def made_up(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(3)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(-50, 50, (400, 6)) * [9, 7, 5, 3, 2, 1] + 10**9
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(1000, None), (1001, []), (1002, [1, 2]), (1003, [1, 2, 3, 4, 5, None]), (None, x[0].tolist())]
    vectors = made_up(spark, rows)
    fit = whitening.fit_whitening(vectors, 4)
    x = np.concatenate([x, x[:1]])
    covariance = np.cov(x.T, bias=True)
    want, axes = np.linalg.eigh(covariance)
    assert fit.count == 401 and fit.sums == x.sum(0).tolist()
    assert np.allclose(fit.variances, want[::-1][:4], rtol=1e-12)
    assert np.allclose(fit.explained, want[::-1][:4] / want.sum(), rtol=1e-10)
    out = whitening.whiten(vectors, fit)
    got = {r.vec_id: r for r in out.collect()}
    assert sorted(got, key=str) == sorted([*range(400), None], key=str)
    expected = (x - x.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(want[::-1][:4])
    values = np.array([got[i].whitened for i in range(400)])
    signs = np.sign((values * expected[:400]).sum(0))
    assert np.allclose(values * signs, expected[:400], atol=1e-6)
    for i in (0, 7, 399):
        assert int(got[i].deviation) == sum((401 * int(a) - s) ** 2 for a, s in zip(x[i], fit.sums))
    assert whitening.identity_error(out, 4) < 1e-9


def test_sums_beyond_64_bits(spark):
    top = whitening.LIMIT - 1
    vectors = made_up(spark, [(i, [top, -top, i]) for i in range(3000)] + [(3000, [-top, top, 0])])
    fit = whitening.fit_whitening(vectors)
    assert fit.sums == [2999 * top, -2999 * top, sum(range(3000))]
    row = whitening.whiten(vectors.where("vec_id = 5"), fit).first()
    assert int(row.deviation) == sum((3001 * a - s) ** 2 for a, s in zip([top, -top, 5], fit.sums))


def test_tables_without_variance_or_rows(spark):
    same = made_up(spark, [(i, [5, 6]) for i in range(4)])
    fit = whitening.fit_whitening(same)
    assert fit.count == 4 and len(fit.variances) == 0
    assert [(r.whitened, int(r.deviation)) for r in whitening.whiten(same, fit).collect()] == [([], 0)] * 4
    none = same.limit(0)
    assert whitening.whiten(none, whitening.fit_whitening(none)).count() == 0


def test_quantised_entries(spark):
    rows = [([0.5, -0.001, float("nan")],), ([float("inf"), -float("inf"), 1e30],), ([None, 1.0, 2.0],), (None,)]
    table = spark.createDataFrame(rows, T.StructType([T.StructField("v", T.ArrayType(T.FloatType()))]))
    got = [r[0] for r in table.select(whitening.quantised(F.col("v"))).collect()]
    assert got == [[512, -2, None], [None, None, None], [None, 1024, 2048], None]
