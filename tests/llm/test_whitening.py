"""Counts, eigenvectors and whitened vectors against numpy's own eigenvalue routine, ties and odd rows included."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import whitening as W


def matrices():
    draw = np.random.default_rng(5)
    for width in (1, 2, 3, 10, 40):
        data = draw.normal(size=(3 * width, width)) * draw.uniform(0.1, 30, width)
        yield data.T @ data
    turned = np.linalg.qr(draw.normal(size=(12, 12)))[0]
    for values in ([9] * 4 + [5] * 8, [1e6, 1, 1, 1e-3] + [0] * 8, [3, 3 - 1e-9, 3 - 2e-9] + [1] * 9, [0] * 12):
        yield turned * np.array(values, float) @ turned.T
    yield np.diag([4.0, 4.0, 2.0])
    yield np.zeros((0, 0))


def test_counts_equal_the_eigenvalues_above():
    draw = np.random.default_rng(6)
    for size in range(1, 12):
        for _ in range(20):
            matrix = draw.integers(-3, 4, (size, size)).astype(float)
            matrix += matrix.T
            values = np.linalg.eigvalsh(matrix)
            for shift in (0.137, -2.31, *(values[:-1] + values[1:]) / 2):
                if np.abs(values - shift).min() > 1e-9:
                    assert W.count_above(matrix, shift) == (values > shift).sum()


def test_leading_eigenvectors():
    for matrix in matrices():
        values, vectors = W.leading_eigenvectors(matrix, 8)
        true = np.linalg.eigvalsh((matrix + matrix.T) / 2)[::-1][:8]
        size = max(true.max(initial=0), 1e-300)
        assert len(values) == (true > 1e-11 * size).sum()
        assert np.allclose(values, true[: len(values)], rtol=1e-9, atol=1e-12 * size)
        assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-10)
        assert np.abs(matrix @ vectors.T - vectors.T * values).max(initial=0) <= 1e-10 * size


@pytest.fixture(scope="module")
def table(spark):
    draw = np.random.default_rng(7)
    vectors = (draw.normal(size=(300, 6)) * [50, 40, 30, 20, 10, 5]).round().astype(int) + 10_000_000
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [1, 2]), (302, []), (303, vectors[0].tolist())]
    return spark.createDataFrame(rows, "id long, v array<long>").repartition(5), np.vstack([vectors, vectors[:1]])


def test_whitened_vectors(table):
    rows, vectors = table
    fitted = W.fit(rows, "v", 4)
    assert fitted.n == 301 and len(fitted.variances) == 4
    assert np.allclose(fitted.variances, np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1][:4], rtol=1e-9)
    assert W.identity_error(rows, "v", fitted) < 1e-9
    found = {r.id: r.found for r in rows.select("id", W.whiten(F.col("v"), fitted).alias("found")).collect()}
    assert len(found) == 304 and found[0] == found[303]
    assert all(found[i].whitened is None and found[i].deviation is None for i in (300, 301, 302))
    white = np.array([found[i].whitened for i in [*range(300), 303]])
    assert np.allclose(np.cov(white.T, bias=True), np.eye(4), atol=1e-9)
    exact = [sum((301 * int(x) - int(s)) ** 2 for x, s in zip(v, vectors.sum(axis=0))) for v in vectors]
    assert [found[i].deviation for i in [*range(300), 303]] == exact


def test_odd_tables(spark):
    rows = lambda values: spark.createDataFrame([(v,) for v in values], "v array<long>")
    assert W.fit(rows([]), "v") is None and W.fit(rows([None]), "v") is None
    same = W.fit(rows([[1, 2]] * 3), "v")
    assert same.n == 3 and len(same.variances) == 0 and W.identity_error(rows([[1, 2]]), "v", same) == 0
    assert W.fit(rows([[]]), "v").n == 1


def test_fixed_point(spark):
    values = [[0.5, -0.3], None, [1.0, None], [float("nan")], [float("inf")], []]
    rows = spark.createDataFrame([(v,) for v in values], "v array<float>")
    assert [r[0] for r in rows.select(W.fixed_point(F.col("v"), 10)).collect()] == [[5, -4], None, None, None, None, []]
