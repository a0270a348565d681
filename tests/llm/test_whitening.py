"""Eigenvectors against numpy's, and whitened vectors against their definition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from logloom.llm.eigen import leading_eigenvectors
from logloom.llm.whitening import covariance, fit_whitening, whiten


def matrices():
    rng = np.random.default_rng(2)
    turned = np.linalg.qr(rng.standard_normal((40, 40)))[0]
    spectrum = lambda values: (turned * np.resize(values, 40)) @ turned.T
    return {"spread": spectrum(np.arange(40.0) ** 3), "clusters": spectrum([5, 5 + 1e-9, 3, 3, 3 - 1e-13]), "equal": np.eye(12), "zero": np.zeros((5, 5)),
            "rank one": np.ones((9, 9)), "diagonal": np.diag([3.0, 1, 2, 2, 0]), "one": np.array([[4.0]]), "two": np.array([[1.0, 2], [2, 1]]),
            "blocks": np.kron(np.eye(3), np.array([[2.0, 1], [1, 2]])), "large": 1e12 * spectrum(np.arange(40)), "small": 1e-12 * spectrum(np.arange(40))}


@pytest.mark.parametrize("name", matrices())
def test_leading_eigenvectors(name):
    matrix = matrices()[name]
    values, vectors = leading_eigenvectors(matrix, 32)
    size = max(np.abs(matrix).max(), 1e-300)
    assert np.allclose(values / size, np.linalg.eigvalsh(matrix)[::-1][:32] / size, atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-10)
    assert np.abs(vectors @ matrix - values[:, None] * vectors).max() <= 1e-11 * size


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(4)
    points = rng.standard_normal((700, 10)) @ rng.standard_normal((10, 10)) + 1e6
    rows = [(i, p.tolist(), "kept") for i, p in enumerate(points)]
    odd = [(-1, None, "odd"), (-2, [None] * 10, "odd"), (-3, [float("nan")] * 10, "odd"), (-4, [float("-inf")] + [0.0] * 9, "odd")]
    frame = spark.createDataFrame(rows + odd, "whitened int, embedding array<double>, other string").withColumnRenamed("whitened", "id").withColumn("whitened", F.lit(0))
    fitted = fit_whitening(frame, components=4)
    whitened = whiten(frame, fitted)
    assert whitened.columns == ["id", "embedding", "other", "whitened"]
    got = {r.id: r.whitened for r in whitened.collect()}
    values, vectors = np.linalg.eigh(np.cov(points.T, bias=True))
    plain = (points - points.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert set(got) == set(range(700))
    assert np.allclose(np.abs([got[i] for i in range(700)]), np.abs(plain), atol=1e-6)
    assert np.isclose(fitted.total_variance, values.sum())
    assert np.abs(covariance(whitened.select("whitened"))[2] - np.eye(4)).max() < 1e-9


def test_few_and_unequal_vectors(spark):
    frame = lambda vectors: spark.createDataFrame([(v,) for v in vectors], "embedding array<bigint>")
    assert fit_whitening(frame([])).n == 0
    assert whiten(frame([]), fit_whitening(frame([]))).collect() == []
    one = fit_whitening(frame([[3, 2**53 + 1]]))
    assert one.sums.tolist() == [3, 2**53 + 1]
    assert [r.whitened for r in whiten(frame([[3, 2**53 + 1]] * 2), one).collect()] == [[0.0, 0.0]] * 2
    with pytest.raises(Exception, match="entries"):
        fit_whitening(frame([[1, 2], [1]]))
