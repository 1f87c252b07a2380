import numpy as np
import pytest

from stockyard.llm import whitening

rng = np.random.default_rng(4)
MATRICES = {
    "random": rng.normal(size=(40, 40)),
    "graded": rng.normal(size=(30, 30)) * 10.0 ** -np.arange(30),
    "equal values": np.linalg.qr(rng.normal(size=(20, 20)))[0] * 3,
    "near values": np.linalg.qr(rng.normal(size=(20, 20)))[0] @ np.diag(1 + np.arange(20) * 1e-9) @ np.linalg.qr(rng.normal(size=(20, 20)))[0],
    "rank 3": rng.normal(size=(12, 3)) @ rng.normal(size=(3, 12)),
    "diagonal": np.diag([3.0, 1.0, 2.0, 2.0, 0.0]),
    "one": np.array([[2.0]]),
    "zero": np.zeros((4, 4)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_singular_values_and_directions(name):
    matrix = MATRICES[name]
    squares, directions = whitening.singular_directions(matrix)
    known = np.linalg.svd(matrix, compute_uv=False)
    size = known[0] or 1
    assert np.abs(np.sqrt(squares) - known).max() <= 1e-13 * size
    assert np.abs(directions.T @ directions - np.eye(len(matrix))).max() < 1e-11
    assert np.abs(np.linalg.norm(matrix @ directions, axis=0) - known).max() <= 1e-11 * size


def test_small_singular_values_are_accurate():
    diagonal, above = 10.0 ** -np.arange(0, 24, 2.0), 0.5 * 10.0 ** -np.arange(1, 23, 2.0)
    found = np.sort(whitening.squared_singular_values(diagonal, above))
    # The determinant holds only if the smallest values are right too.
    assert np.prod(np.sqrt(found)) == pytest.approx(np.prod(diagonal), rel=1e-12)


def test_whitened_vectors_equal_those_of_an_eigen_decomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    data = rng.normal(size=(700, 10)) @ np.diag(np.arange(1, 11)) @ rng.normal(size=(10, 10))
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(data)], "vec_id long, embedding array<double>, deviation int").repartition(5)
    white, n, share, directions = whitening.whiten(frame, components=6)
    x = np.floor(64 * data).astype(np.int64) + 1_000_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1][:6], vectors[:, ::-1][:, :6]
    vectors = vectors * np.sign((vectors * directions).sum(axis=0))
    rows = {r.vec_id: r for r in white.collect()}
    expected = (x - x.mean(axis=0)) @ vectors / np.sqrt(values)
    assert n == len(rows) == 700
    assert np.allclose([rows[i].whitened for i in range(700)], expected, atol=1e-8)
    assert [rows[i].deviation for i in range(700)] == [sum(int(d) ** 2 for d in row) for row in 700 * x - x.sum(axis=0)]
    assert np.allclose(share, values / np.cov(x.T, bias=True).trace())
    assert whitening.identity_error(white, n, 6) < 1e-10


def test_odd_vectors(spark):
    rows = [
        (1, [0.5, 1.0], "x"), (1, [0.5, 1.0], "x"), (2, None, "x"), (3, [None, 2.0], "x"), (4, [float("nan"), 1.0], "x"),
        (5, [], "x"), (None, [1.5, 1.0], None), (6, [1.0], "x"), (7, [0.0, float("-inf")], "x"),
    ]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")
    white, n, share, _ = whitening.whiten(frame)
    found = sorted((r.vec_id or 0, round(abs(r.whitened[0]), 6), r.whitened[1]) for r in white.collect())
    assert found == [(0, 1.414214, None), (1, 0.707107, None), (1, 0.707107, None)]
    assert n == 3 and list(share) == [1.0, 0.0]
    assert whitening.whiten(frame.filter("vec_id > 9"))[0].collect() == []
