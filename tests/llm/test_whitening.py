"""Whitening of vectors against NumPy's own eigenvectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import whitening


@pytest.mark.parametrize("values", [[3, 2, 1], [5, 5, 5, 5], [0, 0, 0], [2, 2, 7, 7, 7, 1], list(10.0 ** -np.arange(20)), list(range(-15, 15)), [4]])
def test_components(values):
    turn, _ = np.linalg.qr(np.random.default_rng(len(values)).standard_normal((len(values), len(values))))
    for basis in (turn, np.eye(len(values))):
        matrix = basis @ np.diag(np.array(values, float)) @ basis.T
        found, vectors = whitening.components(matrix)
        size = max(np.linalg.norm(matrix), 1)
        assert np.allclose(found, np.sort(values)[::-1], atol=1e-14 * size)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-14 * size)


def test_whitened_rows(spark):
    rnd = np.random.default_rng(2)
    vectors = (rnd.standard_normal((80, 6)) * [5, 4, 3, 2, 1, 0.5] + 9).astype(np.float32)
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(vectors)] + [(900 + i, vectors[0].tolist(), "extra") for i in range(200)]
    rows += [(1000, None, ""), (1001, [1.0, None, 3.0, 4.0, 5.0, 6.0], ""), (1002, [float("nan")] * 6, ""), (1003, [float("inf")] * 6, ""), (1004, [], ""), (1005, [1.0, 2.0], "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string").repartition(5)
    found = whitening.whiten(table.select("vec_id", "n", whitening.whole_numbers(F.col("embedding")).alias("x"))).collect()

    x = np.floor(vectors.astype(float) * 256).astype(int)
    mean, n = x.mean(axis=0), len(x)
    cov = (x - mean).T @ (x - mean) / n
    values, basis = np.linalg.eigh(cov)
    values, basis = values[::-1], basis[:, ::-1]
    got = {(r.vec_id, r.component): r for r in found}
    assert len(found) == len(got) == 4 * 280
    for k in range(4):
        expected = (x - mean) @ basis[:, k] / np.sqrt(values[k])
        sign = np.sign(expected[0] * got[0, k + 1].whitened)
        for i in [*range(n), *range(900, 1100)]:
            row, own = got[i, k + 1], i if i < n else 0
            assert row.whitened == pytest.approx(sign * expected[own], abs=1e-11)
            assert row.deviation == int(((n * x[own] - x.sum(axis=0)) ** 2).sum()) and row.n == n
            assert row.explained == pytest.approx(values[k] / np.trace(cov)) and row.identity_error < 1e-10


def test_large_sums_are_exact_or_null(spark):
    """The sum of squares fits into 64 bits for the first pair of vectors alone."""
    for size, fits in ((1_500_000_000, True), (4_000_000_000, False)):
        table = spark.createDataFrame([(1, [size, 0]), (None, [-size, 1])], "vec_id long, x array<long>")
        for row in whitening.whiten(table).collect():
            assert row.deviation == ((2 * size) ** 2 + 1 if fits else None)


def test_no_variance(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [1, 2]), (3, None)], "vec_id long, x array<long>")
    assert whitening.whiten(table).count() == whitening.whiten(table.limit(0)).count() == 0
