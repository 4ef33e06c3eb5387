"""Whitening of embeddings along their principal components.

Spark sums the moments of all distinct vectors; what reaches the driver is one
matrix of the vectors' width.  Its eigenvectors come from spectral
divide and conquer.  The polar factor of the matrix, shifted by a value between its
eigenvalues, is +1 on the eigenvectors above the shift and -1 on those below, so it
gives the projector on each side.  Both sides are smaller matrices, and are split
further until single components are left.  The polar factor is found by the
dynamically weighted Halley iteration on QR factors.

The few wanted components are then sent to all tasks, which project every row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored

EPS = np.finfo(np.float64).eps
SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix."""
    size, eye = len(a), np.eye(len(a))
    x, low = a / np.linalg.norm(a), EPS  # ``low``: no singular value of x that counts is smaller
    while True:
        d = np.cbrt(4 * (1 - low**2) / low**4)
        weight = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, eye]))
        new = b / c * x + (weight - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        new = (new + new.T) / 2
        low = min(1.0, low * (weight + b * low**2) / (1 + c * low**2))
        if low > 1 - 10 * EPS and np.linalg.norm(new - x) < EPS ** (1 / 3):
            return new
        x = new


def _sides(a: np.ndarray, spread: float) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the eigenvectors above and below a shift near the middle.

    A shift that meets an eigenvalue leaves the factor singular there; the next one is tried.
    """
    size, middle = len(a), float(np.median(np.diag(a)))
    start = np.random.default_rng(size).standard_normal((size, size))
    for step in range(1, 1000):
        shift = middle + spread * (step // 2) * (-1) ** step / 50
        above = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        rank = round(float(np.trace(above)))
        if 0 < rank < size and np.linalg.norm(above @ above - above) < 1e-10 * size:
            # The first columns span the upper side, the others its complement.
            basis, _ = np.linalg.qr(above @ start[:, :rank], mode="complete")
            basis, _ = np.linalg.qr(above @ basis[:, :rank], mode="complete")
            return basis[:, :rank], basis[:, rank:]
    raise ArithmeticError("no shift separates the eigenvalues")


def components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and unit eigenvectors as columns."""
    least = 4 * EPS * float(np.linalg.norm(a))

    def split(part: np.ndarray) -> np.ndarray:
        size = len(part)
        spread = float(np.linalg.norm(part - np.trace(part) / size * np.eye(size))) / np.sqrt(size)
        if size == 1 or spread <= least:
            return np.eye(size)
        return np.hstack([side @ split(side.T @ part @ side) for side in _sides(part, spread)])

    vectors = split((a + a.T) / 2)
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def whole_numbers(vector: Column, steps: int = 256) -> Column:
    """Each component as ``floor(steps * x)``; null if the vector is null or empty, or
    any component is null or not finite."""
    sound = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)


def _sums(vectors: DataFrame) -> list[int]:
    """The exact sum of each component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([_matrix(batch.column(0)).sum(axis=0)])], names=["part"])

    parts = vectors.select("x").mapInArrow(run, "part array<long>").select(F.posexplode("part"))
    return [int(r.total) for r in parts.groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).orderBy("pos").collect()]


def covariance(vectors: DataFrame, n: int, mean: np.ndarray, project: np.ndarray) -> np.ndarray:
    """Covariance of ``(x - mean) @ project`` over all rows, with divisor ``n``."""
    width = project.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                rows = (_matrix(batch.column(0)) - mean) @ project
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], names=["part"])

    parts = vectors.select("x").mapInArrow(run, "part array<double>").select(F.posexplode("part"))
    cells = parts.groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    return np.array([c.total for c in cells]).reshape(width, width) / n


def whiten(vectors: DataFrame, k: int = 4) -> DataFrame:
    """Project each row of ``vec_id`` and whole-number vector ``x`` on the first ``k`` components.

    The components are fitted to every distinct vector once, whatever the number of its
    copies; every row is projected.  Returns a row per row and component, numbered from 1:

    * ``n``: distinct vectors; ``deviation``: the sum over all dimensions of
      ``(n * x - sum)^2``, exact, null if it needs more than 64 bits;
    * ``whitened``: the projection on the unit eigenvector over the square root of its eigenvalue;
    * ``explained``: the eigenvalue's share of the total variance;
    * ``identity_error``: how far the covariance of the whitened vectors, measured on them,
      is from the identity at most.

    Rows with a null ``x`` give none.  If lengths differ, only vectors of the commonest
    length (of equally common ones, the longest) take part.  There are fewer components
    where the vectors vary in fewer directions, and no rows where they don't vary.
    """
    spark = vectors.sparkSession
    rows = vectors.where("x is not null").select(F.col("vec_id").cast("long"), "x")
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None:
        return spark.createDataFrame([], SCHEMA)
    width, n = lengths
    fit = distinct.where(F.size("x") == width)
    sums = np.array(_sums(fit), dtype=object)
    mean = (sums / n).astype(np.float64)
    matrix = covariance(fit, n, mean, np.eye(width))
    values, found = components(matrix)
    count = int((values[:k] > width * EPS * max(float(values[0]), 0.0)).sum())
    if not count:
        return spark.createDataFrame([], SCHEMA)
    project = found[:, :count] / np.sqrt(values[:count])
    error = float(np.abs(covariance(fit, n, mean, project) - np.eye(count)).max())
    explained = values[:count] / np.trace(matrix)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            if not len(x):
                continue
            rough = ((n * (x - mean)) ** 2).sum(axis=1)
            fits = rough < 2.0**62
            deviation = np.zeros(len(x), np.int64)
            deviation[fits] = ((n * x[fits] - sums.astype(np.int64)) ** 2).sum(axis=1)
            for i in np.flatnonzero(~fits & (rough < 2.0**64)):
                exact = sum((n * int(v) - s) ** 2 for v, s in zip(x[i], sums))
                if exact < 2**63:
                    deviation[i], fits[i] = exact, True
            again = lambda values: np.repeat(values, count)
            columns = [
                pa.array(again(batch.column(0).to_numpy(zero_copy_only=False)), pa.int64(), from_pandas=True),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * count, n, np.int64)),
                pa.array(again(deviation), mask=again(~fits)),
                pa.array(((x - mean) @ project).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(x) * count, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in SCHEMA.split(", ")])

    return rows.where(F.size("x") == width).mapInArrow(run, SCHEMA)
