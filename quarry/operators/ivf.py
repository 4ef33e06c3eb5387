"""Inverted-file (IVF) partitions for approximate cosine search.

Centres are learned by spherical k-means over unit vectors.  Every round is
one parallel pass over the points: each task assigns its points to the
centre of highest dot product, counts how many assignments differ from the
previous round's centres, and emits per-centre partial sums.  Spark adds the
partial sums by (centre, dimension), so the driver only ever receives
``n_centres × dim`` numbers per round, whatever the size of the collection.

Search then scores each query only against the points of its ``n_probe``
best cells (see ``knn.search`` with ``point_cell``/``query_probes``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.vectors import unit

CENTRES_SCHEMA = "centre_id int, centre array<double>, members bigint, rounds int"


def unit_points(points: DataFrame, key: str = "point_id", vec: str = "embedding") -> DataFrame:
    """``key, u``: unit-length vectors, zero vectors left out."""
    return points.select(F.col(key), unit(vec).alias("u")).where(F.col("u").isNotNull())


def _assign(X: np.ndarray, C: np.ndarray) -> np.ndarray:
    """Index of the centre of highest dot product; ties go to the lower index."""
    return np.argmax(X @ C.T, axis=1)


def _round_fn(cur: np.ndarray, prev: np.ndarray | None, dim: int):
    def run(batches):
        k = cur.shape[0]
        sums = np.zeros((k, dim))
        counts = np.zeros(k, dtype=np.int64)
        changed = 0
        for b in batches:
            if b.num_rows == 0:
                continue
            col = b.column("u")
            X = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(b.num_rows, dim)
            a = _assign(X, cur)
            if prev is None:
                changed += b.num_rows
            else:
                changed += int(np.count_nonzero(a != _assign(X, prev)))
            np.add.at(sums, a, X)
            counts += np.bincount(a, minlength=k)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.arange(k, dtype=np.int32)),
                pa.array(counts),
                pa.array(np.full(k, changed, dtype=np.int64)),
                pa.array(list(sums), pa.list_(pa.float64())),
            ],
            names=["centre_id", "n", "changed", "s"],
        )

    return run


def _round(units: DataFrame, cur: np.ndarray, prev: np.ndarray | None, dim: int):
    parts = units.select("u").mapInArrow(
        _round_fn(cur, prev, dim), "centre_id int, n long, changed long, s array<double>"
    )
    # Sum per-task partials by (centre, dimension): k × dim rows reach the driver.
    cells = parts.select("centre_id", "n", "changed", F.posexplode("s").alias("d", "x"))
    agg = cells.groupBy("centre_id", "d").agg(F.sum("x").alias("x"), F.sum("n").alias("n"), F.sum("changed").alias("changed"))
    rows = agg.collect()
    k = cur.shape[0]
    sums = np.zeros((k, dim))
    counts = np.zeros(k, dtype=np.int64)
    changed = 0
    for r in rows:
        sums[r["centre_id"], r["d"]] = r["x"]
        if r["d"] == 0:
            counts[r["centre_id"]] = r["n"]
            changed = r["changed"]
    return sums, counts, changed


def train(units: DataFrame, n_centres: int = 16, max_rounds: int = 20, dim: int = 64, key: str = "point_id"):
    """Spherical k-means from the vectors of the ``n_centres`` smallest keys.

    Returns ``(centres, members, rounds)``.  A round assigns every vector,
    then moves each centre to the unit-scaled mean of its members (a centre
    without members stays).  Training stops after a round in which no
    assignment changed, or after ``max_rounds``.
    """
    units = units.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        seeds = units.orderBy(F.col(key)).limit(n_centres).select("u").collect()
        C = np.array([r["u"] for r in seeds], dtype=np.float64).reshape(len(seeds), dim)
        if len(C) == 0:
            return C, np.zeros(0, dtype=np.int64), 0
        prev = None
        rounds = 0
        counts = np.zeros(len(C), dtype=np.int64)
        while rounds < max_rounds:
            rounds += 1
            sums, counts, changed = _round(units, C, prev, dim)
            nxt = C.copy()
            norms = np.linalg.norm(sums, axis=1)
            ok = (counts > 0) & (norms > 0)
            nxt[ok] = sums[ok] / norms[ok, None]
            prev, C = C, nxt
            if changed == 0:
                break
        return C, counts, rounds
    finally:
        units.unpersist()


def centres_frame(spark, centres: np.ndarray, members: np.ndarray, rounds: int) -> DataFrame:
    rows = [(i, [float(x) for x in centres[i]], int(members[i]), int(rounds)) for i in range(len(centres))]
    return spark.createDataFrame(rows, CENTRES_SCHEMA)


def _dots(vec: Column, centres: np.ndarray) -> Column:
    """Array of the dot products of ``vec`` with each centre (native expressions)."""
    out = []
    for c in centres:
        lit = F.array(*[F.lit(float(x)) for x in c])
        out.append(F.aggregate(F.zip_with(vec, lit, lambda a, b: a.cast("double") * b), F.lit(0.0), lambda s, x: s + x))
    return F.array(*out)


def cell_of(vec: Column, centres: np.ndarray) -> Column:
    """Cell of a vector: the centre of highest dot product (lowest id on ties)."""
    d = _dots(vec, centres)
    best = F.array_max(d)
    return (F.array_position(d, best) - 1).cast("int")


def probe_cells(vec: Column, centres: np.ndarray, n_probe: int) -> Column:
    """The ``n_probe`` cells whose centres have the highest dot product with the vector."""
    d = _dots(vec, centres)
    pairs = F.transform(d, lambda x, i: F.struct((-x).alias("neg"), i.alias("cell")))
    ranked = F.array_sort(pairs)
    return F.transform(F.slice(ranked, 1, n_probe), lambda p: p["cell"].cast("int"))
