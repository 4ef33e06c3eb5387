"""IVF centres against a NumPy k-means, and approximate search against exact search."""

import time

import numpy as np
from pyspark.sql import functions as F

from quarry.functions.vectors import unit
from quarry.plans import retrieval


def _numpy_kmeans(ids, X, k=16, max_rounds=20):
    norms = np.linalg.norm(X, axis=1)
    keep = norms > 0
    ids, X = [i for i, f in zip(ids, keep) if f], X[keep] / norms[keep, None]
    order = np.argsort(np.array(ids, dtype=object), kind="stable")
    X = X[order]
    C = X[:k].copy()
    prev = None
    rounds = 0
    while rounds < max_rounds:
        rounds += 1
        a = np.argmax(X @ C.T, axis=1)
        counts = np.bincount(a, minlength=len(C))
        for c in range(len(C)):
            if counts[c]:
                s = X[a == c].sum(axis=0)
                C[c] = s / np.linalg.norm(s)
        if prev is not None and (a == prev).all():
            break
        prev = a
    return C, counts, rounds


def test_train_matches_numpy(spark, sf_small):
    pts = retrieval.points_table(spark, sf_small).select("point_id", "embedding").toPandas()
    X = np.array([np.asarray(v, dtype=np.float64) for v in pts["embedding"]])
    C, counts, rounds = _numpy_kmeans(list(pts["point_id"]), X)
    got = retrieval.train_ivf_centroids(spark, sf_small).orderBy("centre_id").toPandas()
    assert list(got["centre_id"]) == list(range(16))
    assert (got["rounds"] == rounds).all()
    assert list(got["members"]) == list(counts)
    assert np.allclose(np.stack(got["centre"].to_numpy()), C, atol=1e-9)


def test_approx_recall_and_exact_scores(spark, sf_small):
    exact = {(r.question_id, r.point_id): r.score for r in retrieval.knn_cosine(spark, sf_small).collect()}
    approx = retrieval.knn_approx(spark, sf_small).collect()
    for r in approx:
        if (r.question_id, r.point_id) in exact:
            assert abs(r.score - exact[(r.question_id, r.point_id)]) <= 1e-9 * max(1.0, abs(r.score))
    rec = {r.question_id: r.recall for r in retrieval.knn_recall_eval(spark, sf_small).collect()}
    assert rec[None] >= 0.9
    assert abs(rec[None] - np.mean([v for q, v in rec.items() if q is not None])) < 1e-12


def test_all_probes_of_a_stored_index_are_exact(spark, sf_small, tmp_path):
    index = str(tmp_path / "index")
    retrieval.build_index(retrieval.points_table(spark, sf_small), index)
    exact = sorted((r.question_id, r.rank, r.point_id) for r in retrieval.knn_cosine(spark, sf_small).collect())
    full = sorted((r.question_id, r.rank, r.point_id) for r in retrieval.knn_approx(spark, sf_small, 10, n_probe=16, index=index).collect())
    assert full == exact


def test_long_vectors_are_scaled_in_one_pass(spark):
    """The norm is worked out once, not once per value."""
    start = time.monotonic()
    vectors = spark.range(1, 3).select(F.transform(F.sequence(F.lit(1), F.lit(30_000)), lambda x: x % 2 * F.col("id")).alias("v"))
    rows = vectors.select(unit("v").alias("u")).select(F.array_distinct("u").alias("u")).collect()
    assert all(np.allclose(r.u, [15_000**-0.5, 0]) for r in rows)
    assert time.monotonic() - start < 20
