"""Vector search against plain comparison of all pairs, over several blocks and groups."""

import numpy as np
import pyarrow as pa
import pytest

from quarry.operators import knn


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(knn, "BLOCK", 40)
    monkeypatch.setattr(knn, "GROUP", 7)


def _table(spark, vectors, prefix, columns):
    payload = lambda i: {"team": "ab"[i % 2]} if i % 3 else None
    rows = [(f"{prefix}{i:03d}", v.tolist(), payload(i)) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, f"{columns[0]} string, {columns[1]} array<float>, {columns[2]} map<string,string>").repartition(3)


@pytest.mark.parametrize("metric", ["cosine", "l2"])
@pytest.mark.parametrize("filtered", [False, True])
def test_search_equals_comparison_of_all_pairs(spark, metric, filtered):
    rnd = np.random.default_rng(3)
    points, queries = rnd.standard_normal((150, 5)).astype(np.float32), rnd.standard_normal((20, 5)).astype(np.float32)
    points[100:] = points[0]  # many equal scores
    points[50] = 0
    held = _table(spark, points, "p", ("point_id", "embedding", "payload"))
    asked = _table(spark, queries, "q", ("question_id", "query_vec", "filter"))
    options = {"point_payload": "payload", "query_filter": "filter"} if filtered else {}
    got = {}
    for r in knn.search(held, asked, 9, metric=metric, **options).collect():
        got[r.question_id, r["rank"]] = (r.point_id, pytest.approx(r.score, abs=1e-9))

    want = {}
    for j, q in enumerate(queries.astype(float)):
        scores = []
        for i, p in enumerate(points.astype(float)):
            if filtered and j % 3 and not (i % 3 and i % 2 == j % 2):
                continue
            if metric == "l2":
                scores.append((((p - q) ** 2).sum(), f"p{i:03d}"))
            elif p.any():
                scores.append((-(p @ q) / np.linalg.norm(p) / np.linalg.norm(q), f"p{i:03d}"))
        # Equal vectors tie exactly, so ids decide among them.
        best = sorted((round(s, 12), name) for s, name in scores)[:9]
        want |= {(f"q{j:03d}", rank): (name, s if metric == "l2" else -s) for rank, (s, name) in enumerate(best, 1)}
    assert want == got


def test_search_of_nothing(spark):
    held = _table(spark, np.zeros((1, 5), np.float32), "p", ("point_id", "embedding", "payload"))
    asked = _table(spark, np.ones((2, 5), np.float32), "q", ("question_id", "query_vec", "filter"))
    assert knn.search(held, asked, 3).count() == 0  # a zero vector has no direction
    assert knn.search(held.limit(0), asked, 3).count() == knn.search(held, asked.limit(0), 3).count() == 0


def test_only_so_many_copies_are_scored():
    """Of points with the same vector no more than k can be among the best k: those with the first ids."""
    points = np.ones((5000, 8), np.float32)
    points[7] = 2
    assert knn._few_copies(points, 3).tolist() == [0, 1, 2, 7]
    query, point, score = knn._nearest(points, np.ones((2, 8), np.float32), 3, "l2", None)
    assert query.tolist() == [0, 0, 0, 1, 1, 1] and point.tolist() == [0, 1, 2] * 2 and not score.any()


def test_close_scores_are_told_apart():
    """Vectors that differ by less than single precision holds still rank by their exact scores."""
    points = np.ones((6000, 4))
    points[:, 0] += np.random.default_rng(1).permutation(6000) * 1e-10
    for metric in ("cosine", "l2"):
        _, point, _ = knn._nearest(points, np.array([[2.0, 1, 1, 1]]), 5, metric, None)
        assert point.tolist() == np.argsort(-points[:, 0])[:5].tolist()


@pytest.mark.parametrize("metric", ["cosine", "l2"])
def test_queries_that_find_nothing_in_a_tile_keep_their_places(monkeypatch, metric):
    monkeypatch.setattr(knn, "ROWS", 7)
    monkeypatch.setattr(knn, "COLUMNS", 16)
    rnd = np.random.default_rng(5)
    points, queries = rnd.standard_normal((500, 6)), rnd.standard_normal((30, 6))
    scores = queries @ points.T / np.linalg.norm(points, axis=1) if metric == "cosine" else -((queries[:, None] - points) ** 2).sum(axis=2)
    query, point, _ = knn._nearest(points, queries, 4, metric, None)
    assert query.tolist() == np.repeat(np.arange(30), 4).tolist()
    assert point.reshape(30, 4).tolist() == np.argsort(-scores, axis=1)[:, :4].tolist()


def test_payloads_are_read_once_for_all_filters(monkeypatch):
    payloads = [{"team": "a"}, {"team": "b", "lang": "en"}, None, {"team": "a", "lang": "en"}, {"team": None}]
    column = pa.array([p and list(p.items()) for p in payloads], pa.map_(pa.string(), pa.string()))
    read, lookup = [], knn.pc.map_lookup
    monkeypatch.setattr(knn.pc, "map_lookup", lambda held, key, which: read.append(key.as_py()) or lookup(held, key, which))
    matching = knn._matching(pa.table({"payload": pa.chunked_array([column])}))
    found = [matching(frozenset(f.items())).tolist() for f in ({}, {"team": "a"}, {"team": "a", "lang": "en"}, {"team": "c"}, {"team": None})]
    assert found == [[0, 1, 2, 3, 4], [0, 3], [3], [], [2, 4]]
    assert sorted(read) == ["lang", "team"]


def test_cells_give_tasks_without_more_groups(monkeypatch):
    """Every group of queries takes a copy of the points."""
    monkeypatch.setattr(knn, "WORTH", 10)
    assert knn._deal(40, 1, 7, cores=8) == (1, 24)
    assert knn._deal(40, 16, 7, cores=8) == (1, 2)
    assert knn._deal(400, 16, 70, cores=8) == (10, 10)
