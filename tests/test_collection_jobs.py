"""Jobs on a small collection of points and the questions asked of it; results worked by hand."""

from datetime import datetime

import pytest

from quarry.plans import retrieval

AT = datetime(2026, 3, 1)


def _vec(x, y):
    return [float(x), float(y)] + [0.0] * 62


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = tmp_path_factory.mktemp("collection")
    title = '{"team": "x", "title": "Alpha"}'
    writes = [
        (1, 1, "a", "s1", 0, "md", "old alpha", _vec(0, 1), title),
        (2, 1, "a", "s1", 0, "MD", "new alpha", _vec(1, 0), title),
        (3, 1, "b", "s1", 1, "md", " beta ", _vec(3, 4), None),
        (4, 2, "c", "s2", 0, "txt", None, _vec(0, 2), '{"team": "y"}'),
        (5, 2, "d", "s2", 1, "txt", "", _vec(-1, 0), None),
        (6, 3, "a", "s1", 0, "md", "refused", [1.0], None),
        (7, 2, "e", "s1", 2, "MD", "gamma", _vec(0, 0), None),
    ]
    asked = [
        (1, "new alpha", None, "Md", '{"team": "x"}', False, _vec(1, 0)),
        (2, " \t", 3, None, "oops", True, _vec(0, 1)),
        (3, "who?", 11, "txt", None, False, _vec(-1, 0)),
        (4, "\u00a0where ", 1, "", "{}", True, _vec(0, -1)),
        (5, None, None, None, None, False, None),
    ]
    save = lambda name, rows, schema: spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{out}/{name}.parquet")
    save("point_writes", writes, "write_id long, batch_id long, point_id string, source string, chunk int, ext string, text string, embedding array<float>, meta string")
    save("questions", [(i, AT, "u", *rest) for i, *rest in asked], "question_id long, asked_at timestamp, user_ref string, query string, k int, only_ext string, filters string, web_fallback boolean, query_vec array<float>")
    return str(out)


def _ranked(df, value):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r.question_id, r["rank"])):
        found.setdefault(r.question_id, []).append((r["rank"], r.point_id, pytest.approx(r[value], abs=1e-7)))
    return found


def _hits(*pairs):
    return [(rank, *pair) for rank, pair in enumerate(pairs, 1)]


def test_questions_are_checked(spark, folder, tmp_path):
    got = {tuple(r) for r in retrieval.validate_queries(spark, folder, f"{tmp_path}/refused").collect()}
    assert got == {(1, "new alpha", 5, None), (2, "", 3, "blank_query"), (3, "who?", 11, "k_out_of_range"), (4, "where", 1, None), (5, "", 5, "blank_query")}
    assert {r.question_id for r in spark.read.parquet(f"{tmp_path}/refused").collect()} == {2, 3, 5}


def test_nearest_points(spark, folder):
    assert _ranked(retrieval.knn_cosine(spark, folder), "score") == {
        1: _hits(("a", 1), ("b", 0.6), ("c", 0), ("d", -1)), 2: _hits(("c", 1), ("b", 0.8), ("a", 0), ("d", 0)),
        3: _hits(("d", 1), ("c", 0), ("b", -0.6), ("a", -1)), 4: _hits(("a", 0), ("d", 0), ("b", -0.8), ("c", -1)),
    }
    assert _ranked(retrieval.knn_l2(spark, folder), "distance")[1] == _hits(("a", 0), ("e", 1), ("d", 4), ("c", 5), ("b", 20))
    filtered = _ranked(retrieval.filtered_search(spark, folder), "score")
    assert set(filtered) == {1, 3, 4} and filtered[1] == _hits(("a", 1)) and len(filtered[3]) == len(filtered[4]) == 4


def test_routes(spark, folder):
    assert {tuple(r) for r in retrieval.route_queries(spark, folder).collect()} == {(1, 5, 4, 1.0, "kb"), (4, 1, 1, 0.0, "web")}


def test_contexts_prompts_and_sources(spark, folder):
    contexts = {r.question_id: r.context for r in retrieval.budget_context(spark, folder).collect()}
    assert contexts == {1: "new alpha\n\nbeta", 2: "beta\n\nnew alpha", 3: "beta\n\nnew alpha", 4: "new alpha\n\nbeta"}
    prompts = {r.question_id: r.prompt for r in retrieval.render_prompts(spark, folder).collect()}
    assert prompts[4] == "System: Answer only from the context.\n\nContext:\nnew alpha\n\nbeta\n\nUser Question:\nwhere\n\nAnswer:"
    sources = {r.question_id: r.sources for r in retrieval.source_list(spark, folder).collect()}
    assert sources[1] == "Sources:\n- [a] Alpha (score=1.0000)\n- [b] s1 (score=0.6000)\n- [c] s2 (score=0.0000)\n- [d] s2 (score=-1.0000)"


def test_blended_ranks(spark, folder):
    ratios = {(r.question_id, r.point_id): r.ratio for r in retrieval.token_set_ratio(spark, folder).collect()}
    # "alpha new" and "beta" share one character in order.
    assert {p: ratios[1, p] for p in "abcd"} == {"a": 100, "b": pytest.approx(200 / 13), "c": 0, "d": 0}
    got = _ranked(retrieval.hybrid_rerank(spark, folder), "hybrid")
    assert got == {1: _hits(("a", 1), ("b", 0.36 + 0.8 / 13)), 3: _hits(("d", 0.6))}
