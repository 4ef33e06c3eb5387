"""Jobs on stored web searches, on small made-up tables."""

import json
from datetime import datetime

import pytest

from quarry.operators import searches as ops
from quarry.plans import searches

AT = [datetime(2026, 3, d) for d in range(1, 10)]
VEC = [1.0] + [0.0] * 63
LOG = "search_id long, question_id long, searched_at timestamp, query string, keywords array<string>, http_status int, response string"


def _results(*texts):
    return json.dumps({"query": "q", "results": [{"title": f"T{i}", "url": f"http://x/{i}", "content": t} for i, t in enumerate(texts)]})


def _organic(asked, *entries):
    return json.dumps({"search_parameters": {"q": asked}, "organic_results": list(entries)})


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = tmp_path_factory.mktemp("searches")
    save = lambda name, rows, schema: spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{out}/{name}.parquet")
    save("web_searches", [
        (1, 1, AT[0], "How tall is the tower?", None, 200, _results("An old answer.")),
        (2, 1, AT[2], "how TALL is the tower", None, 200, _results("The tower is 90 m tall. It is red.", None, "", "More.", "Even more.")),
        (3, 1, AT[3], "How tall is the tower?", None, 500, _results("An error.")),
        (4, 1, AT[4], "How tall is the tower?", None, 200, '{"results": []}'),
        (5, None, AT[5], "Deep  sea cables", ["Fibre", " ", None, "repair ship"], 200, _organic("x", {"title": "Cables", "link": "https://v.test/watch?v=ABCDEFGHIJK&t=1", "snippet": "They lie deep."}, {"link": "http://youtu.be/abcdefghijk?v=short"}, "odd")),
        (6, None, AT[1], "sea cables DEEP", ["fibre"], 200, _organic("x", {"title": "Ships", "link": "https://v.test/?a=1&v=ABCDEFGHIJK"}, {"link": "https://v.test/watch?v=ABCDEFGHIJK"}, {"link": 7})),
        (7, None, AT[1], "broken", None, 200, '{"organic_results": ['),
        (8, None, AT[1], "list", None, 200, "[]"),
    ], LOG)
    asked = [(1, "How tall is the tower?", True, VEC), (2, "Is the tower tall?  ", True, VEC), (3, "Who sings tonight?", True, VEC), (4, "How tall is the tower?", False, VEC)]
    save("questions", [(i, AT[0], "u", q, None, None, None, web, v) for i, q, web, v in asked], "question_id long, asked_at timestamp, user_ref string, query string, k int, only_ext string, filters string, web_fallback boolean, query_vec array<float>")
    save("point_writes", [(1, 1, "p", "s", 0, "", "far off", [-x for x in VEC], None)], "write_id long, batch_id long, point_id string, source string, chunk int, ext string, text string, embedding array<float>, meta string")
    save("corpus_files", [(1, "serp_cache/a.json", AT[0], 1, _organic("night trains").encode())], "file_id long, path string, modified_at timestamp, size_bytes long, content binary")
    return str(out)


def test_weak_questions_are_answered_from_the_search_that_asked_the_same(spark, folder):
    got = {r.question_id: r for r in searches.web_fallback_answers(spark, folder).collect()}
    assert set(got) == {1, 2, 3}  # every question routed to the web, and no other
    for i in (1, 2):
        assert got[i].answer == "T0\nThe tower is 90 m tall." and not got[i].abstained
        assert [tuple(s) for s in got[i].sources] == [("T0", "http://x/0"), ("T1", "http://x/1"), ("T2", "http://x/2")]
    assert got[1].score == pytest.approx(1) and got[2].score < 1
    assert got[3].abstained and got[3].sources == [] and got[3].answer == searches.context.ABSTAIN


def test_matches_equal_comparison_of_all_pairs(spark):
    import math
    import random

    rnd = random.Random(4)
    pick = lambda: sorted({rnd.choice("abcdefghijklmnop") if rnd.random() < 0.6 else "the" for _ in range(rnd.randint(1, 6))})
    held, asked = [list(t) for t in {tuple(pick()) for _ in range(60)}], [list(t) for t in {tuple(pick() + ["zz"] * (i % 2)) for i in range(40)}]
    df = lambda sets: spark.createDataFrame([(s,) for s in sets], "terms array<string>")
    weight = lambda w: math.log(1 + len(held) / n) if (n := sum(w in s for s in held)) else math.log(1 + len(held))
    want = {}
    for q in asked:
        score = lambda s: sum(map(weight, set(q) & set(s))) / sum(map(weight, set(q) | set(s)))
        best = max(map(score, held))
        if best >= 0.5:
            want[tuple(q)] = pytest.approx(best)
    assert {tuple(r.terms): r.score for r in ops.best_matches(df(asked), df(held)).collect()} == want


def test_one_rare_word_can_decide_a_match(spark):
    """A single shared word is enough if it weighs half of both sets; common words alone are not."""
    held = [["alpha", "the"], ["beta", "the"], *[[f"w{i}", "of", "the"] for i in range(30)]]
    df = lambda sets: spark.createDataFrame([(s,) for s in sets], "terms array<string>")
    got = ops.best_matches(df([["alpha"], ["of", "the"], ["beta", "the"], ["none"]]), df(held)).collect()
    assert {tuple(r.terms): r.found for r in got} == {("alpha",): ["alpha", "the"], ("beta", "the"): ["beta", "the"]}


def test_one_draft_per_topic_holds_all_keywords(spark, folder):
    got = {r.topic: r for r in searches.blog_drafts(spark, folder).collect()}
    assert set(got) == {"sea cables DEEP", "night trains"}
    draft = got["sea cables DEEP"]
    assert draft.searches == 2 and draft.keywords == ["Fibre", "repair ship"]
    assert draft.draft == "# sea cables DEEP\n\nShips\n\n## Cables\n\nThey lie deep.\n\nSEO Keyword: Fibre\n\nSEO Keyword: repair ship"


def test_videos_are_listed_once_with_their_first_link(spark, folder):
    got = {tuple(r) for r in searches.video_queue(spark, folder).collect()}
    assert got == {("ABCDEFGHIJK", "https://v.test/?a=1&v=ABCDEFGHIJK", 2, AT[1]), ("abcdefghijk", "http://youtu.be/abcdefghijk?v=short", 1, AT[5])}
