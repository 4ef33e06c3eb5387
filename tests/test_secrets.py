"""Exposed secrets, source usage and ticket plans on small tables.  All keys, passwords and texts are made up for the test."""

import hashlib
import json
from datetime import datetime

import pytest

from quarry.plans import retrieval, secrets, tickets

AT = [datetime(2026, 3, d) for d in range(1, 6)]
KEY, CLOUD = "sk-" + "a1B2" * 4, "AKIA" + "Z9" * 8


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = tmp_path_factory.mktemp("secrets")
    save = lambda name, rows, schema: spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{out}/{name}.parquet")
    save("corpus_files", [
        (1, "a.md", AT[0], 1, f"old {KEY}, {KEY}\xff".encode("latin-1")),
        (2, "a.md", AT[1], 1, f"new {KEY}".encode()),
        (3, "b.md", AT[1], 1, b"PassWord =\xc2\xa0'hunter2' token=abc<br> token = \n\"abc\""),
        (4, "c.md", AT[1], 1, b""),
    ], "file_id long, path string, modified_at timestamp, size_bytes long, content binary")
    unit = lambda i: [float(j == i) for j in range(64)]
    save("point_writes", [
        (1, 1, "p1", "old", 0, "md", "tall tower", unit(0), None),
        (2, 2, "p1", "used", 0, "md", "tall tower", unit(0), None),
        (3, 2, "p2", "used", 1, "md", f"see {KEY}", [1.0, 0.1] + [0.0] * 62, None),
        (4, 2, "p3", "unused", 0, "md", None, unit(5), None),
        (5, 2, "p4", "refused", 0, "md", "no vector", None, None),
    ], "write_id long, batch_id long, point_id string, source string, chunk int, ext string, text string, embedding array<float>, meta string")
    save("questions", [(i, AT[i], "u", q, None, None, None, False, unit(0)) for i, q in enumerate(["tall tower?", "tall tower?", "  "])], "question_id long, asked_at timestamp, user_ref string, query string, k int, only_ext string, filters string, web_fallback boolean, query_vec array<float>")
    save("transcript_segments", [(1, 7, f"say {CLOUD}"), (1, 7, f"say {CLOUD}"), (2, 7, None)], "segment_id long, media_id long, text string")
    save("ocr_tokens", [(i, 7, 1, 0.0, 1, i, t, [0, 0, 1, 1]) for i, t in enumerate(["password", "=", "hunter2", None])] + [(9, 7, 2, 0.8, 1, 0, CLOUD, None)], "token_id long, media_id long, frame_no int, t double, line_no int, word_no int, text string, bbox array<int>")
    save("work_notes", [(1, f"{KEY}", ["x", None, "token=abc"], None), (2, None, None, [KEY + "x"])], "note_id long, title string, commands array<string>, links array<string>")
    issue = lambda key, title, text: json.dumps({"key": key, "fields": {"summary": title, "description": text}})
    save("tickets", [(1, AT[0], 200, issue("AB-1", "Old", "")), (2, AT[1], 200, issue("AB-1", "Paint the tower", "In red.")), (3, AT[1], 200, issue("AB-2", None, None)), (4, AT[1], 404, "{}")], "ticket_id long, fetched_at timestamp, http_status int, payload string")
    return str(out)


def test_secrets_are_found_in_every_store(spark, folder, tmp_path):
    got = {(r.rule, r.fingerprint): (r.stores, r.places) for r in secrets.exposed_secrets(spark, folder, str(tmp_path / "places")).collect()}
    assert got == {
        ("api_key", _sha(KEY)): (["corpus_files", "point_writes", "work_notes"], 3),
        ("api_key", _sha(KEY + "x")): (["work_notes"], 1),
        ("cloud_key", _sha(CLOUD)): (["ocr_tokens", "transcript_segments"], 2),
        ("password", _sha("hunter2")): (["corpus_files", "ocr_tokens"], 2),
        ("token", _sha("abc")): (["corpus_files", "work_notes"], 2),
    }
    places = {tuple(r) for r in spark.read.parquet(str(tmp_path / "places")).where("rule = 'password'").collect()}
    assert places == {("password", _sha("hunter2"), "corpus_files", "b.md"), ("password", _sha("hunter2"), "ocr_tokens", "7")}


def test_usage_lists_every_source_of_the_collection(spark, folder):
    got = {tuple(r) for r in retrieval.source_usage(spark, folder).collect()}
    assert got == {("used", 2, 2, 2, AT[1]), ("unused", 1, 0, 0, None)}


def test_each_issue_has_its_own_plan_document(spark, folder, tmp_path):
    got = {r.key: r for r in tickets.ticket_plans(spark, folder, out=str(tmp_path)).collect()}
    assert set(got) == {"AB-1", "AB-2"} and got["AB-1"].spec == "Paint the tower\n\nIn red." and got["AB-2"].spec == "\n\n"
    for key, r in got.items():
        nearest = r.sources[0].removeprefix("jira://").split("#")[0]
        assert len(set(r.sources)) == 5 and (r.plan_key, r.branch, r.path) == (nearest, f"auto/{nearest}", f"docs/jira/{nearest}-plan.md")
        lines = [f"# Plan for {nearest}", "", "## Spec", r.spec, "", "## Retrieved Context", *(f"- {s}" for s in r.sources), "", ""]
        assert r.content.startswith("\n".join(lines))
        [file] = (tmp_path / "documents" / f"key={key}").glob("*.txt")
        assert file.read_text() == r.content + "\n"


def test_a_plan_without_sources_is_named_task(spark):
    rows = spark.createDataFrame([("K-1", "T", "D", [])], "key string, title string, description string, sources array<string>")
    [r] = tickets.tk.plans(rows).collect()
    assert (r.plan_key, r.branch, r.path) == ("TASK", "auto/TASK", "docs/jira/TASK-plan.md")
    assert r.content.startswith("# Plan for TASK\n\n## Spec\nT\n\nD\n\n## Retrieved Context\n\n")
