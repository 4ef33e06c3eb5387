"""Tracker jobs checked against plain-Python versions of the same rules."""

import json
import os
import re

import pandas as pd
import pytest

from quarry.functions.pyhelpers import description_text
from quarry.plans import tickets


def _ac(desc: str) -> str:
    m = re.search(r"\b(?:acceptance\s*criteria|ac)[:\s]+", desc, re.I)
    return desc[m.end():].strip() if m else ""


def _key(url):
    if url is None:
        return None
    m = re.search(r"/([A-Z0-9]+-\d+)(?=[/?#]|$)", url)
    return m.group(1) if m else None


def _issues(raw: pd.DataFrame) -> dict:
    out = {}
    for r in raw.itertuples():
        if r.http_status != 200:
            continue
        try:
            p = json.loads(r.payload)
        except ValueError:
            continue
        if not isinstance(p, dict) or not isinstance(p.get("fields"), dict):
            continue
        f = p["fields"]
        desc = description_text(r.payload)
        out[r.ticket_id] = {
            "key": p.get("key"),
            "title": f.get("summary") or "",
            "description": desc,
            "acceptance_criteria": _ac(desc),
            "status": (f.get("status") or {}).get("name"),
            "assignee": (f.get("assignee") or {}).get("displayName"),
            "reporter": (f.get("reporter") or {}).get("displayName"),
        }
    return out


@pytest.fixture(scope="module")
def raw(sf_small):
    return pd.read_parquet(os.path.join(sf_small, "tickets.parquet"))


def test_flatten_tickets_matches_python(spark, sf_small, raw):
    got = {r["ticket_id"]: r.asDict() for r in tickets.flatten_tickets(spark, sf_small).collect()}
    want = _issues(raw)
    assert set(got) == set(want)
    for tid, row in want.items():
        for col, val in row.items():
            assert got[tid][col] == val, (tid, col)


def test_url_keys_matches_python(spark, sf_small, raw):
    got = {r["ticket_id"]: (r["issue_key"], r["clean_url"]) for r in tickets.url_keys(spark, sf_small).collect()}
    assert len(got) == len(raw)
    for r in raw.itertuples():
        clean = None if r.issue_url is None else r.issue_url.split("?", 1)[0]
        assert got[r.ticket_id] == (_key(r.issue_url), clean)


def test_ticket_documents_latest_fetch(spark, sf_small, raw):
    docs = tickets.ticket_documents(spark, sf_small).toPandas()
    assert docs["source"].is_unique
    assert (docs.groupby("key").size() == 4).all()
    issues = _issues(raw)
    fetched = raw.set_index("ticket_id")["fetched_at"]
    latest = {}
    for tid, row in issues.items():
        cur = latest.get(row["key"])
        if cur is None or (fetched[tid], tid) > (fetched[cur], cur):
            latest[row["key"]] = tid
    assert set(docs["key"]) == set(latest)
    summ = docs[docs.section == "summary"].set_index("key")["text"]
    for key, tid in latest.items():
        row = issues[tid]
        assert summ[key] == (
            f"[{key}] {row['title']}\nStatus: {row['status'] or 'Unknown'}\n"
            f"Assignee: {row['assignee'] or 'Unassigned'}\nReporter: {row['reporter'] or 'Unknown'}"
        )


def test_marker_spellings(spark):
    # Made-up descriptions for the test.
    df = spark.createDataFrame(
        [(1, "Intro\nAcceptance  Criteria:\n- one"), (2, "back to it\nAC: two"), (3, "access only"), (4, "x\nac\n\nthree ")],
        "id int, d string",
    )
    from quarry.operators.tickets import acceptance_criteria

    got = dict(df.select("id", acceptance_criteria("d").alias("a")).collect())
    assert got == {1: "- one", 2: "two", 3: "", 4: "three"}


def test_ticket_context_finds_own_summary(spark, sf_small):
    rows = tickets.ticket_context(spark, sf_small).collect()
    assert len({r.key for r in rows}) == len(rows)
    for r in rows:
        assert 1 <= len(r.sources) <= 5
        assert [s.rank for s in r.sources] == list(range(1, len(r.sources) + 1))
        assert any(s.source.startswith(f"jira://{r.key}#") for s in r.sources)
