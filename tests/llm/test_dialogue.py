"""Repair of conversations against a plain search for the cheapest edits."""

import hashlib
import random
import re
from heapq import heappop, heappush

import pytest

from quarry.llm import dialogue

SCHEMA = "conv_id long, turn long, role string, text string, blank string, at string"
SEEN = re.compile(r"[^\x20\x09-\x0D]")


def _expected(rows):
    """All figures of one conversation's ``turn, role, text``."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    faults, said = [], set()
    for _, role, text in rows:
        seen = SEEN.findall(text)
        faults.append("blank" if not seen else "duplicate" if (role, text) in said else "truncated" if seen[-1] not in ".!?" else "")
        said.add((role, text))
    turns = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, i, last, out = heappop(heap)
        if i == len(rows) and last in ("", "a"):
            digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
            return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, letters, digest)
        if (i, last) in done:
            continue
        done.add((i, last))
        role = "assistant" if last == "u" else "user"
        heappush(heap, (cost + 2, letters + "I", i, role[0], (*out, role + ":")))
        if i < len(rows):
            heappush(heap, (cost + 3, letters + "D", i + 1, last, out))
            if faults[i] in ("", "truncated"):
                _, own, text = rows[i]
                broken = faults[i] == "truncated"
                heappush(heap, (cost + 2 + broken, letters + "R", i + 1, role[0], (*out, f"{role}:{text}")))
                if own[:1] == role[0] or own[:1] == "s" and not last:
                    heappush(heap, (cost + broken, letters + "K", i + 1, own[:1], (*out, f"{own}:{text}")))


@pytest.fixture()
def many_ranges(spark):
    """Small tables are dealt into several ranges too."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


def test_audit_equals_search(spark, many_ranges):
    """Made-up conversations; one of them holds most rows and spans several ranges."""
    rnd = random.Random(3)
    rows = []
    for conv_id in [None, *range(40), *[7] * 60]:
        for turn in range(rnd.randint(1, 9)):
            turn = rnd.choice([turn, turn + 100 * rnd.randint(0, 9), None])
            role = rnd.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rnd.choice(["Yes.", "No", " \t", "", None, "Well, then!\n", f"{rnd.random()}?", f"é {rnd.random()}", "x" * 5000 + "."])
            rows += [(conv_id, turn, role, text, "extra", "extra")] * rnd.choice([1, 1, 1, 2])
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(None,), (3,), (3,), (1000,)], "conv_id long")
    found = {r[0]: tuple(r[1:]) for r in dialogue.audit_with_digests(turns, ids).collect()}
    by_id = {1000: []}
    for conv_id, *row in rows:
        by_id.setdefault(conv_id, []).append(row[:3])
    assert found == {conv_id: _expected(rows) for conv_id, rows in by_id.items()}


def test_open_ranges_take_over_earlier_costs():
    rnd = random.Random(8)
    for _ in range(300):
        rows = [(rnd.choice("suax"), rnd.random() < 0.1, rnd.random() < 0.3) for _ in range(rnd.randint(0, 12))]
        guess, true = (tuple(rnd.randint(0, 4) for _ in range(4)) for _ in range(2))
        direct = dialogue.start_costs(rows, true)
        assert dialogue.start_costs(rows, true, guess, dialogue.start_costs(rows, guess)) == direct
        assert direct == dialogue.backward(rows, true)[-1]


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert dialogue.audit_with_digests(empty).count() == 0
    assert dialogue.repaired(empty, dialogue.audit(empty)).count() == 0
