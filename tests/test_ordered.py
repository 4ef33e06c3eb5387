"""Running figures over many ranges against plain loops; one made-up key holds most rows."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import squash
from quarry.operators import speech, transcripts


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Small tables are dealt into several ranges too."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


@pytest.fixture(scope="module")
def samples(spark):
    rnd = random.Random(2)
    keys = [1, 2, None, 3] + [7] * 20
    rows = [(rnd.choice(keys), i, rnd.choice([None, rnd.random()]), rnd.random() < 0.6) for i in range(600)]
    return rows, spark.createDataFrame(rows, "key long, at int, x double, below boolean").repartition(5)


def _per_key(rows):
    ordered = sorted(rows, key=lambda r: (r[0] or 0, r[1]))
    return [list(group) for _, group in groupby(ordered, key=lambda r: r[0])]


SEGMENTS = "segment_id long, media_id long, seq int, t0 double, t1 double, text string, no_speech_prob double"


def test_overlap_is_removed_across_ranges(spark):
    """Made-up speech in few words, so that most segments repeat some; media 1 spans all ranges."""
    rnd = random.Random(9)
    rows = []
    for i in range(900):
        text = rnd.choice(["", " a ", None, *[" ".join(rnd.choice("aab") for _ in range(rnd.randint(1, 15))) for _ in range(9)]])
        rows.append((i, rnd.choice([1] * 9 + [2]), rnd.randint(0, 300), float(i), i + 1.0, text, rnd.choice([None, 0.75, 0.8, 0.1])))
    scripts = {}
    for segment_id, media, seq, *_, text, silence in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        said = scripts.setdefault(media, [[], 0])
        words = (text or "").split()
        if (silence or 0) > 0.75:
            continue
        n = max((n for n in range(min(12, len(words), len(said[0])) + 1) if n == 0 or said[0][-n:] == words[:n]), default=0)
        said[0] += words[n:]
        said[1] += len(words) > n
    df = spark.createDataFrame(rows + rows[:50], SEGMENTS).repartition(4)
    got = transcripts.stitch_segments(df).collect()
    assert {r.media_id: (r.script, r.segments_used) for r in got} == {m: (" ".join(words), used) for m, (words, used) in scripts.items()}
    assert speech.kept_pieces(df).where(squash(F.col("piece")) == "").count() == 0


def test_a_task_reads_few_segments_at_a_time(spark, monkeypatch):
    """However long a recording is, and with the same text as when it is read in one go."""
    rows = [(i, 1, i, float(i), i + 1.0, f"w{i} w{i + 1} w{i + 2}", None) for i in range(300)]
    df = spark.createDataFrame(rows, SEGMENTS)
    sizes, entries = [], speech._entries
    monkeypatch.setattr(speech, "RANGE_BITS", 4)
    monkeypatch.setattr(speech, "_entries", lambda ranged: sizes.extend(r["count"] for r in ranged.groupBy("_range").count().collect()) or entries(ranged))
    assert transcripts.stitch_segments(df).first().script == " ".join(f"w{i}" for i in range(302))
    assert sum(sizes) == 300 and max(sizes) <= 16


def test_cues_follow_the_ranges_kept(spark):
    """Worked by hand: 10 to 20 s and 15 to 200 s of the video are played one after the other."""
    rows = [(1, 5, 0, 0.0, 9.0, "cut", 0.0), (2, 5, 1, 12.0, 18.0, " both ", None), (3, 5, 2, 190.0, 900.0, "end", 0.9), (4, 5, 3, 18.0, 16.0, "backwards", 0.0), (5, 5, 4, 15.0, 16.0, None, 0.0), (6, 6, 0, 0.0, 1.0, "no plan", 0.0)]
    ranges = spark.createDataFrame([(5, 0, 10.0, 20.0), (5, 1, 15.0, 200.0)], "media_id long, range_no int, t0 double, t1 double")
    got = transcripts.retimed_cues(spark.createDataFrame(rows + rows[1:2], SEGMENTS), ranges)
    assert {tuple(r) for r in got.collect()} == {(5, 1, 2.0, 8.0, "both"), (5, 2, 10.0, 13.0, "both"), (5, 3, 185.0, 195.0, "end")}


def test_sentences_share_the_track(spark):
    scripts = spark.createDataFrame([(1, "One. Two!\nOne."), (2, ""), (3, "x"), (4, "x")], "media_id long, script string")
    durations = spark.createDataFrame([(1, 6.0), (2, 5.0), (3, None), (4, 0.0)], "media_id long, duration double")
    got = transcripts.spread_sentences(scripts, durations).collect()
    assert {tuple(r) for r in got} == {(1, 1, 0.0, 2.0, "One."), (1, 2, 2.0, 4.0, "Two!"), (1, 3, 4.0, 6.0, "One.")}
