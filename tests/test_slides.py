"""Minutes and slides of made-up talks."""

from uuid import NAMESPACE_URL, uuid5

import pytest

from quarry.plans import slides


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = tmp_path_factory.mktemp("talks")
    said = [
        (1, 7, 0, 0.0, 5.0, "welcome to the talk", 0.0),
        (2, 7, 1, 10.0, 20.0, "the talk is about fish", None),
        (2, 7, 1, 10.0, 20.0, "the talk is about fish", None),
        (3, 7, 2, 61.0, 70.0, "about fish they swim", 0.1),
        (4, 7, 3, 65.0, 66.0, "hum", 0.9),
        (5, 7, 4, float("nan"), 1.0, "lost in time", 0.0),
        (6, 8, 0, 3.0, 4.0, "no slides here", 0.0),
    ]
    words = lambda frame, t, *lines: [(frame, t, i, j, word) for i, line in enumerate(lines) for j, word in enumerate(line.split())]
    shown = words(1, 5.0, "All about fish", "an overview") + words(2, 6.0, "All about fish", "an overvlew") + words(3, 7.0, " ") + words(4, 60.0, "How they swim") + words(5, 90.0, "All about fish", "an overview")
    tokens = [(n, 7, frame, t, line, word, text) for n, (frame, t, line, word, text) in enumerate(shown)] + [(99, 7, 4, 60.0, 1, 0, None)]
    spark.createDataFrame(said, "segment_id long, media_id long, seq int, t0 double, t1 double, text string, no_speech_prob double").write.parquet(f"{out}/transcript_segments.parquet")
    spark.createDataFrame(tokens, "token_id long, media_id long, frame_no int, t double, line_no int, word_no int, text string").write.parquet(f"{out}/ocr_tokens.parquet")
    return str(out)


def test_speech_is_indexed_by_minute(spark, folder, tmp_path):
    for _ in range(2):  # a repeated run changes nothing
        got = {r.point_id: r for r in slides.index_recordings(spark, folder, f"{tmp_path}/points").collect()}
        want = {("media/7", 0): (0.0, 20.0, "welcome to the talk is about fish"), ("media/7", 1): (61.0, 70.0, "they swim"), ("media/8", 0): (3.0, 4.0, "no slides here")}
        assert {i: (r.t0, r.t1, r.text) for i, r in got.items()} == {str(uuid5(NAMESPACE_URL, f"{s}::{c}")): row for (s, c), row in want.items()}
        assert {len(r.embedding) for r in got.values()} == {64}


def test_slides_get_what_was_said(spark, folder):
    got = {tuple(r) for r in slides.slide_notes(spark, folder).collect()}
    overview = "All about fish\nan overview"
    assert got == {
        (7, 1, 5.0, overview, "welcome to the talk is about fish lost in time"),  # without a time: the first slide
        (7, 2, 60.0, "How they swim", "they swim"),
        (7, 3, 90.0, overview, ""),
    }
