"""Media plans from made-up probes, detector logs, screen text and speech; results worked by hand."""

import json
from datetime import datetime

import pytest

from quarry.plans import media, transcripts

AT = [datetime(2026, 3, d) for d in range(1, 3)]
VIDEO = {"codec_type": "video", "width": 1920, "height": 1080, "r_frame_rate": "25/1"}


def _probe(duration, *streams, size=None):
    return json.dumps({"streams": streams, "format": {k: str(v) for k, v in (("duration", duration), ("size", size)) if v is not None}})


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = tmp_path_factory.mktemp("media")
    save = lambda name, rows, schema: spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{out}/{name}.parquet")
    audio = {"codec_type": "audio", "sample_rate": "48000", "channels": 1}
    save("media_probes", [
        (1, 1, "video", AT[0], None, _probe(99, VIDEO)),
        (2, 1, "video", AT[1], " Video ", _probe("10.005", VIDEO, audio, size=1572864)),
        (3, 1, "voice", AT[0], None, _probe(8, audio)),
        (4, 1, "thumbnail", AT[0], None, _probe(None)),
        (5, 1, "hook", AT[0], None, _probe(3)),
        (6, 1, "tail", AT[0], None, _probe(2)),
        (7, 1, "music", AT[0], None, _probe(4)),
        (8, 2, "video", AT[0], None, _probe(5, {**VIDEO, "r_frame_rate": "90000/1"})),
        (9, 2, "voice", AT[0], None, _probe("4.95")),
        (10, 3, "video", AT[0], "cut_audio", _probe(5, {**VIDEO, "r_frame_rate": "0/0"})),
        (11, 3, "voice", AT[0], None, _probe(7)),
    ], "probe_id long, media_id long, role string, probed_at timestamp, cut_mode string, probe string")
    save("detector_lines", [(1, 1, 0, "silence_start: 2"), (2, 1, 1, "silence_end: 4 | silence_duration: 2"), (3, 2, 0, "black_start:0 black_end:5 black_duration:5")], "line_id long, media_id long, line_no int, line string")
    box = [0, 0, 10, 10]
    save("ocr_tokens", [
        (1, 1, 1, 0.0, 1, 2, "wonderful world", box), (2, 1, 1, 0.0, 1, 1, "Hello", box), (3, 1, 1, 0.0, 2, 1, "short", box),
        (4, 1, 2, 0.6, 1, 1, "Hello wonderfu1 world", box), (5, 1, 2, 0.6, 2, 1, "PASSPORT: AB12", [1, 2, 3, 4]),
        (6, 1, 3, 1.3, 1, 2, "=", [5, 5, 5, 5]), (7, 1, 3, 1.3, 1, 1, "Password", [2, 8, 4, 6]), (8, 1, 3, 1.3, 1, 3, "hunter2", [20, 5, 1, 1]),
        (9, 2, 1, 0.0, 1, 1, "EMPID1234567890", box), (10, 2, 1, 0.0, 2, 1, "a@b.co", box), (11, 2, 1, 0.0, 3, 1, None, box),
    ], "token_id long, media_id long, frame_no int, t double, line_no int, word_no int, text string, bbox array<int>")
    save("transcript_segments", [(5, 1, 1.0, 2.0, "mail a@b.co")] * 2 + [(6, 1, 2.0, 3.0, None)], "segment_id long, media_id long, t0 double, t1 double, text string")
    return str(out)


def test_properties(spark, folder):
    got = {r.probe_id: tuple(r)[2:] for r in media.media_properties(spark, folder).collect()}
    assert len(got) == 11 and got[2] == (1920, 1080, 25.0, True, 48000, "mono", 10.01, 1.5, None)
    assert got[8] == (1920, 1080, 30.0, False, 44100, "stereo", 5.0, None, None) and got[10][2] == 30.0
    assert got[3] == (None,) * 8 + ("no video stream",)


def test_tracks_are_aligned(spark, folder):
    got = {r.media_id: (r.mode, r.video_out, r.audio_out, r.final_s, r.keep_video, pytest.approx(r.stretch)) for r in media.align_tracks(spark, folder).collect()}
    assert got == {1: ("video", 8.0, 8.0, 8.0, False, 10.005 / 8), 2: ("none", 5.0, 4.95, 5.0, True, 1.0), 3: ("cut_audio", 5.0, 5.0, 5.0, False, 5 / 7)}


def test_timeline(spark, folder):
    got = {r.part: (pytest.approx(r.start), pytest.approx(r.duration), r.loops) for r in media.assemble_timeline(spark, folder).where("media_id = 1").collect()}
    assert got == {
        "thumbnail": (0, 0.04, None), "hook": (0.04, 3, None), "disclaimer": (3.04, 5, None), "main": (8.04, 10.005, None),
        "tail": (18.045, 2, None), "music": (0, 18.045, 5),
    }


def test_ranges_to_keep(spark, folder):
    """Nothing is left of media 2, so its first two seconds stay."""
    assert {tuple(r) for r in media.trim_plan(spark, folder).collect()} == {(1, 0, 0.0, 1.9), (1, 1, 4.1, 10.005), (2, 0, 0.0, 2.0)}


def test_screen_text(spark, folder):
    flagged = {r.token_id: r.rules for r in transcripts.flag_sensitive_tokens(spark, folder).collect()}
    assert flagged == {5: ["id"], 9: ["id", "phone"]}
    blurs = {tuple(r)[:4] for r in transcripts.blur_plan(spark, folder).collect()}
    assert blurs == {(1, 0.0, 5, 0.6), (1, 0.6, 5, 0.6), (2, 0.0, 9, 0.0)}
    outline = {tuple(r) for r in transcripts.ocr_outline(spark, folder).collect()}
    assert outline == {(1, 1, "Hello wonderful world"), (1, 2, "PASSPORT: AB12"), (1, 3, "Password = hunter2"), (2, 1, "EMPID1234567890")}


def test_redaction(spark, folder):
    rows = transcripts.media_redaction_plan(spark, folder).where("media_id = 1").collect()
    assert len(rows) == 5 and {(r.track, r.op, r.t0, r.t1, str(r.bbox), str(r.rules), r.ref_id) for r in rows} == {
        ("audio", "denoise", 0.0, 10.005, "None", "[]", 2), ("audio", "declick", 0.0, 10.005, "None", "[]", 2),
        ("audio", "bleep", 1.0, 2.0, "None", "['email']", 5), ("transcript", "redact_transcript", 1.0, 2.0, "None", "['email']", 5),
        ("video", "blur", 1.3, 1.3, "[2, 5, 19, 9]", "['password']", 6),
    }


def test_slow_calls(spark, tmp_path):
    rows = [(1, "f", 2.5, 1.0, None, "ok"), (1, "f", 2.5, 1.0, None, "ok"), (2, "f", 1.9999, 1.0, 1, "ok"), (3, "g", 2.0, 4.0, 4, "error")]
    df = spark.createDataFrame(rows, "call_id long, func string, wall_s double, cpu_s double, cores int, status string")
    df.selectExpr("*", "'t' tag", "10.0D rss_before_mb", "12.504D rss_after_mb", "timestamp '2026-03-01' started_at", "timestamp '2026-03-01' logged_at").write.parquet(f"{tmp_path}/call_records.parquet")
    got = {tuple(r) for r in media.call_metrics(spark, str(tmp_path)).collect()}
    assert got == {(1, "f", "t", "ok", "INFO", 2500, 40.0, 10.0, 12.5, 2.5), (3, "g", "t", "error", "ERROR", 2000, 50.0, 10.0, 12.5, 2.5)}
