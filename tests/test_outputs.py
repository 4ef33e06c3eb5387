"""Jobs that also write files or tables: small made-up inputs, outputs read back."""

import json

import pytest

from quarry.operators.collection import pick_per_key
from quarry.plans import media, transcripts


def _save(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def speech(spark, tmp_path_factory):
    rows = [
        (1, 7, 0, 0.0, 1.5, "we start here .", 0.1),
        (2, 7, 1, 1.5, 3.25, "start here . and go on", None),
        (2, 7, 1, 1.5, 3.25, "start here . and go on", None),
        (3, 7, 2, 3.5, 4.0, "hum", 0.9),
        (4, 8, 0, -1.0, 3600.0, "  ", 0.0),
        (5, 8, 1, 3661.0, 3662.0, None, 0.0),
    ]
    df = spark.createDataFrame(rows, "segment_id long, media_id long, seq int, t0 double, t1 double, text string, no_speech_prob double")
    return _save(df, tmp_path_factory.mktemp("speech"), "transcript_segments")


def test_scripts_are_written_per_media(spark, speech, tmp_path):
    got = transcripts.local_video_script(spark, speech, str(tmp_path)).collect()
    want = {7: ("we start here.\nand go on", 2), 8: ("", 0)}
    assert {r.media_id: (r.script, r.segments_used) for r in got} == want
    records = [json.loads(r.value) for r in spark.read.text(f"{tmp_path}/records").collect()]
    assert {r["media_id"]: (r["script"], r["segments_used"]) for r in records} == want


def test_subtitles_are_one_file_per_media(spark, speech, tmp_path):
    transcripts.subtitle_cues(spark, speech, str(tmp_path))
    written = list((tmp_path / "srt").glob("media_id=*/*.txt"))
    assert [f.parent.name for f in written] == ["media_id=7"]
    assert written[0].read_text() == (
        "1\n00:00:00,000 --> 00:00:01,500\nwe start here .\n\n"
        "2\n00:00:01,500 --> 00:00:03,250\nstart here . and go on\n\n"
        "3\n00:00:03,500 --> 00:00:04,000\nhum\n\n"
    )


def test_captions_are_written_per_conversation(spark, tmp_path):
    # Made-up chat turns.
    rows = [(1, 2, "user", "b !"), (1, 1, "user", "a"), (1, 2, "user", "b !"), (2, 1, "user", None)]
    folder = _save(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), tmp_path, "conversations")
    got = transcripts.caption_script(spark, folder, f"{tmp_path}/out").collect()
    assert {r.conv_id: r.script for r in got} == {1: "a b!\nb!", 2: ""}
    assert spark.read.json(f"{tmp_path}/out/records").count() == 2


def test_short_videos_are_listed(spark, sf_small, tmp_path):
    times = media.sample_times(spark, sf_small, f"{tmp_path}/rejects")
    rejected = spark.read.parquet(f"{tmp_path}/rejects")
    assert {r.reason for r in rejected.collect()} <= {"end_at must be greater than start_at"}
    assert times.join(rejected, "media_id").count() == 0


WRITE = "write_id long, batch_id long, point_id string, source string, chunk int, ext string, text string, embedding array<float>"


def test_latest_version_reads_only_wanted_columns(spark, tmp_path):
    rows = [("a", 1, "x"), ("a", 2, None), ("b", 1, "y")]
    folder = _save(spark.createDataFrame(rows, "path string, at int, content string"), tmp_path, "versions")
    latest = pick_per_key(spark.read.parquet(f"{folder}/versions.parquet"), "path", ["at"])
    assert {tuple(r) for r in latest.select("path", "at", "content").collect()} == {("a", 2, None), ("b", 1, "y")}
    plan = latest.select("path")._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema")[1]
