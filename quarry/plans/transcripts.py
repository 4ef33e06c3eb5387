"""Jobs over speech segments, conversations and screen text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import media, privacy, speech, transcripts
from quarry.plans.media import trim_plan
from quarry.session import new_work_dir
from quarry.sources.tables import read_table, staged


def _segments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "transcript_segments")


def _with_records(scripts: DataFrame, out: str) -> DataFrame:
    """Keep the scripts as a table and as JSON Lines records under ``out``."""
    scripts = staged(scripts, f"{out}/table")
    scripts.write.mode("overwrite").json(f"{out}/records")
    return scripts


def local_video_script(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each media's speech segments stitched into one readable script.

    One record per media is written under ``out`` (a new work folder if not given).
    """
    scripts = transcripts.stitch_segments(_segments(spark, folder))
    return _with_records(scripts, out or new_work_dir(spark, "scripts/media"))


def caption_script(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each conversation's caption fragments joined into a script with one sentence per line.

    One record per conversation is written under ``out`` (a new work folder if not given).
    """
    conv = read_table(spark, folder, "conversations")
    scripts = transcripts.join_captions(conv, "conv_id", ["turn", "role", "text"], "text")
    return _with_records(scripts, out or new_work_dir(spark, "scripts/captions"))


def subtitle_cues(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Numbered subtitle cues with SRT time stamps.

    One SRT file per media is written under ``out`` (a new work folder if not given).
    """
    out = out or new_work_dir(spark, "subtitles")
    cues = staged(transcripts.subtitle_cues(_segments(spark, folder)), f"{out}/table")
    transcripts.write_srt(cues, f"{out}/srt")
    return cues


def _with_srt(cues: DataFrame, out: str) -> DataFrame:
    """Keep cues as a table and as one SRT file per media under ``out``."""
    cues = staged(cues, f"{out}/table")
    transcripts.write_srt(cues.select(*transcripts.timed_cue()), f"{out}/srt")
    return cues


def trimmed_subtitles(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Subtitles for the version of each video without its silent and black parts.

    One SRT file per media is written under ``out`` (a new work folder if not given).
    """
    cues = transcripts.retimed_cues(_segments(spark, folder), trim_plan(spark, folder))
    return _with_srt(cues, out or new_work_dir(spark, "subtitles/trimmed"))


def narration_subtitles(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Subtitles for re-voiced videos: the script's sentences spread evenly over the voice track.

    One SRT file per media is written under ``out`` (a new work folder if not given).
    """
    voices = media.parsed(media.latest_probes(read_table(spark, folder, "media_probes")).where("role = 'voice'"))
    scripts = transcripts.stitch_segments(_segments(spark, folder))
    cues = transcripts.spread_sentences(scripts, voices.select("media_id", media.duration(F.col("p")).alias("duration")))
    return _with_srt(cues, out or new_work_dir(spark, "subtitles/narration"))


def safe_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Every speech segment with secrets and personal data blanked out, for publication."""
    return privacy.blanked(speech.one_per_segment(_segments(spark, folder)))


def ocr_outline(spark: SparkSession, folder: str) -> DataFrame:
    """Each video's slide outline from its first 500 frames."""
    return transcripts.slide_outline(read_table(spark, folder, "ocr_tokens"))


def flag_sensitive_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Screen-text tokens that look like e-mails, phone numbers or personal ids."""
    return privacy.flag_sensitive_tokens(read_table(spark, folder, "ocr_tokens"))


def blur_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Each sampled frame with every sensitive box detected within 0.6 seconds."""
    return privacy.blur_plan(read_table(spark, folder, "ocr_tokens"))


def media_redaction_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Per media: audio clean-up, bleeps and transcript redaction, and screen blurs."""
    probes = media.latest_probes(read_table(spark, folder, "media_probes")).where(F.col("role") == "video")
    video = media.parsed(probes).select("media_id", "probe_id", media.duration(F.col("p")).alias("duration"))
    segs = speech.one_per_segment(_segments(spark, folder))
    lines = transcripts.ocr_lines(read_table(spark, folder, "ocr_tokens"))
    return privacy.redaction_plan(video, segs, lines)
