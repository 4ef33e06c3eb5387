"""Timed text: stitched scripts, caption scripts, subtitle cues and slide outlines.

Everything is native but for two folds: overlap removal between consecutive
segments (see ``speech``), and near-duplicate removal against kept lines, which runs
once per media in ``applyInPandas`` over pre-trimmed columns only.
"""

from __future__ import annotations

import difflib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import (
    WS,
    collapse_ws,
    null_as_empty,
    sentence_per_line,
    space_before_punct_removed,
    ustrip,
)
from quarry.operators import speech
from quarry.operators.ordered import PLACE, in_ranges, numbered, with_running

def finish_script(joined: Column, strip_before_breaks: bool = True) -> Column:
    """Punctuation spacing, collapsed white space and one sentence per line."""
    s = ustrip(collapse_ws(space_before_punct_removed(joined)))
    return ustrip(sentence_per_line(s))


def stitch_segments(segments: DataFrame) -> DataFrame:
    """One script per media: overlap-free, non-speech skipped, one sentence per line.

    ``segments`` is as in :func:`quarry.operators.speech.kept_pieces`, which removes the
    overlap range by range; only the finished texts are joined per media.
    """
    pieces = speech.kept_pieces(segments).groupBy("media_id").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("place", "piece")))["piece"], " ").alias("joined"),
        F.count("*").cast("int").alias("used"),
    )
    stitched = segments.select("media_id").distinct().join(pieces, "media_id", "left")
    script = finish_script(F.coalesce("joined", F.lit("")))
    return stitched.select("media_id", script.alias("script"), F.coalesce("used", F.lit(0)).alias("segments_used"))


def join_captions(fragments: DataFrame, key: str, order: list[str], text: str = "text") -> DataFrame:
    """Fragments joined by one space in order, then punctuation spacing and one sentence per line."""
    g = fragments.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order], null_as_empty(F.col(text)).alias("_t")))).alias("_f")
    )
    joined = F.array_join(F.transform("_f", lambda x: x["_t"]), " ")
    return g.select(key, finish_script(joined).alias("script"))


def srt_time(seconds: Column) -> Column:
    """``HH:MM:SS,mmm`` (hours may exceed two digits); negative times render as zero."""
    micros = F.bround(seconds.cast("double") * 1000000, 0).cast("bigint")
    ms = F.greatest(F.floor(micros / 1000), F.lit(0)).cast("bigint")
    return F.format_string(
        "%02d:%02d:%02d,%03d",
        (ms / 3600000).cast("bigint"),
        ((ms % 3600000) / 60000).cast("bigint"),
        ((ms % 60000) / 1000).cast("bigint"),
        (ms % 1000).cast("bigint"),
    )


def spoken_lines(segments: DataFrame) -> DataFrame:
    """The segments with text, each once, with the stripped text as ``cue``."""
    return speech.one_per_segment(segments).withColumn("cue", ustrip(null_as_empty(F.col("text")))).where("cue != ''")


def timed_cue(t0: str = "t0", t1: str = "t1", text: str = "text") -> list[Column]:
    """The columns of a cue: media, number, start, end and text."""
    return [F.col("media_id"), F.col("cue_no"), srt_time(F.col(t0)).alias("start_time"), srt_time(F.col(t1)).alias("end_time"), F.col(text).alias("text")]


def subtitle_cues(segments: DataFrame) -> DataFrame:
    """Numbered cues from segments with non-blank text, in (seq, segment_id) order."""
    return numbered(spoken_lines(segments), ["media_id"], ["seq", "segment_id"], "cue_no").select(*timed_cue(text="cue"))


def retimed_cues(segments: DataFrame, ranges: DataFrame, width: float = 60.0) -> DataFrame:
    """Cues on the clock of a video of which only ``ranges`` are left.

    ``ranges`` holds ``media_id, range_no, t0, t1``, played in the order of ``range_no``.  A cue
    is shown in every range with which it shares time, so one across a cut is shown twice.
    Cues and ranges meet by minute, which keeps a long video in many tasks.
    Returns ``media_id, cue_no, t0, t1, text``.
    """
    kept = ranges.select("media_id", "range_no", F.col("t0").alias("s"), F.col("t1").alias("e")).where("e > s")
    kept = with_running(in_ranges(kept, ["media_id"], ["range_no"]), ["media_id"], ahead=("sum", F.col("e") - F.col("s"))).drop(*PLACE)
    spans = kept.groupBy("media_id").agg(F.min("s").alias("first"), F.max("e").alias("last"))
    cues = spoken_lines(segments).join(spans, "media_id").where("t1 > t0 and t1 > first and t0 < last")

    def by_minute(rows: DataFrame, start: Column, end: Column) -> DataFrame:
        first = F.floor(start / width)
        return rows.withColumn("from_minute", first).withColumn("minute", F.explode(F.sequence(first, F.floor(end / width))))

    cues = by_minute(cues.select("media_id", "seq", "segment_id", "t0", "t1", "cue", "first", "last"), F.greatest("t0", "first"), F.least("t1", "last"))
    kept = by_minute(kept, F.col("s"), F.col("e")).withColumnRenamed("from_minute", "range_minute")
    met = cues.join(kept, ["media_id", "minute"]).where(F.col("minute") == F.greatest("from_minute", "range_minute"))
    shown = met.withColumns({"a": F.greatest("t0", "s"), "b": F.least("t1", "e")}).where("b > a")
    shown = numbered(shown, ["media_id"], ["range_no", "seq", "segment_id"], "cue_no")
    clock = lambda t: F.round(F.col("ahead") + F.col(t) - F.col("s"), 3)
    return shown.select("media_id", "cue_no", clock("a").alias("t0"), clock("b").alias("t1"), F.col("cue").alias("text"))


def spread_sentences(scripts: DataFrame, durations: DataFrame) -> DataFrame:
    """The sentences of each ``script``, spread evenly over the media's ``duration``.

    Returns ``media_id, cue_no, t0, t1, text``; the cues leave no gap and end with the track.
    """
    rows = scripts.join(durations.where("duration > 0"), "media_id")
    said = F.filter(F.split("script", "(?<=[.!?])" + WS + "+"), lambda s: s != "")
    rows = rows.withColumn("n", F.size(said)).select("media_id", "duration", "n", F.posexplode(said).alias("i", "text"))
    time = lambda i: i * F.col("duration") / F.col("n")
    return rows.select("media_id", (F.col("i") + 1).alias("cue_no"), time(F.col("i")).alias("t0"), time(F.col("i") + 1).alias("t1"), "text")


def write_srt(cues: DataFrame, out: str) -> None:
    """One SRT file per media, in the folder ``media_id=<id>``: number, times, text
    and a blank line per cue.  Cues are written as sorted rows, so a long media
    is never held as one text."""
    block = F.concat(F.concat_ws("\n", F.col("cue_no").cast("string"), F.concat_ws(" --> ", "start_time", "end_time"), "text"), F.lit("\n"))
    rows = cues.repartition("media_id").sortWithinPartitions("media_id", "cue_no")
    rows.select("media_id", block.alias("cue")).write.mode("overwrite").partitionBy("media_id").text(out)


def ocr_lines(tokens: DataFrame) -> DataFrame:
    """Screen-text lines: non-null tokens of (media, frame, line) joined by a space in word order."""
    t = tokens.where(F.col("text").isNotNull())
    return t.groupBy("media_id", "frame_no", "line_no").agg(
        F.array_sort(F.collect_list(F.struct("word_no", "token_id", "text", "bbox", "t"))).alias("toks")
    ).select(
        "media_id",
        "frame_no",
        "line_no",
        F.array_join(F.transform("toks", lambda x: x["text"]), " ").alias("line"),
        F.transform("toks", lambda x: x["bbox"]).alias("boxes"),
        F.array_min(F.transform("toks", lambda x: x["token_id"])).alias("first_token"),
        F.array_min(F.transform("toks", lambda x: x["t"])).alias("t"),
    )


def similar(a: str, b: str) -> float:
    """Gestalt pattern-matching ratio 2M/T of ``a`` matched against ``b``."""
    return difflib.SequenceMatcher(None, a, b).ratio()


def distinct_lines(lines: list[str], threshold: float = 0.85, max_lines: int = 16) -> list[str]:
    """Keep lines not near-duplicates (ratio >= threshold, lower-cased) of an already kept line."""
    kept: list[str] = []
    low: list[str] = []
    for line in lines:
        x = line.lower()
        if any(similar(x, k) >= threshold for k in low):
            continue
        kept.append(line)
        low.append(x)
        if len(kept) >= max_lines:
            break
    return kept


OUTLINE_SCHEMA = "media_id long, outline_no int, line string"


def _outline_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["frame_no", "line_no"])
    kept = distinct_lines(list(pdf["line"]))
    return pd.DataFrame(
        {"media_id": [pdf["media_id"].iloc[0]] * len(kept), "outline_no": list(range(1, len(kept) + 1)), "line": kept}
    )


def slide_outline(tokens: DataFrame, max_frames: int = 500, min_len: int = 10) -> DataFrame:
    """Distinct screen-text lines of each media's first ``max_frames`` frames, near-duplicates removed."""
    frames = tokens.select("media_id", "frame_no").distinct()
    w = Window.partitionBy("media_id").orderBy("frame_no")
    first = frames.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_frames).drop("_r")
    lines = ocr_lines(tokens.join(first, ["media_id", "frame_no"], "left_semi"))
    lines = lines.select("media_id", "frame_no", "line_no", ustrip(F.col("line")).alias("line")).where(
        F.length("line") >= min_len
    )
    return lines.groupBy("media_id").applyInPandas(_outline_group, OUTLINE_SCHEMA)
