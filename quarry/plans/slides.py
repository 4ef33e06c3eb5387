"""Recorded talks as text: an index by minute, and notes per slide."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import ustrip
from quarry.operators import speech, transcripts
from quarry.operators.collection import point_id
from quarry.operators.ordered import PLACE, in_ranges, with_running
from quarry.plans import corpus
from quarry.session import new_work_dir
from quarry.sources.tables import read_table, staged


def index_recordings(spark: SparkSession, folder: str, table: str | None = None, out: str | None = None, model: Callable | None = None) -> DataFrame:
    """Index what is said in recordings, a chunk per minute, so that a search leads to the moment.

    The points are added to the collection at ``table``; vectors of another width are
    refused and listed under ``out``.  Both are new work folders if not given.  Speech
    without a finite time is left out.
    """
    out = out or new_work_dir(spark, "recordings")
    minute = F.floor(F.col("t0") / 60).cast("int")
    said = speech.kept_pieces(read_table(spark, folder, "transcript_segments")).where("abs(t0) < double('infinity')")
    text = F.array_join(F.array_sort(F.collect_list(F.struct("place", "piece")))["piece"], " ")
    chunks = said.groupBy("media_id", minute.alias("chunk")).agg(F.min("t0").alias("t0"), F.max("t1").alias("t1"), text.alias("text"))
    chunks = chunks.withColumn("source", F.concat(F.lit("media/"), F.col("media_id").cast("string")))
    points = corpus.inserted(chunks, table or f"{out}/points", out, model=model)
    return points.select("point_id", "source", "chunk", "media_id", "t0", "t1", "text", "embedding")


def _alike(text: Column, before: Column) -> Column:
    """Gestalt similarity of each text to the one before it, ignoring case."""

    def run(texts: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([0.0 if b is None else transcripts.similar(a.lower(), b.lower()) for a, b in zip(texts, others)])

    return F.pandas_udf(run, "double")(text, before)


def slides(tokens: DataFrame, least: float = 0.85) -> DataFrame:
    """The slides of each talk: ``media_id, slide_no, t0, slide`` (the text of its first frame).

    A frame whose text is less than ``least`` like that of the frame before it starts one.
    """
    lines = tokens.where("text is not null").groupBy("media_id", "frame_no", "line_no").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("word_no", "token_id", "text")))["text"], " ").alias("line"), F.min("t").alias("t")
    )
    frames = lines.groupBy("media_id", "frame_no").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("line_no", "line")))["line"], "\n").alias("slide"), F.min("t").alias("t0")
    )
    ranged = in_ranges(frames.where(ustrip(F.col("slide")) != ""), ["media_id"], ["frame_no"])
    ranged = with_running(ranged, ["media_id"], before=("last", F.col("slide")))
    first = ranged.where(_alike(F.col("slide"), F.col("before")) < least).drop("before")
    numbered = with_running(first, ["media_id"], slide_no=("sum", F.lit(1)))
    return numbered.select("media_id", (F.col("slide_no") + 1).cast("int").alias("slide_no"), "t0", "slide")


def slide_notes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Notes of recorded talks: each slide's text with what was said while it was on screen.

    A piece of speech belongs to the last slide that was up when it began, or to the first
    slide if none was.
    """
    out = out or new_work_dir(spark, "slides")
    shown = staged(slides(read_table(spark, folder, "ocr_tokens")), f"{out}/slides")
    said = speech.kept_pieces(read_table(spark, folder, "transcript_segments"))
    said = said.join(shown.select("media_id").distinct(), "media_id", "left_semi").select("media_id", "place", "t0", "piece")
    # Slides and speech on one clock; at the same time, the slide comes first.
    clock = shown.select("media_id", "t0", "slide_no").unionByName(said, allowMissingColumns=True).withColumn("is_speech", F.col("slide_no").isNull())
    up = with_running(in_ranges(clock, ["media_id"], ["t0", "is_speech"]), ["media_id"], up=("max", F.col("slide_no"))).drop(*PLACE, "slide_no")
    speech_of = up.where("is_speech").withColumn("slide_no", F.coalesce("up", F.lit(1)))
    text = F.array_join(F.array_sort(F.collect_list(F.struct("place", "piece")))["piece"], " ")
    notes = shown.join(speech_of.groupBy("media_id", "slide_no").agg(text.alias("speech")), ["media_id", "slide_no"], "left")
    return notes.select("media_id", "slide_no", "t0", "slide", F.coalesce("speech", F.lit("")).alias("speech"))
