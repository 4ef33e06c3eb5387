"""Work-note jobs: summaries, knowledge-base pages and an indexed notes collection."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import splitlines
from quarry.operators import chunking, notes
from quarry.operators.collection import point_id, write_points
from quarry.plans import corpus
from quarry.session import new_work_dir
from quarry.sources.tables import read_table

DIM = 64


def note_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Per note: TL;DR, bullets and voice-over from the stored reply, its lines or the note's fields."""
    return notes.summaries(read_table(spark, folder, "work_notes"))


def render_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Each note as a knowledge-base Markdown page."""
    return notes.pages(read_table(spark, folder, "work_notes"))


def note_chunks(spark: SparkSession, folder: str, target: int = 800) -> DataFrame:
    """Line-packed chunks of every rendered note page, keyed by ``note_id::chunk_index``."""
    p = render_notes(spark, folder)
    lines = splitlines(F.col("markdown"))
    c = p.select("note_id", "poc_key", F.posexplode(chunking.line_cost_chunks(lines, target)).alias("chunk_index", "text"))
    return c.select(
        point_id(F.col("note_id").cast("string"), F.col("chunk_index")).alias("point_id"),
        "note_id",
        "poc_key",
        F.col("chunk_index").cast("int").alias("chunk_index"),
        "text",
    )


def note_to_kb(spark: SparkSession, folder: str, held: DataFrame | None = None, out: str | None = None, model: Callable | None = None, root: str | None = None) -> DataFrame:
    """Embed the note chunks and store them as a new collection in ``out``.

    If ``out`` is not given, it is a new folder under ``root``, or else a new work folder.
    ``held`` is an earlier collection; its points stay unless this run has newer ones.
    Point ids depend only on the note and chunk position.
    """
    pts = corpus.embedded(note_chunks(spark, folder), DIM, model).drop("reject_reason")
    if held is not None:
        pts = held.join(pts.select("point_id"), "point_id", "left_anti").unionByName(pts)
    out = out or (f"{root}/{uuid.uuid4().hex}" if root else new_work_dir(spark, "collections/notes"))
    return write_points(pts, out)
