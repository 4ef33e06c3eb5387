"""Secrets left in stored text, speech and screen text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import privacy, transcripts
from quarry.session import new_work_dir
from quarry.sources import files as fs
from quarry.sources.tables import read_table, staged


def _note_texts(notes: DataFrame) -> DataFrame:
    """Every string and list entry of the notes, one a row."""
    types = dict(notes.dtypes)
    single = F.array(*[c for c, t in types.items() if t == "string"])
    lists = [F.coalesce(c, F.array().cast("array<string>")) for c, t in types.items() if t == "array<string>"]
    return notes.select("note_id", F.explode(F.concat(single, *lists)).alias("text"))


def stored_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All stored texts, outdated versions too: ``store, place, text``."""
    read = lambda name: read_table(spark, folder, name)
    texts = {
        "corpus_files": ("path", fs.with_text(read("corpus_files"))),
        "point_writes": ("point_id", read("point_writes")),
        "transcript_segments": ("media_id", read("transcript_segments")),
        "ocr_tokens": ("media_id", transcripts.ocr_lines(read("ocr_tokens")).withColumnRenamed("line", "text")),
        "work_notes": ("note_id", _note_texts(read("work_notes"))),
    }
    parts = [rows.select(F.lit(store).alias("store"), F.col(place).cast("string").alias("place"), "text") for store, (place, rows) in texts.items()]
    return reduce(DataFrame.unionByName, parts)


def exposed_secrets(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Keys, passwords and tokens that stand in stored text, to be revoked and removed.

    Secrets are named by their SHA-256 only.  Every place of each is listed in the table
    ``out`` (a new work folder if not given).
    """
    places = staged(privacy.secret_places(stored_texts(spark, folder)), out or new_work_dir(spark, "secrets"))
    return privacy.exposure(places)
