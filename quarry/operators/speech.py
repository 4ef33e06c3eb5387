"""What is said in recordings, without the words that consecutive segments repeat.

A segment often starts with the last words of the text before it.  What to drop depends
on the words kept so far, but on no more than the last few of them.  So a recording is
cut into ranges that tasks read side by side.  A range starts from the last words of the range before
it; if those turn out different, it is read again.  Any segment with enough words settles
them, so that hardly ever reaches far.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import null_as_empty, squash
from quarry.operators.ordered import PLACE, in_ranges

MAX_OVERLAP = 12
NO_SPEECH_MAX = 0.75
#: A task reads ranges of at most two to the power of this many segments, one at a time.
RANGE_BITS = 15

Words = list[str]


def new_words(before: Words, words: Words) -> Words:
    """``words`` without the longest start that ``before`` ends with."""
    shared = next((len(before) - i for i in range(len(before)) if before[i:] == words[: len(before) - i]), 0)
    return words[shared:]


def _read(rows: pd.DataFrame, before: Words) -> Iterator[tuple[int, int, str, Words]]:
    """Media, place, new text and last words of each segment of a range."""
    media = None
    for media_id, at, text in rows.sort_values("_at")[["media_id", "_at", "text"]].itertuples(index=False):
        if media is not None and media_id != media:
            before = []
        words = new_words(before, text.split(" "))
        media, before = media_id, (before + words)[-MAX_OVERLAP:]
        yield media_id, at, " ".join(words), before


def _entries(rows: DataFrame) -> dict[int, Words]:
    """The last words before each range that goes on with the recording of the range before."""
    ends = rows.groupBy("_range").agg(F.min_by("media_id", "_at").alias("first"), F.max_by("media_id", "_at").alias("last"))
    ranges = ends.orderBy("_range").collect()  # one row per range
    follows = {a._range: b._range for a, b in zip(ranges, ranges[1:]) if a["last"] == b["first"]}
    entries: dict[int, Words] = {}
    again = list(follows)
    while again:
        known = dict(entries)

        def leave(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
            for _, _, _, last in _read(pdf, known.get(key[0], [])):
                pass
            return pd.DataFrame({"_range": [key[0]], "words": [last]})

        wanted = rows.sparkSession.createDataFrame([(r,) for r in again], "_range long")
        found = rows.join(wanted, "_range", "left_semi").groupBy("_range").applyInPandas(leave, "_range long, words array<string>").collect()
        changed = {follows[r._range]: list(r.words) for r in found if entries.get(follows[r._range], []) != list(r.words)}
        entries |= changed
        again = [r for r in changed if r in follows]
    return entries


def one_per_segment(segments: DataFrame) -> DataFrame:
    """Re-delivered segments are exact copies: each counts once."""
    return segments.dropDuplicates(["segment_id"])


def kept_pieces(segments: DataFrame) -> DataFrame:
    """The new text of every segment with speech, in (seq, segment_id) order of its media.

    ``segments`` holds ``segment_id, media_id, seq, t0, t1, text, no_speech_prob``.
    Returns ``media_id, place`` (rising), ``t0, t1, piece``.  Segments that are blank, that
    only repeat words or that hold no speech (over 0.75) are left out.
    """
    said = one_per_segment(segments).withColumn("text", squash(null_as_empty(F.col("text"))))
    said = said.where((F.col("text") != "") & (F.coalesce("no_speech_prob", F.lit(0.0)) <= NO_SPEECH_MAX))
    rows = in_ranges(said.select("media_id", "seq", "segment_id", "t0", "t1", "text"), ["media_id"], ["seq", "segment_id"])
    rows = rows.withColumn("_range", F.shiftright("_at", RANGE_BITS))
    entries = _entries(rows.select("media_id", "text", *PLACE))

    def read(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pieces = {at: piece for _, at, piece, _ in _read(pdf, entries.get(key[0], []))}
        out = pdf.assign(piece=pdf["_at"].map(pieces)).rename(columns={"_at": "place"})
        return out.loc[out["piece"] != "", ["media_id", "place", "t0", "t1", "piece"]]

    return rows.groupBy("_range").applyInPandas(read, "media_id long, place long, t0 double, t1 double, piece string")
