"""Media-editing plans built from detector logs, probe output and call logs.

Decoding and rendering happen elsewhere; these jobs compute the decisions
(what to keep, how to align, where parts start) as tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import calls, intervals, media
from quarry.operators.ordered import numbered
from quarry.session import new_work_dir
from quarry.sources.tables import read_table


def _probes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "media_probes")


def media_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Size, frame rate, audio presence, sample rate, layout and duration per probe."""
    return media.properties(_probes(spark, folder))


def align_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """How each video and its voice track are trimmed or padded before merging."""
    return media.align_tracks(media.media_roles(_probes(spark, folder)))


def assemble_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each video's final timeline with start offsets and looped background music."""
    return media.timeline(media.media_roles(_probes(spark, folder)))


def sample_times(spark: SparkSession, folder: str, rejects: str | None = None) -> DataFrame:
    """Five evenly spaced thumbnail times per video.

    Videos that are too short are listed with the reason in the table
    ``rejects`` (a new work folder if not given).
    """
    times, rejected = media.sample_times(media.media_roles(_probes(spark, folder)))
    rejected.write.mode("overwrite").parquet(rejects or new_work_dir(spark, "quarantine/thumbnails"))
    return times


def pair_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Silence and black ranges per media read from detector logs."""
    return intervals.pair_markers(read_table(spark, folder, "detector_lines").select("media_id", "line_no", "line"))


def trim_plan(spark: SparkSession, folder: str, pad: float = 0.10, min_len: float = 0.25, fallback_s: float = 2.0) -> DataFrame:
    """Per media, the time ranges to keep when trimming silent and black parts."""
    lines = read_table(spark, folder, "detector_lines").select("media_id", "line_no", "line")
    drops = intervals.pair_markers(lines)
    merged = intervals.merge_spans(drops, ["media_id"], "t0", "t1", tolerance=0.001)
    roles = media.media_roles(_probes(spark, folder)).where(F.col("video_s").isNotNull())
    durations = lines.select("media_id").distinct().join(
        roles.select("media_id", F.col("video_s").alias("duration")), "media_id"
    )
    keeps = intervals.keep_ranges(merged, durations, "media_id", pad, min_len)
    none_left = durations.join(keeps.select("media_id").distinct(), "media_id", "left_anti").select(
        "media_id", F.lit(0).alias("_ord"), F.lit(0.0).alias("k0"), F.least(F.lit(fallback_s), F.col("duration")).alias("k1")
    )
    allk = keeps.unionByName(none_left)
    return numbered(allk, ["media_id"], ["_ord"], "range_no", start=0).select(
        "media_id",
        "range_no",
        F.round("k0", 3).alias("t0"),
        F.round("k1", 3).alias("t1"),
    )


def call_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load, errors and latency of every monitored function per day."""
    return calls.report(read_table(spark, folder, "call_records"))


def call_metrics(spark: SparkSession, folder: str, slow_ms: int = 2000, sample_rate: int = 1) -> DataFrame:
    """Resource metrics of monitored calls of at least ``slow_ms``, one row per call."""
    return calls.metrics(read_table(spark, folder, "call_records"), slow_ms, sample_rate)
