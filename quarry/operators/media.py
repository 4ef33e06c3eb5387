"""Media planning from stored probe output: properties, track alignment,
timelines and thumbnail times.

Probe JSON is parsed natively with ``from_json``; every per-media plan is a
projection of one row per media built by a group-by over the latest probe of
each role.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import ustrip
from quarry.operators.collection import pick_per_key

PROBE_SCHEMA = (
    "struct<streams:array<struct<codec_type:string,width:string,height:string,r_frame_rate:string,"
    "avg_frame_rate:string,sample_rate:string,channels:string,channel_layout:string>>,"
    "format:struct<duration:string,size:string>>"
)

DEFAULT_FPS = 30.0
DEFAULT_SAMPLE_RATE = 44100


def parsed(probes: DataFrame) -> DataFrame:
    """Adds ``p``: the probe JSON as a struct."""
    return probes.withColumn("p", F.from_json(F.col("probe"), PROBE_SCHEMA))


def _first(streams: Column, kind: str) -> Column:
    return F.try_element_at(F.filter(streams, lambda s: s["codec_type"] == kind), F.lit(1))


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def fps(video: Column) -> Column:
    """Frame rate from ``num/den`` (r_frame_rate, else avg_frame_rate, else 30/1); 30 when invalid."""
    fr = F.coalesce(_nonempty(video["r_frame_rate"]), _nonempty(video["avg_frame_rate"]), F.lit("30/1"))
    parts = F.split(fr, "/")
    num = F.try_element_at(parts, F.lit(1)).try_cast("double")
    den = F.try_element_at(parts, F.lit(2)).try_cast("double")
    raw = F.when(den == 0, F.lit(DEFAULT_FPS)).otherwise(num / den)
    return F.when((raw > 0) & (raw <= 240), raw).otherwise(F.lit(DEFAULT_FPS))


def duration(p: Column) -> Column:
    """``format.duration`` as a number (null when missing)."""
    return p["format"]["duration"].try_cast("double")


def round_half_up(text_or_num: Column, places: int) -> Column:
    """Decimal half-up rounding of a numeric text or number."""
    return F.round(text_or_num.try_cast("decimal(38,12)"), places).cast("double")


def properties(probes: DataFrame) -> DataFrame:
    """Per probe: size, frame rate, audio presence, sample rate, layout and duration."""
    p = parsed(probes)
    v = _first(F.col("p.streams"), "video")
    a = _first(F.col("p.streams"), "audio")
    has_v = v.isNotNull()
    has_a = a.isNotNull()
    channels = F.coalesce(_nonempty(a["channels"]).try_cast("int"), F.lit(2))
    layout = F.when(
        has_a,
        F.coalesce(_nonempty(a["channel_layout"]), F.when(channels == 1, F.lit("mono")).otherwise(F.lit("stereo"))),
    ).otherwise(F.lit("stereo"))
    sr = F.when(has_a, F.coalesce(_nonempty(a["sample_rate"]), F.lit(str(DEFAULT_SAMPLE_RATE))).try_cast("int")).otherwise(
        F.lit(DEFAULT_SAMPLE_RATE)
    )

    def only_video(c):
        return F.when(has_v, c)

    return p.select(
        "probe_id",
        "media_id",
        only_video(v["width"].try_cast("int")).alias("width"),
        only_video(v["height"].try_cast("int")).alias("height"),
        only_video(fps(v)).alias("fps"),
        only_video(has_a).alias("has_audio"),
        only_video(sr).cast("int").alias("sample_rate"),
        only_video(layout).alias("layout"),
        only_video(round_half_up(F.col("p.format.duration"), 2)).alias("duration"),
        only_video(
            F.round(F.col("p.format.size").try_cast("decimal(38,6)") / F.lit(1048576), 2).cast("double")
        ).alias("size_mb"),
        F.when(~has_v, F.lit("no video stream")).alias("error"),
    )


def latest_probes(probes: DataFrame) -> DataFrame:
    """Per (media_id, role): the probe with the latest probed_at, then greatest probe_id."""
    return pick_per_key(probes, ["media_id", "role"], ["probed_at", "probe_id"], latest=True)


def media_roles(probes: DataFrame) -> DataFrame:
    """One row per media: durations and stream facts of each role's latest probe."""
    p = parsed(latest_probes(probes))
    dur = duration(F.col("p"))
    v = _first(F.col("p.streams"), "video")

    def of(role, c):
        return F.max(F.when(F.col("role") == role, c))

    return p.groupBy("media_id").agg(
        F.max((F.col("role") == "video").cast("int")).alias("has_video_probe"),
        of("video", dur).alias("video_s"),
        of("video", v.isNotNull().cast("int")).alias("video_stream"),
        of("video", fps(v)).alias("fps"),
        of("video", F.col("cut_mode")).alias("cut_mode"),
        of("video", F.col("probe_id")).alias("video_probe_id"),
        F.max((F.col("role") == "voice").cast("int")).alias("has_voice_probe"),
        of("voice", dur).alias("voice_s"),
        F.max((F.col("role") == "thumbnail").cast("int")).alias("has_thumbnail"),
        of("hook", dur).alias("hook_s"),
        of("tail", dur).alias("tail_s"),
        of("music", dur).alias("music_s"),
    )


def align_tracks(roles: DataFrame, tolerance: float = 0.10, stretch_above: float = 0.25) -> DataFrame:
    """Trim or pad plan of each video and its voice track by cut mode and durations."""
    v, a = F.col("video_s"), F.col("voice_s")
    raw = F.lower(ustrip(F.col("cut_mode")))
    mode = F.when(F.col("cut_mode").isNull() | (raw == "default"), F.lit("none")).otherwise(raw)
    diff = F.abs(v - a)
    trim_video = (diff > tolerance) & mode.isin("video", "cut_video") & (v > a)
    trim_audio = (diff > tolerance) & mode.isin("audio", "cut_audio") & (a > v)
    v_out = F.when(trim_video, a).otherwise(v)
    a_out = F.when(trim_audio, v).otherwise(a)
    keep = mode == "none"
    return roles.where(v.isNotNull() & a.isNotNull()).select(
        "media_id",
        mode.alias("mode"),
        v.alias("video_s"),
        a.alias("audio_s"),
        v_out.alias("video_out"),
        a_out.alias("audio_out"),
        F.when(keep, v_out).otherwise(F.least(v_out, a_out)).alias("final_s"),
        keep.alias("keep_video"),
        F.when(diff > stretch_above, F.try_divide(v, a)).otherwise(F.lit(1.0)).alias("stretch"),
    )


def timeline(roles: DataFrame, disclaimer_s: float = 5.0, min_still_s: float = 0.01) -> DataFrame:
    """Ordered parts (thumbnail, hook, disclaimer, main, tail) with start offsets, plus looped music."""
    frame = F.lit(1.0) / F.col("fps")
    parts = F.array(
        F.when(F.col("has_thumbnail") == 1, F.struct(F.lit("thumbnail").alias("part"), F.greatest(F.lit(min_still_s), frame).alias("d"))),
        F.when(F.col("hook_s").isNotNull(), F.struct(F.lit("hook").alias("part"), F.col("hook_s").alias("d"))),
        F.struct(F.lit("disclaimer").alias("part"), F.greatest(F.lit(disclaimer_s), frame).alias("d")),
        F.struct(F.lit("main").alias("part"), F.col("video_s").alias("d")),
        F.when(F.col("tail_s").isNotNull(), F.struct(F.lit("tail").alias("part"), F.col("tail_s").alias("d"))),
    )
    present = F.array_compact(parts)
    starts = F.aggregate(
        present,
        F.struct(F.array().cast("array<double>").alias("s"), F.lit(0.0).alias("t")),
        lambda acc, x: F.struct(F.array_append(acc["s"], acc["t"]).alias("s"), (acc["t"] + x["d"]).alias("t")),
    )["s"]
    base = roles.where((F.col("video_s").isNotNull()) & (F.col("video_stream") == 1))
    placed = base.select(
        "media_id",
        "music_s",
        F.aggregate(present, F.lit(0.0), lambda acc, x: acc + F.when(x["part"] != "tail", x["d"]).otherwise(0.0)).alias("covered"),
        F.arrays_zip(present.alias("x"), starts.alias("start")).alias("z"),
    )
    rows = placed.select("media_id", F.explode("z").alias("e")).select(
        "media_id",
        F.col("e.x.part").alias("part"),
        F.col("e.start").alias("start"),
        F.col("e.x.d").alias("duration"),
        F.lit(None).cast("int").alias("loops"),
    )
    m = F.col("music_s")
    music = placed.where(m.isNotNull() & (m > 0)).select(
        "media_id",
        F.lit("music").alias("part"),
        F.lit(0.0).alias("start"),
        F.col("covered").alias("duration"),
        F.when(m < F.col("covered"), F.floor(F.col("covered") / m) + 1).otherwise(F.lit(1)).cast("int").alias("loops"),
    )
    return rows.unionByName(music)


def sample_times(roles: DataFrame, start: float = 5.0, n: int = 5) -> tuple[DataFrame, DataFrame]:
    """``n`` evenly spaced times from ``start`` towards one second before the end (end excluded).

    Returns (times, rejected media with their reason).
    """
    d = F.coalesce(F.col("video_s"), F.lit(0.0))
    end = F.greatest(F.lit(0.0), d - 1)
    media = roles.where(F.col("has_video_probe") == 1).select("media_id", end.alias("end_at"))
    ok = media.where(F.col("end_at") > start)
    rejected = media.where(~(F.col("end_at") > start)).select(
        "media_id", F.lit("end_at must be greater than start_at").alias("reason")
    )
    step = (F.col("end_at") - F.lit(start)) / F.lit(n)
    times = ok.select("media_id", step.alias("step"), F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("shot_no")).select(
        "media_id", F.col("shot_no").cast("int"), F.round(F.lit(start) + F.col("shot_no") * F.col("step"), 2).alias("t")
    )
    return times, rejected
