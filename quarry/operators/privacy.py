"""Sensitive-data detection as native regex predicates over text columns."""

from __future__ import annotations

import re
from itertools import starmap

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.rules import (
    LITERAL_TERMS,
    PY_FLAGS,
    SCREEN_MIN_LEN,
    SCREEN_RULES,
    SECRET_RULES,
    TEXT_RULES,
)
from quarry.functions.text import col_or_name


def matched_rules(text, rules: dict[str, str], literals: list[str] | None = None) -> Column:
    """Sorted names of the rules whose pattern occurs in ``text``; literal terms by their text.

    Null text matches nothing.
    """
    t = col_or_name(text)
    hits = [F.when(t.rlike(PY_FLAGS + pat), F.lit(name)) for name, pat in rules.items()]
    hits += [F.when(t.contains(F.lit(term)), F.lit(term)) for term in (literals or [])]
    arr = F.array_sort(F.array_compact(F.array(*hits)))
    return F.when(t.isNull(), F.array().cast("array<string>")).otherwise(arr)


def text_rules(text, with_literals: bool = True) -> Column:
    return matched_rules(text, TEXT_RULES, LITERAL_TERMS if with_literals else None)


def screen_rules(text) -> Column:
    """Screen-text rules, applied only to tokens of at least the minimum length."""
    t = col_or_name(text)
    return F.when(
        t.isNotNull() & (F.length(t) >= SCREEN_MIN_LEN), matched_rules(t, SCREEN_RULES)
    ).otherwise(F.array().cast("array<string>"))


def detect_sensitive(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per key whose text matches at least one rule: ``key, rules``."""
    return (
        df.select(key, text_rules(F.col(text)).alias("rules"))
        .where(F.size("rules") > 0)
    )


def sensitive_audit(df: DataFrame) -> DataFrame:
    """Documents and characters per (source, rule) with a match.

    The explode happens after the per-document regex pass and the group-by
    aggregates partially before the shuffle, so a hot source costs one row
    per partition and rule.
    """
    hits = df.select(
        "doc_id", "source", "n_chars", F.explode(text_rules(F.col("text"))).alias("rule")
    )
    return hits.groupBy("source", "rule").agg(
        F.count_distinct("doc_id").alias("docs"), F.sum("n_chars").cast("bigint").alias("chars")
    )


def secret_places(texts: DataFrame) -> DataFrame:
    """Where each secret stands: distinct ``rule, fingerprint, store, place`` of ``store, place, text``.

    The fingerprint is the SHA-256 of the secret, which itself is never returned.
    """
    def found(rule: str, pattern: str) -> Column:
        secrets = F.regexp_extract_all("text", F.lit(pattern), F.lit(1))
        return F.transform(secrets, lambda s: F.struct(F.lit(rule).alias("rule"), F.sha2(s, 256).alias("fingerprint")))

    rows = texts.select("store", "place", F.explode(F.array_distinct(F.concat(*starmap(found, SECRET_RULES.items())))).alias("s"))
    return rows.select("s.rule", "s.fingerprint", "store", "place").distinct()


def exposure(places: DataFrame) -> DataFrame:
    """Per secret, the stores that hold it and in how many places."""
    return places.groupBy("rule", "fingerprint").agg(F.array_sort(F.collect_set("store")).alias("stores"), F.count("*").alias("places"))


def blank_out(text: str, patterns: list[re.Pattern], word: str = "SENSITIVE") -> tuple[str, int]:
    """``text`` with each unbroken run of matched characters replaced by ``word``, and their number.

    Every pattern is searched in the original text; matches that overlap or touch are one run.
    """
    out, end, runs = [], 0, 0
    for start, stop in sorted(m.span() for p in patterns for m in p.finditer(text)):
        if start > end or not runs:
            out += [text[end:start], word]
            runs += 1
        end = max(end, stop)
    return "".join([*out, text[end:]]), runs


def blanked(segments: DataFrame) -> DataFrame:
    """Publishable speech: ``segment_id, media_id, seq, safe_text, replaced, rules``.

    Only texts that the native rules match are handed to Python.
    """

    def run(texts: pd.Series) -> pd.DataFrame:
        patterns = [re.compile(p) for p in TEXT_RULES.values()]
        return pd.DataFrame([(None, 0) if t is None else blank_out(t, patterns) for t in texts], columns=["text", "runs"])

    rows = segments.withColumn("rules", text_rules("text", with_literals=False))
    safe = F.pandas_udf(run, "struct<text:string,runs:int>")(F.when(F.size("rules") > 0, F.col("text")))
    rows = rows.withColumn("safe", safe)
    return rows.select("segment_id", "media_id", "seq", F.coalesce("safe.text", "text").alias("safe_text"), F.coalesce("safe.runs", F.lit(0)).alias("replaced"), "rules")


def flag_sensitive_tokens(tokens: DataFrame) -> DataFrame:
    return (
        tokens.select("token_id", "media_id", "t", "bbox", screen_rules(F.col("text")).alias("rules"))
        .where(F.size("rules") > 0)
    )


def blur_plan(tokens: DataFrame, radius: float = 0.6) -> DataFrame:
    """Every sensitive screen-text box within ``radius`` seconds of each sampled frame.

    A band join: boxes are replicated to the neighbouring time buckets of
    width ``radius`` and equi-joined with frames on ``(media_id, bucket)``,
    then the exact ``|Δt| <= radius`` test is applied, so no pair outside
    adjacent buckets is ever formed.
    """
    boxes = flag_sensitive_tokens(tokens).select(
        "media_id", "token_id", F.col("t").alias("box_t"), "bbox"
    )
    frames = tokens.select("media_id", F.col("t").alias("frame_t")).distinct()
    frames = frames.withColumn("bucket", F.floor(F.col("frame_t") / radius))
    near = boxes.withColumn(
        "bucket", F.explode(F.sequence(F.floor(F.col("box_t") / radius) - 1, F.floor(F.col("box_t") / radius) + 1))
    )
    pairs = frames.join(near, ["media_id", "bucket"])
    return pairs.where(F.abs(F.col("box_t") - F.col("frame_t")) <= radius).select(
        "media_id", "frame_t", "token_id", "box_t", "bbox"
    )


def enclosing_box(boxes: Column) -> Column:
    """[x, y, w, h] of the smallest box holding every [x, y, w, h] box of the array."""
    xs = F.transform(boxes, lambda b: b[0])
    ys = F.transform(boxes, lambda b: b[1])
    x2 = F.transform(boxes, lambda b: b[0] + b[2])
    y2 = F.transform(boxes, lambda b: b[1] + b[3])
    x, y = F.array_min(xs), F.array_min(ys)
    return F.array(x, y, F.array_max(x2) - x, F.array_max(y2) - y).cast("array<int>")


def redaction_plan(latest_video: DataFrame, segments: DataFrame, lines: DataFrame) -> DataFrame:
    """Audio clean-up over each media's length, bleeps and transcript redaction for
    sensitive speech, and blurs for sensitive screen-text lines.

    ``latest_video``: ``media_id, probe_id, duration``; ``segments``: one row
    per segment; ``lines``: OCR lines with ``line, boxes, first_token, t``.
    """
    empty = F.array().cast("array<string>")
    no_box = F.lit(None).cast("array<int>")
    clean = latest_video.select(
        "media_id",
        F.lit("audio").alias("track"),
        F.explode(F.array(F.lit("denoise"), F.lit("declick"))).alias("op"),
        F.lit(0.0).alias("t0"),
        F.col("duration").alias("t1"),
        no_box.alias("bbox"),
        empty.alias("rules"),
        F.col("probe_id").alias("ref_id"),
    )
    seg = segments.select(
        "media_id", "segment_id", "t0", "t1", text_rules(F.col("text"), with_literals=False).alias("rules")
    ).where(F.size("rules") > 0)
    speech = seg.select(
        "media_id",
        F.explode(
            F.array(
                F.struct(F.lit("audio").alias("track"), F.lit("bleep").alias("op")),
                F.struct(F.lit("transcript").alias("track"), F.lit("redact_transcript").alias("op")),
            )
        ).alias("a"),
        "t0",
        "t1",
        "rules",
        "segment_id",
    ).select(
        "media_id",
        F.col("a.track").alias("track"),
        F.col("a.op").alias("op"),
        F.col("t0").cast("double").alias("t0"),
        F.col("t1").cast("double").alias("t1"),
        no_box.alias("bbox"),
        "rules",
        F.col("segment_id").alias("ref_id"),
    )
    screen = lines.select(
        "media_id", "t", "boxes", "first_token", text_rules(F.col("line"), with_literals=False).alias("rules")
    ).where(F.size("rules") > 0).select(
        "media_id",
        F.lit("video").alias("track"),
        F.lit("blur").alias("op"),
        F.col("t").alias("t0"),
        F.col("t").alias("t1"),
        enclosing_box(F.col("boxes")).alias("bbox"),
        "rules",
        F.col("first_token").alias("ref_id"),
    )
    return clean.unionByName(speech).unionByName(screen)
