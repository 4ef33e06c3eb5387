"""Work notes: summaries, Markdown pages and line-packed chunks.

A note's summary comes from the stored model reply when it is a JSON
object, from its non-blank lines when it is other text, and from the note's
own fields when there is no reply.  Only the strict JSON check is Python;
the line and rule forms and the page rendering are native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.pyhelpers import reply_summary_col
from quarry.functions.text import splitlines, ustrip

NO_SUMMARY = "Summary unavailable."
SHORT_VOICEOVER = "In this POC..."
RULE_VOICEOVER = "This quick POC demonstrates the setup, issues, fixes, and outcome."
RULE_TITLE = "POC done"
PAD = "—"


def _empty_or_null(c: Column) -> Column:
    return c.isNull() | (c == "")


def reply_lines(reply: Column) -> Column:
    """Non-blank lines, each stripped of ``-``, ``•`` and spaces at both ends, then of white space."""
    lines = F.filter(splitlines(reply), lambda l: ustrip(l) != "")
    return F.transform(lines, lambda l: ustrip(F.btrim(l, F.lit("-• "))))


def summaries(notes: DataFrame) -> DataFrame:
    """``note_id, tldr, bullets, voiceover, source`` per note."""
    reply = F.col("model_reply")
    j = reply_summary_col(reply)
    lines = reply_lines(reply)
    n = F.size(lines)
    line_tldr = F.when(n > 0, F.substring(F.element_at(lines, 1), 1, 160)).otherwise(F.lit(NO_SUMMARY))
    line_bullets = F.slice(lines, 2, 5)
    line_voice = F.when(n > 6, F.substring(F.array_join(F.slice(lines, 7, n), " "), 1, 600)).otherwise(
        F.lit(SHORT_VOICEOVER)
    )

    def first(c: str) -> Column:
        return F.try_element_at(F.col(c), F.lit(1))

    facts = [
        ("Goal: ", F.col("goal")),
        ("Setup: ", first("steps_taken")),
        ("Issue: ", first("issues")),
        ("Fix: ", first("fixes")),
        ("Result: ", F.col("outcome")),
    ]
    given = F.filter(
        F.array(*[F.when(~_empty_or_null(v), F.concat(F.lit(label), v)) for label, v in facts]),
        lambda x: x.isNotNull(),
    )
    rule_bullets = F.concat(given, F.array_repeat(F.lit(PAD), 5 - F.size(given)))
    title = F.col("title")
    rule_tldr = F.substring(F.when(_empty_or_null(title), F.lit(RULE_TITLE)).otherwise(title), 1, 160)

    staged = notes.withColumn("_j", j)
    is_json = F.col("_j.is_object")
    empty_lines_bullets = F.array().cast("array<string>")
    tldr = (
        F.when(is_json, F.coalesce(F.col("_j.tldr"), F.lit(NO_SUMMARY)))
        .when(reply.isNotNull(), line_tldr)
        .otherwise(rule_tldr)
    )
    bullets = (
        F.when(is_json, F.coalesce(F.col("_j.bullets"), empty_lines_bullets))
        .when(reply.isNotNull(), line_bullets)
        .otherwise(rule_bullets)
    )
    voice = (
        F.when(is_json, F.coalesce(F.col("_j.voiceover"), F.lit(SHORT_VOICEOVER)))
        .when(reply.isNotNull(), line_voice)
        .otherwise(F.lit(RULE_VOICEOVER))
    )
    source = F.when(is_json, F.lit("json")).when(reply.isNotNull(), F.lit("lines")).otherwise(F.lit("rules"))
    return staged.select(
        "note_id", tldr.alias("tldr"), bullets.alias("bullets"), voice.alias("voiceover"), source.alias("source")
    )


def _s(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def _items(c: str) -> Column:
    return F.transform(F.coalesce(F.col(c), F.array().cast("array<string>")), lambda x: F.coalesce(x, F.lit("")))


def markdown(notes_with_tldr: DataFrame) -> Column:
    """The Markdown page of a note (needs a ``tldr`` column)."""
    title = F.when(_empty_or_null(F.col("title")), F.lit("POC")).otherwise(F.col("title"))
    steps = F.transform(_items("steps_taken"), lambda s: F.concat(F.lit("1. "), s))
    pairs = F.transform(
        F.arrays_zip(_items("issues").alias("i"), _items("fixes").alias("f")),
        lambda p: F.when(
            p["i"].isNotNull() & p["f"].isNotNull(), F.concat(F.lit("- Issue: "), p["i"], F.lit(" → Fix: "), p["f"])
        ),
    )
    pairs = F.filter(pairs, lambda x: x.isNotNull())
    outcome = F.when(
        ~_empty_or_null(F.col("outcome")), F.array(F.lit("## Outcome"), F.col("outcome"))
    ).otherwise(F.array().cast("array<string>"))
    links = F.transform(_items("links"), lambda s: F.concat(F.lit("- "), s))
    tags = F.concat(F.lit("`"), F.array_join(_items("tags"), ", "), F.lit("`"))
    parts = F.flatten(
        F.array(
            F.array(
                F.concat(F.lit("# "), title),
                F.concat(F.lit("**POC Key:** "), _s("poc_key")),
                F.concat(F.lit("**Goal:** "), _s("goal")),
                F.concat(F.lit("**Context:** "), _s("context")),
                F.concat(F.lit("**TL;DR:** "), _s("tldr")),
                F.lit("## Steps"),
            ),
            steps,
            F.array(F.lit("## Commands\n```bash")),
            _items("commands"),
            F.array(F.lit("```\n## Issues & Fixes")),
            pairs,
            outcome,
            F.array(F.lit("## Links")),
            links,
            F.array(F.lit("## Tags"), tags),
        )
    )
    return F.array_join(parts, "\n")


def pages(notes: DataFrame) -> DataFrame:
    """``note_id, poc_key, markdown`` per note."""
    s = summaries(notes).select("note_id", "tldr")
    joined = notes.join(s, "note_id")
    return joined.select("note_id", "poc_key", markdown(joined).alias("markdown"))
