"""Quality rules whose limits follow from the corpus itself.

Each document has a few rates that are low in prose and high in junk, such
as marks per word or the share of repeated words.  For every language and
source, a sketch of each rate counts documents in logarithmic bins.  Sketches
merge by adding counts, so a source with few documents is judged by the
sketch of its whole language.  A document is rejected if any of its rates is
far above the middle of its group.

Junk must not raise the limits that it is held against.  The spread is
therefore that of the lower half of a sketch, and neither the middle nor the
spread of a source counts for more than those of the other sources of its
language, where a large source weighs no more than a small one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

from quarry.llm.storage import bound_batches, stored
from quarry.llm.words import SPACES, buffers, grams, in_parts, words_of

SYMBOLS = b"#*$%&|<>"
MARKS = b"!\"'()+,-./:;=?@[\\]^_`{}~"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Bytes that continue a character in UTF-8.
INSIDE = bytes(range(0x80, 0xC0))

#: The least excess over the middle of a group that can count as junk, by rate.
SLACK = {"symbols": 0.15, "marks": 0.4, "capitals": 0.8, "repeats": 0.4, "lines": 0.5, "length": 5.0}

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_marks long, n_capitals long, n_lines long"


@dataclass(frozen=True)
class Rules:
    """``spread``: how many times the lower half-spread of its group a rate may
    exceed the middle; ``growth``: relative width of a sketch's bins;
    ``enough``: documents that a source's own sketch needs, and the most that a
    source counts for in the sketch of its language."""

    spread: float = 6.0
    growth: float = 1.1
    enough: int = 100
    least_words: int = 50
    most_repeats: float = 0.5


def count_text(texts: pa.Array) -> pa.Array:
    """The counts behind the rules, for a column of texts (null: none)."""
    words = words_of(texts)
    at, hashes = grams(words, 3)
    keys = hashes ^ (words.doc[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, index, times = np.unique(keys, return_inverse=True, return_counts=True)
    again = at[times[index] > 1]
    repeated = np.zeros(len(words.hash), bool)
    for k in range(3):
        repeated[again + k] = True
    data, offsets = buffers(texts)
    raw = data.tobytes()
    rows = np.zeros((7, len(texts)), np.int64)
    for i, (lo, hi) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        text = raw[lo:hi]
        full = [line for line in text.split(b"\n") if line.strip(SPACES)]
        solid = text.translate(None, SPACES)
        without = [len(text) - len(text.translate(None, some)) for some in (SYMBOLS, MARKS, CAPITALS)]
        rows[:, i] = (len(solid.translate(None, INSIDE)), without[0], len(full) - len(set(full)), 0, *without[1:], len(full))
    rows[3] = np.bincount(words.doc[repeated], minlength=len(texts))
    values = [words.counts(), *rows]
    return pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in values], names=[c.split()[0] for c in COUNTS.split(", ")])


def _counts(text: Column) -> Column:
    return F.arrow_udf(in_parts(count_text), COUNTS)(text)


def _rates() -> dict[str, Column]:
    c = lambda name: F.col(f"_counts.{name}").cast("double")
    words, lines = F.greatest(c("n_words"), F.lit(1.0)), F.greatest(c("n_lines"), F.lit(1.0))
    return {
        "symbols": c("n_symbols") / words,
        "marks": c("n_marks") / words,
        "capitals": c("n_capitals") / words,
        "repeats": c("n_repeat_words") / words,
        "lines": c("n_dup_lines") / lines,
        "length": c("word_chars") / words,
    }


def _base_failed(rules: Rules) -> Column:
    words = F.col("_counts.n_words")
    return (words < rules.least_words) | (F.col("_counts.n_repeat_words") > rules.most_repeats * words)


def _limits(counted: DataFrame, rules: Rules) -> DataFrame:
    """``_lang, _source`` and the limit of each rate there."""
    names = list(SLACK)
    lowest = 0.001
    log = F.log(F.lit(rules.growth))
    bins = F.array(*[F.struct(F.lit(n).alias("rate"), F.when(r < lowest, F.lit(0)).otherwise(F.ceil(F.log(r / lowest) / log) + 1).cast("int").alias("bin")) for n, r in _rates().items()])
    sketch = counted.where(~_base_failed(rules)).select("_lang", "_source", F.explode(bins).alias("b")).groupBy("_lang", "_source", "b.rate", "b.bin").agg(F.count("*").alias("n"))
    sketch = stored(sketch, "quality-sketches")
    docs = F.sum("n").over(W.Window.partitionBy("_lang", "_source", "rate"))
    merged = sketch.withColumn("n", F.col("n") * F.least(F.lit(1.0), rules.enough / docs)).groupBy("_lang", "rate", "bin").agg(F.sum("n").alias("n"))

    def middles(sketch: DataFrame, keys: list[str], counted: Column) -> DataFrame:
        """Middle and spread of the lowest ``counted`` documents of each sketch."""
        group = W.Window.partitionBy(*keys, "rate")
        at = sketch.withColumns({"below": F.sum("n").over(group.orderBy("bin")), "all": F.sum("n").over(group), "value": F.when(F.col("bin") == 0, 0.0).otherwise(lowest * F.pow(F.lit(rules.growth), F.col("bin") - 1))})
        quantile = lambda q: F.min(F.when(F.col("below") >= q * counted, F.col("value")))
        found = at.groupBy(*keys, "rate").agg(F.max("all").alias("docs"), quantile(0.5).alias("middle"), quantile(0.25).alias("lower"))
        return found.select(*keys, "rate", "docs", "middle", (F.col("middle") - F.col("lower")).alias("spread"))

    # Without its highest documents, as many as one source counts for, a language's
    # sketch is that of the others even for a source that is all junk.
    others = F.greatest(F.col("all") - rules.enough, F.col("all") / 2)
    lang = middles(merged, ["_lang"], others).select("_lang", "rate", F.col("middle").alias("lang_middle"), F.col("spread").alias("lang_spread"))
    own = middles(sketch, ["_lang", "_source"], F.col("all")).join(lang, ["_lang", "rate"])
    bounded = lambda name: F.when(F.col("docs") >= rules.enough, F.least(name, f"lang_{name}")).otherwise(F.col(f"lang_{name}"))
    slack = F.create_map(*[F.lit(x) for pair in SLACK.items() for x in pair])
    limit = bounded("middle") + F.greatest(rules.spread * bounded("spread"), slack[F.col("rate")])
    limits = own.groupBy("_lang", "_source").pivot("rate", names).agg(F.first(limit)).select("_lang", "_source", *[F.col(n).alias(f"_limit_{n}") for n in names])
    return stored(limits, "quality-limits")


def judge(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add the counts, ``base_failed`` and ``kept`` to every document.

    ``docs`` holds ``text, lang, source``.  Null text counts as empty and
    fails; null languages and sources are groups of their own.  Columns of the
    added names are replaced, rows are neither merged nor lost.  The limits
    are a stored table of one row per language and source, which Spark
    broadcasts only if it is small.
    """
    bound_batches(docs.sparkSession)
    names = [c.split()[0] for c in COUNTS.split(", ")][:5]
    added = [*names, "base_failed", "kept"]
    # A text key, so that null joins like any other value.
    key = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit(""))
    counted = docs.withColumns({"_counts": _counts(F.col("text")), "_lang": key("lang"), "_source": key("source")})
    limits = _limits(counted, rules)
    within = F.lit(True)
    for name, rate in _rates().items():
        within &= rate <= F.col(f"_limit_{name}")
    failed = _base_failed(rules)
    columns = [F.col(c) for c in docs.columns if c not in added]
    return counted.join(limits, ["_lang", "_source"], "left").select(*columns, *[F.col(f"_counts.{n}").alias(n) for n in names], failed.alias("base_failed"), (~failed & F.coalesce(within, F.lit(False))).alias("kept"))


def clean_documents(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The documents that pass, with their own columns."""
    own = docs.select("*", F.struct("*").alias("_row"))
    return judge(own, rules).where("kept").select("_row.*")
