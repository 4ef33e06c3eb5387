"""Stored web searches: their results, the videos they link to, and the questions they can answer.

A question is matched to the stored search that asked nearly the same.  Rare words
say more than common ones, so a word weighs the logarithm of how rare it is among all
searches, and two word sets are as similar as the weight they share.
"""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import ustrip

RESULTS = "struct<asked:string,results:array<struct<title:string,url:string,text:string>>>"


def _text(value: object) -> str | None:
    return value if isinstance(value, str) else None


def _listed(value: object) -> list[dict]:
    return [entry for entry in value if isinstance(entry, dict)] if isinstance(value, list) else []


def search_results(body: str | None) -> tuple[str | None, list[tuple] | None]:
    """What a stored response was asked, and its results in order: title, link and text.

    Both known shapes are read; the results are None if the response is no JSON object.
    """
    try:
        data = json.loads(body or "")
    except ValueError:
        return None, None
    if not isinstance(data, dict):
        return None, None
    parameters = data.get("search_parameters")
    asked = _text(data.get("query")) or _text(parameters.get("q") if isinstance(parameters, dict) else None)
    shapes = (("organic_results", "link", "snippet"), ("results", "url", "content"))
    return asked, [tuple(_text(entry.get(k)) for k in ("title", url, text)) for name, url, text in shapes for entry in _listed(data.get(name))]


def results_of(body: Column) -> Column:
    """Struct ``(asked, results)`` of a stored response; see :func:`search_results`."""

    def run(bodies: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([search_results(b) for b in bodies], columns=["asked", "results"])

    return F.pandas_udf(run, RESULTS)(body)


def video_id(url: Column) -> Column:
    """The id of the video that a link leads to, null if it leads to none."""
    ids = [F.regexp_extract(url, f"{lead}([A-Za-z0-9_-]{{11}})", 1) for lead in ("v=", "youtu\\.be/")]
    return F.coalesce(*[F.when(found != "", found) for found in ids])


def video_queue(searches: DataFrame) -> DataFrame:
    """Every video that a successful search links to, with its first link.

    Returns ``video_id, url, searches`` (how many link to it) and ``first_found``.
    """
    found = searches.where(F.col("http_status") == 200).select("search_id", "searched_at", results_of(F.col("response"))["results"].alias("results"))
    links = found.select("search_id", "searched_at", F.posexplode(F.col("results")["url"]).alias("place", "url"))
    links = links.withColumn("video_id", video_id(F.col("url"))).where("video_id is not null")
    return links.groupBy("video_id").agg(
        F.min_by("url", F.struct("searched_at", "search_id", "place")).alias("url"),
        F.count_distinct("search_id").alias("searches"),
        F.min("searched_at").alias("first_found"),
    )


def terms(text: Column) -> Column:
    """The distinct lower-cased words of a text, sorted."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit("(?U)\\w+"), 0)))


def best_matches(questions: DataFrame, searches: DataFrame, least: float = 0.5) -> DataFrame:
    """The stored search whose words are most like a question's, if at least ``least`` alike.

    ``questions`` and ``searches`` hold distinct word sets ``terms``.  Returns
    ``terms, found`` (a word set of ``searches``) and ``score``: the weight of the shared
    words over that of all words of both.  Ties go to the first word set.

    Equal word sets are looked up first.  Any other pair that is similar enough shares at
    least ``least`` of the weight of either side, which leaves few choices for the two
    rarest words that it shares.  Only pairs of sets that meet in such a pair of words, or
    in one word that weighs enough by itself, are compared.
    """
    total = searches.count()
    weight = F.log(1 + total / F.col("n"))
    weights = searches.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).select("term", weight.alias("weight"))
    unknown = F.lit(math.log(1 + total))

    def keyed(sets: DataFrame, name: str) -> DataFrame:
        """Each set with its words from rare to common, once per pair of words it may meet another in."""
        words = sets.select(F.col("terms").alias(name), F.explode("terms").alias("term")).join(weights, "term", "left")
        words = words.withColumn("weight", F.coalesce("weight", unknown))
        rarest = Window.partitionBy(name).orderBy(F.desc("weight"), "term").rowsBetween(Window.unboundedPreceding, -1)
        words = words.withColumn("before", F.coalesce(F.sum("weight").over(rarest), F.lit(0.0)))
        rows = words.groupBy(name).agg(F.array_sort(F.collect_list(F.struct("before", "term", "weight"))).alias("words"), F.sum("weight").alias("all"))
        room, a = F.col("all") * (1 - least) + 1e-9, F.col("a")
        second = lambda b: F.when(b["before"] == a["before"], a["weight"] >= F.col("all") * least - 1e-9).otherwise((b["before"] > a["before"]) & (b["before"] - a["weight"] <= room))
        rows = rows.withColumn("a", F.explode("words")).where(a["before"] <= room).withColumn("b", F.explode(F.filter("words", second)))
        return rows.select(name, "words", "all", a["term"].alias("first"), F.col("b.term").alias("second"))

    asked = keyed(questions.join(searches, "terms", "left_anti"), "terms")
    held = keyed(searches, "found").select("found", "first", "second", F.col("all").alias("found_all"))
    size = (F.col("found_all") >= F.col("all") * least - 1e-9) & (F.col("all") >= F.col("found_all") * least - 1e-9)
    pairs = asked.join(held, ["first", "second"]).where(size)
    pairs = pairs.withColumn("shared", F.filter("words", lambda w: F.array_contains("found", w["term"])))
    # Sets that share more words meet several times; the meeting in their two rarest counts.
    rarest = F.coalesce(F.get("shared", F.lit(1)), F.get("shared", F.lit(0)))["term"]
    pairs = pairs.where((F.get("shared", F.lit(0))["term"] == F.col("first")) & (rarest == F.col("second")))
    shared = F.aggregate("shared", F.lit(0.0), lambda sum_, w: sum_ + w["weight"])
    scores = pairs.select("terms", "found", (shared / (F.col("all") + F.col("found_all") - shared)).alias("score")).where(F.col("score") >= least - 1e-9)
    best = scores.groupBy("terms").agg(F.min_by("found", F.struct(-F.col("score"), "found")).alias("found"), F.max("score").alias("score"))
    same = questions.join(searches, "terms", "left_semi").where(F.size("terms") > 0)
    return best.unionByName(same.select("terms", F.col("terms").alias("found"), F.lit(1.0).alias("score")))


def snippets(results: Column, count: int = 3, width: int = 1000) -> Column:
    """The first results with any text as blocks of title and text, and their title and link."""
    title, text = (lambda r: F.coalesce(r["title"], F.lit(""))), (lambda r: F.coalesce(r["text"], F.lit("")))
    block = lambda r: ustrip(F.concat(title(r), F.lit("\n"), F.substring(text(r), 1, width)))
    return F.slice(F.filter(F.transform(results, lambda r: F.struct(block(r).alias("block"), r["title"].alias("title"), r["url"].alias("url"))), lambda r: r["block"] != ""), 1, count)
