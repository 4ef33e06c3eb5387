"""Jobs on stored web searches: answers, article drafts and linked videos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.pyhelpers import NO_FACTS
from quarry.functions.text import squash, urstrip, ustrip
from quarry.operators import context, searches, textops
from quarry.operators.generation import DEFAULT_PROVIDERS, DRAFT_PROVIDERS, Provider, complete_col
from quarry.plans import retrieval
from quarry.session import new_work_dir
from quarry.sources import files as fs
from quarry.sources.tables import read_table, staged

SOURCES = "array<struct<title:string,url:string>>"


def video_queue(spark: SparkSession, folder: str) -> DataFrame:
    """The videos that stored searches link to, so that their captions can be fetched."""
    return searches.video_queue(read_table(spark, folder, "web_searches"))


def stored_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Every successful search of the log and the file cache: ``key, question_id, asked, terms,
    keywords, found_at`` and ``results``.  Searches without words are left out."""
    log = read_table(spark, folder, "web_searches").where("http_status = 200").select(
        F.concat(F.lit("search/"), "search_id").alias("key"), "question_id", "query", "keywords", F.col("searched_at").alias("found_at"), F.col("response").alias("body")
    )
    cache = fs.with_text(fs.current_files(spark, folder, "serp_cache/"))
    cache = cache.select(F.col("path").alias("key"), F.col("modified_at").alias("found_at"), F.col("text").alias("body"))
    found = log.unionByName(cache, allowMissingColumns=True).withColumn("r", searches.results_of(F.col("body"))).where("r.results is not null")
    asked = squash(F.coalesce("query", "r.asked", F.lit("")))
    found = found.select("key", "question_id", asked.alias("asked"), "keywords", "found_at", "r.results")
    return found.withColumn("terms", searches.terms(F.col("asked"))).where(F.size("terms") > 0)


def web_fallback_answers(spark: SparkSession, folder: str, providers: list[Provider] = DEFAULT_PROVIDERS, out: str | None = None) -> DataFrame:
    """Answers from stored web searches for the questions that the knowledge base can't answer.

    Every question routed to the web is matched to the stored search that asked nearly the
    same; the latest one with results counts.  The model answers from its first three
    results, which are listed as ``sources``.  Questions without such a search or reply
    abstain.  Answers are stored under ``out`` (a new work folder if not given), so no
    question is sent to the model twice.
    """
    out = out or new_work_dir(spark, "answers/web")
    routes = retrieval.route_queries(spark, folder).where("route = 'web'").select("question_id")
    asked = read_table(spark, folder, "questions").select("question_id", ustrip(F.col("query")).alias("query")).join(routes, "question_id")
    asked = staged(asked.withColumn("terms", searches.terms(F.col("query"))), f"{out}/questions")
    found = stored_searches(spark, folder).withColumn("items", searches.snippets(F.col("results"))).where(F.size("items") > 0)
    latest = F.struct("found_at", "key")
    found = staged(found.groupBy("terms").agg(*[F.max_by(c, latest).alias(c) for c in ("asked", "items")]), f"{out}/searches")
    best = searches.best_matches(asked.select("terms").distinct(), found.select("terms"))
    rows = asked.join(best, "terms", "left").join(found.withColumnRenamed("terms", "found"), "found", "left")
    rows = rows.withColumn("context", urstrip(F.substring(F.array_join(F.col("items")["block"], "\n\n"), 1, 6000)))
    prompts = context.prompts(rows.where("items is not null"))
    done = rows.join(prompts, "question_id", "left").withColumn("reply", complete_col(F.col("prompt"), providers))
    answered = F.col("reply.output").isNotNull()
    sources = F.when(answered, F.transform("items", lambda i: F.struct(i["title"], i["url"])))
    answers = done.select(
        "question_id",
        F.coalesce("reply.output", F.lit(context.ABSTAIN)).alias("answer"),
        F.coalesce(sources.cast(SOURCES), F.array().cast(SOURCES)).alias("sources"),
        (~answered).alias("abstained"),
        F.col("asked").alias("matched_search"),
        "score",
        "reply.error",
    )
    return staged(answers, f"{out}/answers")


def blog_drafts(spark: SparkSession, folder: str, providers: list[Provider] = DRAFT_PROVIDERS, out: str | None = None) -> DataFrame:
    """An article draft for each topic that was searched for, with every wanted keyword in it.

    Searches made for no question are topics; those with the same words, in whatever order,
    case or number, are one.  The model writes from the distinct results of all of them,
    and a line is added for each keyword that it left out.  Drafts are stored under ``out``
    (a new work folder if not given).
    """
    out = out or new_work_dir(spark, "drafts")
    found = staged(stored_searches(spark, folder).where("question_id is null"), f"{out}/searches")
    first = F.struct("found_at", "key")
    topics = found.groupBy("terms").agg(F.min_by("asked", first).alias("topic"), F.count("*").alias("searches"))

    blocks = found.select("terms", "found_at", "key", F.posexplode(searches.snippets(F.col("results"), 10)["block"]).alias("place", "block"))
    blocks = blocks.groupBy("terms", "block").agg(F.min(F.struct("found_at", "key", "place")).alias("at"))
    facts = blocks.groupBy("terms").agg(F.array_join(F.array_sort(F.collect_list(F.struct("at", "block")))["block"], "\n\n").alias("facts"))

    words = found.select("terms", F.explode("keywords").alias("keyword")).withColumn("keyword", squash(F.col("keyword"))).where("keyword != ''")
    words = words.groupBy("terms", F.lower("keyword").alias("same")).agg(F.min("keyword").alias("keyword"))
    words = words.groupBy("terms").agg(F.array_sort(F.collect_list("keyword")).alias("keywords"))

    rows = topics.join(facts, "terms", "left").join(words, "terms", "left")
    keywords = F.coalesce("keywords", F.array().cast("array<string>"))
    prompt = F.concat(
        F.lit("Write an article of 100 to 200 words with an introduction, subheadings and a conclusion.\n\nTopic: "), "topic",
        F.lit("\n\nKeywords: "), F.array_join(keywords, ", "), F.lit("\n\nContext:\n"), F.coalesce("facts", F.lit(NO_FACTS)),
    )
    rows = rows.withColumn("reply", complete_col(prompt, providers))
    written = textops.ensure_keywords(F.coalesce("reply.output", "topic"), keywords)
    drafts = rows.select("topic", "searches", keywords.alias("keywords"), written.alias("w"), F.col("reply.error").alias("error"))
    return staged(drafts.select("topic", "searches", "keywords", F.col("w.text").alias("draft"), F.col("w.added").alias("keywords_added"), "error"), f"{out}/drafts")
