"""Per-question assembly of hits into routes, contexts, source lists and prompts.

Inputs are hit tables with at most ``k`` rows per question, so the ordered
collects here are bounded by ``k``.  Ordered collect means
``array_sort(collect_list(struct(rank, ...)))``: bare ``collect_list`` has no
order.  Questions without hits are kept by left joins from the question
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.fuzzy import token_set_ratio_col
from quarry.functions.text import null_as_empty, squash, urstrip, ustrip

DEFAULT_SYSTEM = "Answer only from the context."
ABSTAIN = "I don’t know"

USED_CHUNK = "array<struct<source:string,chunk:int,score:double>>"


def _ordered(hits: DataFrame, key: str, fields: list) -> DataFrame:
    """One row per question with ``items``: hits sorted by rank."""
    return hits.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank").alias("rank"), *fields))).alias("items")
    )


def route(questions: DataFrame, hits: DataFrame, threshold: float = 0.35) -> DataFrame:
    """``kb`` when the best cosine reaches ``threshold``; else ``web`` with fallback on, or ``kb_weak``.

    ``hits`` hold the top 10 per question; a question's own ``k`` keeps ranks up to k.
    """
    q = questions.select("question_id", "k", "web_fallback")
    agg = (
        hits.join(q.select("question_id", "k"), "question_id")
        .where(F.col("rank") <= F.col("k"))
        .groupBy("question_id")
        .agg(F.count(F.lit(1)).cast("int").alias("n_hits"), F.max("score").alias("top"))
    )
    out = q.join(agg, "question_id", "left")
    n_hits = F.coalesce(F.col("n_hits"), F.lit(0))
    best = F.when(n_hits > 0, F.greatest(F.lit(0.0), F.col("top"))).otherwise(F.lit(0.0))
    weak = (best < threshold) | (n_hits == 0)
    return out.select(
        "question_id",
        F.col("k").cast("int").alias("k"),
        n_hits.cast("int").alias("n_hits"),
        best.alias("best_score"),
        F.when(weak & F.coalesce(F.col("web_fallback"), F.lit(False)), "web")
        .when(weak, "kb_weak")
        .otherwise("kb")
        .alias("route"),
    )


def gaps(asked: DataFrame, threshold: float = 0.35) -> DataFrame:
    """Questions whose best score in any asking stays below ``threshold``.

    ``asked`` has a row per asking: ``query, user_ref, asked_at, best_score``.
    Queries without words are left out; a null user is not counted as one.
    """
    question = F.btrim(F.lower(squash(F.col("query"))), F.lit(" .!?।"))
    per_question = asked.withColumn("question", question).where("question != ''").groupBy("question").agg(
        F.count("*").alias("asked"),
        F.count_distinct("user_ref").alias("users"),
        F.max("best_score").alias("best_score"),
        F.max("asked_at").alias("last_asked"),
    )
    return per_question.where(F.col("best_score") < threshold)


def budget(hits: DataFrame, max_chars: int = 6000) -> DataFrame:
    """Non-empty hit texts, stripped, joined by a blank line, cut to ``max_chars``, right-stripped."""
    g = _ordered(hits, "question_id", [F.col("text").alias("text")])
    texts = F.transform(
        F.filter(F.col("items"), lambda x: x["text"].isNotNull() & (x["text"] != "")),
        lambda x: ustrip(x["text"]),
    )
    return g.select(
        "question_id",
        urstrip(F.substring(F.array_join(texts, "\n\n"), 1, max_chars)).alias("context"),
    )


def sources(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """``Sources:`` then ``- [id] title (score=s)`` per hit, or ``(none)``."""
    title = F.coalesce(
        F.when(F.col("payload")["title"] != "", F.col("payload")["title"]),
        F.when(F.col("source") != "", F.col("source")),
        F.lit("Untitled"),
    )
    line = F.format_string("- [%s] %s (score=%.4f)", F.col("point_id"), title, F.col("score"))
    g = _ordered(hits, "question_id", [line.alias("line")])
    out = questions.join(g, "question_id", "left")
    lines = F.transform(F.col("items"), lambda x: x["line"])
    return out.select(
        "question_id",
        F.when(F.size(lines) > 0, F.concat(F.lit("Sources:\n"), F.array_join(lines, "\n")))
        .otherwise(F.lit("Sources:\n(none)"))
        .alias("sources"),
    )


def prompts(rows: DataFrame, system: str = DEFAULT_SYSTEM) -> DataFrame:
    """Fill the answer template from ``context`` and ``query`` columns."""
    s = system.strip()
    head = F.lit(f"System: {s}\n\n" if s else "")
    q = ustrip(null_as_empty(F.col("query")))
    return rows.select(
        "question_id",
        F.concat(
            head, F.lit("Context:\n"), F.col("context"), F.lit("\n\nUser Question:\n"), q, F.lit("\n\nAnswer:")
        ).alias("prompt"),
    )


def hybrid_rerank(cands: DataFrame, k: int = 6) -> DataFrame:
    """Filter candidates by ``only_ext``, then order by 0.6·cosine + 0.4·ratio/100; keep ``k``.

    The ratio runs only on the candidates that survive the type filter.
    """
    only = F.lower(F.col("only_ext"))
    kept = cands.where(
        F.col("only_ext").isNull() | (F.col("only_ext") == "") | (F.lower(F.col("ext")) == only)
    )
    ratio = token_set_ratio_col(ustrip(null_as_empty(F.col("query"))), null_as_empty(F.col("text")))
    scored = kept.withColumn("ratio", ratio).withColumn(
        "hybrid", F.lit(0.6) * F.col("score") + F.lit(0.4) * F.col("ratio") / F.lit(100.0)
    )
    w = Window.partitionBy("question_id").orderBy(
        F.col("hybrid").desc(), F.col("score").desc(), F.col("point_id").asc()
    )
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .withColumn("rank", F.col("rank").cast("int"))
    )


def snippet(text, width: int = 900):
    return F.substring(F.regexp_replace(ustrip(null_as_empty(text)), "\n", " "), 1, width)


def cited(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Numbered ``[i] snippet`` blocks and citation structs per question; abstains without hits."""
    g = _ordered(
        hits,
        "question_id",
        [
            snippet(F.col("text")).alias("snippet"),
            F.col("source").alias("source"),
            F.col("chunk").cast("int").alias("chunk"),
            F.round(F.col("score"), 4).alias("score"),
        ],
    )
    out = questions.join(g, "question_id", "left")
    items = F.col("items")
    blocks = F.transform(items, lambda x, i: F.concat(F.lit("["), (i + 1).cast("string"), F.lit("] "), x["snippet"]))
    used = F.transform(
        items, lambda x: F.struct(x["source"].alias("source"), x["chunk"].alias("chunk"), x["score"].alias("score"))
    )
    return out.select(
        "question_id",
        F.coalesce(F.array_join(blocks, "\n\n"), F.lit("")).alias("context"),
        items.isNull().alias("abstained"),
        F.coalesce(used.cast(USED_CHUNK), F.array().cast(USED_CHUNK)).alias("used_chunks"),
    )
