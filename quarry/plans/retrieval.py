"""Retrieval jobs: the collection of point writes searched by stored questions.

The collection is the last valid write per point; questions carry their own
vectors.  Searches go through ``operators.knn.search``; everything after the
top-k (joins back to text, re-ranking, context assembly) touches at most
``k`` rows per question.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.fuzzy import token_set_ratio_col
from quarry.functions.text import null_as_empty, urstrip, ustrip
from quarry.functions.vectors import is_valid_vector
from quarry.operators import collection as coll
from quarry.operators import context, ivf, knn
from quarry.operators.generation import DEFAULT_PROVIDERS, Provider, complete_col
from quarry.operators.validation import validate_questions, write_quarantine
from quarry.session import new_work_dir
from quarry.sources.tables import read_table

DIM = 64


def points_table(spark: SparkSession, folder: str) -> DataFrame:
    """The collection after all writes, with the payload parsed to a map."""
    pts = coll.collection(read_table(spark, folder, "point_writes"), DIM)
    return pts.withColumn(
        "payload", F.coalesce(F.from_json("meta", "map<string,string>"), F.create_map().cast("map<string,string>"))
    )


def question_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Questions with a usable vector (64 non-null values)."""
    return read_table(spark, folder, "questions").where(is_valid_vector(F.col("query_vec"), DIM))


def valid_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Questions with a non-blank stripped query and a usable vector."""
    q = question_vectors(spark, folder).withColumn("query", ustrip(null_as_empty(F.col("query"))))
    return q.where(F.col("query") != "")


def validate_queries(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Every question with stripped text, ``k`` defaulted to 5 and a reject reason.

    Rejected questions are appended to the ``quarantine`` table (a new folder
    under the shared work root when not given).
    """
    checked = validate_questions(read_table(spark, folder, "questions"))
    write_quarantine(checked, quarantine or new_work_dir(spark, "quarantine/questions"))
    return checked.select("question_id", "query", "k", "reject_reason")


def knn_cosine(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` collection points most similar by cosine, per question vector."""
    return knn.search(points_table(spark, folder), question_vectors(spark, folder), k)


def knn_l2(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest points by squared Euclidean distance over raw vectors."""
    hits = knn.search(points_table(spark, folder), question_vectors(spark, folder), k, metric="l2")
    return hits.withColumnRenamed("score", "distance")


def parsed_filters(questions: DataFrame) -> DataFrame:
    """Questions with ``filter`` as a map; a filter text that is not a JSON object drops the row."""
    raw = F.col("filters")
    is_object = F.json_object_keys(raw).isNotNull()
    parsed = F.from_json(raw, "map<string,string>")
    return questions.where(raw.isNull() | (is_object & parsed.isNotNull())).withColumn(
        "filter", F.coalesce(parsed, F.create_map().cast("map<string,string>"))
    )


def train_ivf_centroids(spark: SparkSession, folder: str, n_centres: int = 16, max_rounds: int = 20) -> DataFrame:
    """Spherical k-means centres of the collection's unit vectors, with member counts and rounds run."""
    centres, members, rounds = ivf.train(ivf.unit_points(points_table(spark, folder)), n_centres, max_rounds, DIM)
    return ivf.centres_frame(spark, centres, members, rounds)


def build_index(points: DataFrame, path: str, n_centres: int = 16) -> None:
    """Store an index for approximate search: ``path/centres``, and ``path/points`` by cell."""
    centres, members, rounds = ivf.train(ivf.unit_points(points), n_centres, 20, DIM)
    ivf.centres_frame(points.sparkSession, centres, members, rounds).write.parquet(f"{path}/centres")
    points.select("point_id", "embedding", ivf.cell_of(F.col("embedding"), centres).alias("cell")).write.partitionBy("cell").parquet(f"{path}/points")


def index_search(spark: SparkSession, path: str, queries: DataFrame, k: int = 10, n_probe: int = 6) -> DataFrame:
    """Approximate cosine top-``k``: each query scores only the points of its ``n_probe`` nearest cells.

    Scores are exact cosines of the scored pairs; recall depends on
    ``n_probe`` (all cells gives exact search).
    """
    centres = np.array([r.centre for r in spark.read.parquet(f"{path}/centres").orderBy("centre_id").collect()])
    probed = queries.withColumn("_probes", ivf.probe_cells(F.col("query_vec"), centres, n_probe))
    return knn.search(spark.read.parquet(f"{path}/points"), probed, k, point_cell="cell", query_probes="_probes")


def _index(spark: SparkSession, folder: str, index: str | None) -> str:
    """The stored index at ``index``, or a new one of the collection."""
    if index is None:
        index = new_work_dir(spark, "index")
        build_index(points_table(spark, folder), index)
    return index


def knn_approx(spark: SparkSession, folder: str, k: int = 10, n_probe: int = 6, index: str | None = None) -> DataFrame:
    """Approximate top-``k`` cosine search with exact scores, in a stored ``index`` or a new one."""
    return index_search(spark, _index(spark, folder, index), question_vectors(spark, folder), k, n_probe)


def knn_recall_eval(spark: SparkSession, folder: str, k: int = 10, n_probe: int = 6, index: str | None = None) -> DataFrame:
    """Per question, the share of its exact top-``k`` that the approximate search returns; a null-key row holds the mean."""
    exact = knn_cosine(spark, folder, k).select("question_id", "point_id")
    approx = knn_approx(spark, folder, k, n_probe, index).select("question_id", "point_id", F.lit(1).alias("found"))
    per_q = exact.join(approx, ["question_id", "point_id"], "left").groupBy("question_id").agg(
        (F.count("found") / F.count(F.lit(1))).cast("double").alias("recall")
    )
    mean = per_q.agg(F.avg("recall").alias("recall")).select(F.lit(None).cast("bigint").alias("question_id"), "recall")
    return per_q.unionByName(mean)


def filtered_search(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """Top-``k`` cosine search restricted, before ranking, to points matching the question's filter."""
    qs = parsed_filters(question_vectors(spark, folder))
    return knn.search(
        points_table(spark, folder), qs, k, point_payload="payload", query_filter="filter"
    )


def route_queries(spark: SparkSession, folder: str, threshold: float = 0.35) -> DataFrame:
    """Route valid questions to ``kb``, ``web`` or ``kb_weak`` by their best cosine score."""
    q = valid_questions(spark, folder).withColumn("k", F.coalesce(F.col("k"), F.lit(5)))
    q = q.where((F.col("k") >= 1) & (F.col("k") <= 10))
    hits = knn.search(points_table(spark, folder), q, 10)
    return context.route(q, hits, threshold)


def knowledge_gaps(spark: SparkSession, folder: str, threshold: float = 0.35) -> DataFrame:
    """Questions that no asking of them matched well: what the knowledge base lacks.

    Questions that differ only in case, white space or closing marks are the
    same one.  Per question: how often it was asked, by how many users, its
    best score in any asking, and when it was last asked.
    """
    scores = route_queries(spark, folder, threshold).select("question_id", "best_score")
    asked = read_table(spark, folder, "questions").select("question_id", "query", "user_ref", "asked_at")
    return context.gaps(asked.join(scores, "question_id"), threshold)


def _hits_with_points(hits: DataFrame, points: DataFrame) -> DataFrame:
    return hits.join(points.select("point_id", "text", "source", "chunk", "ext", "payload"), "point_id")


def budget_context(spark: SparkSession, folder: str, max_chars: int = 6000) -> DataFrame:
    """Each question's top-10 cosine hits joined into one context within ``max_chars``."""
    pts = points_table(spark, folder)
    hits = _hits_with_points(knn.search(pts, question_vectors(spark, folder), 10), pts)
    return context.budget(hits, max_chars)


def source_list(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """A ``Sources:`` list of each question's top hits."""
    pts = points_table(spark, folder)
    qs = question_vectors(spark, folder)
    hits = _hits_with_points(knn.search(pts, qs, n), pts)
    return context.sources(qs.select("question_id"), hits)


def render_prompts(spark: SparkSession, folder: str, system: str = context.DEFAULT_SYSTEM) -> DataFrame:
    """The question-answering prompt of each question with its budgeted context."""
    ctx = budget_context(spark, folder)
    qs = read_table(spark, folder, "questions").select("question_id", "query")
    return context.prompts(ctx.join(qs, "question_id"), system)


def token_set_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy token-set similarity of each question to each of its top-10 cosine hits."""
    pts = points_table(spark, folder)
    qs = question_vectors(spark, folder)
    hits = knn.search(pts, qs, 10).join(pts.select("point_id", "text"), "point_id")
    pairs = hits.join(qs.select("question_id", "query"), "question_id")
    return pairs.select(
        "question_id",
        "point_id",
        token_set_ratio_col(ustrip(null_as_empty(F.col("query"))), null_as_empty(F.col("text"))).alias("ratio"),
    )


def reranked_hits(spark: SparkSession, folder: str, k: int = 6, fan_out: int = 6, min_score: float = 0.25) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Valid questions, their hybrid re-ranked hits (with point columns) and the points."""
    pts = points_table(spark, folder)
    qs = valid_questions(spark, folder)
    cands = knn.search(pts, qs, fan_out * k, min_score=min_score)
    cands = _hits_with_points(cands, pts).join(qs.select("question_id", "query", "only_ext"), "question_id")
    return qs, context.hybrid_rerank(cands, k), pts


def hybrid_rerank(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine candidates re-ranked by 0.6·cosine + 0.4·token-set ratio, after an optional type filter."""
    _, hits, _ = reranked_hits(spark, folder)
    return hits.select("question_id", "rank", "point_id", "score", "hybrid")


def cited_context(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered context blocks and citations per valid question, abstaining without hits."""
    qs, hits, _ = reranked_hits(spark, folder)
    return context.cited(qs.select("question_id"), hits)


def source_usage(spark: SparkSession, folder: str) -> DataFrame:
    """How much each indexed source contributes to answers, also if no question needs it.

    ``used_points`` and ``questions`` count the points and questions of its hits, each once.
    """
    _, hits, pts = reranked_hits(spark, folder)
    asked = read_table(spark, folder, "questions").select("question_id", "asked_at")
    used = hits.select("question_id", "point_id", "source").join(asked, "question_id").groupBy("source").agg(
        F.count_distinct("point_id").alias("used_points"), F.count_distinct("question_id").alias("questions"), F.max("asked_at").alias("last_used")
    )
    held = pts.groupBy("source").agg(F.count("*").alias("points"))
    return held.join(used, "source", "left").select(
        "source", "points", F.coalesce("used_points", F.lit(0)).alias("used_points"), F.coalesce("questions", F.lit(0)).alias("questions"), "last_used"
    )


def generate(spark: SparkSession, folder: str, providers: list[Provider] = DEFAULT_PROVIDERS) -> DataFrame:
    """Complete every question's prompt with the first provider that gives a non-empty reply."""
    done = render_prompts(spark, folder).withColumn("_c", complete_col(F.col("prompt"), providers))
    return done.select("question_id", "prompt", "_c.output", "_c.provider", "_c.error")


def invalid_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Questions that cannot be answered, with the reason."""
    q = read_table(spark, folder, "questions")
    text = ustrip(null_as_empty(F.col("query")))
    reason = F.when(text == "", F.lit("blank_query")).when(
        ~is_valid_vector(F.col("query_vec"), DIM), F.lit("bad_query_vector")
    )
    return q.withColumn("reject_reason", reason).where(F.col("reject_reason").isNotNull())


def answer_questions(
    spark: SparkSession, folder: str, providers: list[Provider] = DEFAULT_PROVIDERS, out: str | None = None
) -> DataFrame:
    """Answer each valid question from its re-ranked, cited context.

    Invalid questions go to ``<out>/quarantine``.  The model is called only
    for questions with hits; the others get the abstention answer.  Answers
    are written once to ``<out>/answers`` (so the model is never called twice
    for a question) and model errors to ``<out>/errors``.
    """
    out = out or new_work_dir(spark, "answers")
    invalid_questions(spark, folder).write.mode("overwrite").parquet(f"{out}/quarantine")
    qs, hits, _ = reranked_hits(spark, folder)
    cited = context.cited(qs.select("question_id"), hits)
    prompts = context.prompts(cited.join(qs.select("question_id", "query"), "question_id"))
    rows = cited.join(prompts, "question_id")
    sent = F.when(~F.col("abstained"), F.col("prompt"))
    rows = rows.withColumn("_c", complete_col(sent, providers))
    answer = F.when(F.col("abstained"), F.lit(context.ABSTAIN)).otherwise(F.col("_c.output"))
    rows.select(
        "question_id", answer.alias("answer"), "context", "used_chunks",
        F.col("_c.provider").alias("provider"), F.col("_c.error").alias("error"),
    ).write.mode("overwrite").parquet(f"{out}/answers")
    stored = spark.read.parquet(f"{out}/answers")
    stored.where(F.col("error").isNotNull()).select("question_id", "error").write.mode("overwrite").parquet(f"{out}/errors")
    return stored.select("question_id", "answer", "context", "used_chunks")


__all__ = [
    "generate",
    "invalid_questions",
    "answer_questions",
    "validate_queries",
    "points_table",
    "question_vectors",
    "valid_questions",
    "knn_cosine",
    "knn_l2",
    "filtered_search",
    "train_ivf_centroids",
    "build_index",
    "index_search",
    "knn_approx",
    "knn_recall_eval",
    "route_queries",
    "budget_context",
    "source_list",
    "render_prompts",
    "token_set_ratio",
    "hybrid_rerank",
    "cited_context",
    "source_usage",
    "urstrip",
]
