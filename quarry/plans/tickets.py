"""Tracker jobs: link keys, flattened issues, per-section documents and plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import embedding, knn
from quarry.operators import tickets as tk
from quarry.session import new_work_dir
from quarry.sources.tables import read_table, staged


def url_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Issue key and query-free URL of every tracker link."""
    return tk.url_keys(read_table(spark, folder, "tickets"))


def flatten_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Issue rows from successful fetches: title, plain description, acceptance criteria, people."""
    return tk.flatten(read_table(spark, folder, "tickets")).select(*tk.ISSUE_COLUMNS)


def ticket_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Four indexable documents per issue from its latest successful fetch."""
    issues = tk.latest_issues(tk.flatten(read_table(spark, folder, "tickets")))
    return tk.sections(issues)


def _issues_with_hits(spark: SparkSession, folder: str, k: int, dim: int) -> DataFrame:
    """The latest version of each issue with ``hits``: the ``k`` sections of all issues nearest to ``key title``.

    Sections and queries are embedded with the hashing embedder.  Every issue's
    sections are searched, so related issues show up next to the issue's own.
    """
    issues = tk.latest_issues(tk.flatten(read_table(spark, folder, "tickets")))
    docs = tk.sections(issues).withColumn("point_id", F.col("source"))
    pts = embedding.embed_hashed(docs, "text", "embedding", dim)
    asked = issues.select("ticket_id", "key", "title", "description", F.concat_ws(" ", "key", "title").alias("q"))
    hits = knn.search(pts, embedding.embed_hashed(asked, "q", "query_vec", dim), k, query_key="ticket_id")
    found = hits.groupBy("ticket_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col("point_id").alias("source"), F.round("score", 4).alias("score")))).alias("hits")
    )
    none = F.array().cast("array<struct<rank:int,source:string,score:double>>")
    return asked.drop("q").join(found, "ticket_id", "left").withColumn("hits", F.coalesce("hits", none))


def ticket_context(spark: SparkSession, folder: str, k: int = 5, dim: int = 64) -> DataFrame:
    """Per issue: its sections indexed as documents, searched with ``key title``, and the sources found."""
    lines = F.transform("hits", lambda x: F.concat(F.lit("- "), x["source"], F.lit(" ("), x["score"].cast("string"), F.lit(")")))
    return _issues_with_hits(spark, folder, k, dim).select(
        "key", "title", F.col("hits").alias("sources"),
        F.when(F.size(lines) > 0, F.concat(F.lit("Sources:\n"), F.array_join(lines, "\n"))).otherwise(F.lit("Sources:\n(none)")).alias("sources_text"),
    )


def ticket_plans(spark: SparkSession, folder: str, k: int = 5, dim: int = 64, out: str | None = None) -> DataFrame:
    """A plan document per issue: its text, the indexed sections nearest to it and the next steps.

    A plan is named after the issue that its nearest section belongs to, so several plans can
    share a ``path``.  Each is therefore written to a folder of its own issue, ``key=<key>``,
    under ``out`` (a new work folder if not given).
    """
    out = out or new_work_dir(spark, "plans")
    issues = _issues_with_hits(spark, folder, k, dim).withColumn("sources", F.col("hits")["source"])
    plans = staged(tk.plans(issues), f"{out}/table")
    plans.select("key", "content").write.mode("overwrite").partitionBy("key").text(f"{out}/documents")
    return plans
