"""Indexing the knowledge-base file store into a stored vector collection.

One shuffle chooses the latest version of each path (a partial
aggregation); decoding, windowing, keying and embedding are row-parallel in
the same stage.  The collection is written to a new folder with its
dimension and metric recorded, so a rerun never overwrites what readers
see.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.pyhelpers import csv_head_col
from quarry.functions.vectors import is_valid_vector, reject_reason
from quarry.operators import chunking, embedding, textops
from quarry.operators import collection as coll
from quarry.session import new_work_dir
from quarry.sources import files as fs
from quarry.sources.tables import read_table, staged

DIM = 64
CSV_MAX_RECORDS = 2000
TEXT_EXTS = [".md", ".txt"]
CHUNK_COLUMNS = ["point_id", "source", "chunk", "ext", "text"]


def kb_files(spark: SparkSession, folder: str, prefix: str = "kb/") -> DataFrame:
    """Latest version of each path under ``prefix`` whose name starts with neither ``.`` nor ``_``."""
    visible = ~fs.last_segment(F.col("path")).rlike("^[._]")
    f = fs.current_files(spark, folder, prefix, visible)
    return fs.with_text(f.withColumn("ext", fs.extension(F.col("path"))))


def file_chunks(files: DataFrame, size: int = 900, step: int = 780, keep: list[str] | None = None) -> DataFrame:
    """Chunks per file plus ``reason`` for files that give none.

    Text files are cut into fixed windows (stripped, empties dropped); a CSV
    file is one chunk of its header and first records; other types give no
    chunks.  ``keep`` names more columns of the files to return.
    """
    ext = F.col("ext")
    pieces = (
        F.when(ext.isin(TEXT_EXTS), chunking.fixed_windows(F.col("text"), size, step))
        .when(ext == ".csv", F.filter(F.array(csv_head_col(F.col("text"), CSV_MAX_RECORDS)), lambda p: p != ""))
        .otherwise(F.array().cast("array<string>"))
    )
    reason = (
        F.when(~ext.isin(TEXT_EXTS + [".csv"]), F.concat(F.lit("unsupported type "), F.when(ext == "", F.lit("(none)")).otherwise(ext)))
        .otherwise(F.lit("empty text"))
    )
    return files.select("path", "ext", *(keep or []), pieces.alias("pieces"), reason.alias("reason"))


def chunk_rows(per_file: DataFrame) -> DataFrame:
    out = per_file.select("path", "ext", F.posexplode("pieces").alias("chunk", "text"))
    return out.select(
        coll.point_id(F.col("path"), F.col("chunk")).alias("point_id"),
        F.col("path").alias("source"),
        F.col("chunk").cast("int").alias("chunk"),
        "ext",
        "text",
    )


def corpus_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed chunks of the knowledge-base files, before embedding."""
    return chunk_rows(file_chunks(kb_files(spark, folder)))


def no_text_files(per_file: DataFrame) -> DataFrame:
    return per_file.where(F.size("pieces") == 0).select("path", "ext", "reason")


def embedded(chunks: DataFrame, dim: int = DIM, model: Callable | None = None, batch_size: int = 64) -> DataFrame:
    """Chunks with ``embedding`` from ``model`` (a factory) or the hashing embedder."""
    if model is None:
        return embedding.embed_hashed(chunks, "text", "embedding", dim)
    return embedding.embed_with(chunks, model, "text", "embedding", batch_size)


def ingest_corpus(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    dim: int = DIM,
    metric: str = "cosine",
    model: Callable | None = None,
) -> DataFrame:
    """Index the knowledge-base files into a new collection and return its points.

    Each run writes a new folder under ``out`` (a work folder if not given): ``points``,
    ``refused`` (vectors of another width), ``summary`` (documents and chunks per type) and
    ``no_text`` (files that gave no text, with the reason).
    """
    out = f"{out or new_work_dir(spark, 'collections/kb')}/{uuid.uuid4().hex}"
    per_file = staged(file_chunks(kb_files(spark, folder)), f"{out}/files")
    pts = staged(embedded(chunk_rows(per_file), dim, model), f"{out}/embedded")
    ok = F.col("reject_reason").isNull() & is_valid_vector(F.col("embedding"), dim)
    pts.where(~ok).write.parquet(f"{out}/refused")
    points = coll.write_points(pts.where(ok).select(*CHUNK_COLUMNS, "embedding"), f"{out}/points", metric)
    coll.ingest_summary(points).write.parquet(f"{out}/summary")
    no_text_files(per_file).write.parquet(f"{out}/no_text")
    return points


def page_chunks(pages: DataFrame) -> DataFrame:
    """Paragraph-packed Markdown chunks of web pages (``url, html``): ``source, chunk, text``."""
    text = textops.html_to_markdown(F.col("html"))
    chunks = chunking.pack_paragraphs(chunking.paragraphs(text))
    return pages.select(F.col("url").alias("source"), F.posexplode(chunks).alias("chunk", "text"))


def inserted(chunks: DataFrame, table: str, out: str, dim: int = DIM, model: Callable | None = None) -> DataFrame:
    """Embed chunks and add those whose points the collection at ``table`` lacks; return the table.

    Chunks without a vector of ``dim`` values are listed in ``out/refused`` with the reason.
    """
    keyed = chunks.withColumn("point_id", coll.point_id(F.col("source"), F.col("chunk")))
    points = staged(embedded(keyed, dim, model), f"{out}/embedded")
    reason = F.coalesce("reject_reason", reject_reason(F.col("embedding"), dim))
    points = points.withColumn("reject_reason", reason)
    points.where("reject_reason is not null").select("source", "chunk", "reject_reason").write.parquet(f"{out}/refused")
    return coll.insert_points(points.where("reject_reason is null").drop("reject_reason"), table)


def ingest_pages(spark: SparkSession, folder: str, table: str | None = None, out: str | None = None, dim: int = DIM, model: Callable | None = None) -> DataFrame:
    """Index fetched web pages in the collection at ``table``, by URL, and return the collection.

    Chunks that it holds already stay as they are.  Of pages with the same URL the last one
    counts.  ``out/failed`` lists the pages that gave no chunk, with the reason.  Both paths
    are new work folders if not given.
    """
    out = out or new_work_dir(spark, "pages")
    pages = read_table(spark, folder, "pages")
    usable = F.coalesce(F.btrim("url") != "", F.lit(False))
    latest = fs.newest_rows(pages.where(usable), "url", ["page_id"])
    chunks = staged(page_chunks(latest), f"{out}/chunks")
    failed = latest.join(chunks.select(F.col("source").alias("url")).distinct(), "url", "left_anti").select("page_id", "url", F.lit("no text").alias("reason"))
    failed.unionByName(pages.where(~usable).select("page_id", "url", F.lit("no url").alias("reason"))).write.parquet(f"{out}/failed")
    return inserted(chunks, table or f"{out}/points", out, dim, model)


def embed(spark: SparkSession, folder: str, dim: int = DIM, model: Callable | None = None, query_prefix: str = "") -> DataFrame:
    """Vectors for every knowledge-base chunk (document mode) and every question (query mode)."""
    docs = corpus_chunks(spark, folder).select(
        F.lit("document").alias("mode"), F.col("point_id").alias("key"), "text"
    )
    qs = read_table(spark, folder, "questions").select(
        F.lit("query").alias("mode"), F.col("question_id").cast("string").alias("key"),
        F.coalesce(F.col("query"), F.lit("")).alias("text"),
    )
    if model is None:
        d = embedding.embed_hashed(docs, dim=dim)
        q = embedding.embed_hashed(qs, dim=dim, prefix=query_prefix)
    else:
        d = embedding.embed_with(docs, model)
        q = embedding.embed_with(qs, model, prefix=query_prefix)
    return d.unionByName(q).select("mode", "key", "text", "embedding", "reject_reason")
