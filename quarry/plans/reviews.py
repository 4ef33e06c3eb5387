"""A labelled review dataset from a file tree, with seeded dense ids and split outputs.

Review files are ``reviews/<set>/<split>/<label>/<id>_<stars>.txt``; each
split folder may hold ``urls_<label>.txt`` whose line ``id`` (from 0) is
the review's URL.  Ids are dense from 0 over three blocks — labelled
training reviews, unlabelled training reviews, test reviews — and within a
block follow a permutation fixed by the seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import splitlines
from quarry.operators.dense import dense_index
from quarry.session import new_work_dir
from quarry.sources import files as fs

REVIEW_PATH = "^reviews/([^/]+)/(train|test)/(pos|neg|unsup)/([0-9]+)_([0-9]+)\\.txt$"
URLS_PATH = "^reviews/([^/]+)/(train|test)/urls_(pos|neg|unsup)\\.txt$"
COLUMNS = ["uid", "id", "stars", "review", "sentiment", "type", "filename", "url", "set"]
BLOCKS = ["train_labeled", "train_unsup", "test"]


def reviews(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    files = fs.current_files(spark, folder, "reviews/")
    p = F.col("path")
    rev = files.where(p.rlike(REVIEW_PATH)).select(
        F.regexp_extract(p, REVIEW_PATH, 1).alias("set"),
        F.regexp_extract(p, REVIEW_PATH, 2).alias("split"),
        F.regexp_extract(p, REVIEW_PATH, 3).alias("label"),
        F.regexp_extract(p, REVIEW_PATH, 4).cast("bigint").alias("id"),
        F.regexp_extract(p, REVIEW_PATH, 5).cast("int").alias("stars"),
        F.substring_index(p, "/", -1).alias("filename"),
        F.col("content").cast("string").alias("review"),
    )
    urls = files.where(p.rlike(URLS_PATH)).select(
        F.regexp_extract(p, URLS_PATH, 1).alias("set"),
        F.regexp_extract(p, URLS_PATH, 2).alias("split"),
        F.regexp_extract(p, URLS_PATH, 3).alias("label"),
        F.posexplode(splitlines(F.col("content").cast("string"))).alias("id", "url"),
    ).withColumn("id", F.col("id").cast("bigint"))
    rows = rev.join(urls, ["set", "split", "label", "id"], "left")
    block = (
        F.when((F.col("split") == "train") & F.col("label").isin("pos", "neg"), 0)
        .when(F.col("split") == "train", 1)
        .otherwise(2)
    )
    sentiment = F.when(F.col("label") == "pos", "Positive").when(F.col("label") == "neg", "Negative").otherwise("")
    typ = F.when(F.col("split") == "train", "Train").otherwise("Test")
    rows = rows.select(
        "id", "stars", "review", sentiment.alias("sentiment"), typ.alias("type"), "filename", "url", "set",
        block.alias("block"),
        F.xxhash64(F.lit(seed), "set", "split", "label", "id").alias("perm"),
        "label",
    )
    ranked = dense_index(rows, ["block", "perm", "set", "type", "label", "id"], "uid")
    return ranked.select(*COLUMNS, "block")


def write_outputs(ds: DataFrame, out: str, head: int = 100) -> None:
    """Seven headered CSV outputs in uid order: all, each block, and the first ``head`` of each block."""
    ordered = ds.orderBy("uid")
    ordered.select(*COLUMNS).write.mode("overwrite").option("header", True).csv(f"{out}/all")
    firsts = ds.groupBy("block").agg(F.min("uid").alias("first"))
    for b, name in enumerate(BLOCKS):
        part = ordered.where(F.col("block") == b).select(*COLUMNS)
        part.write.mode("overwrite").option("header", True).csv(f"{out}/{name}")
        top = ds.join(firsts.where(F.col("block") == b), "block").where(F.col("uid") < F.col("first") + head)
        top.orderBy("uid").select(*COLUMNS).coalesce(1).write.mode("overwrite").option("header", True).csv(
            f"{out}/{name}_first{head}"
        )


def build_review_dataset(spark: SparkSession, folder: str, seed: int = 42, out: str | None = None) -> DataFrame:
    """The labelled review table; its seven CSV outputs are written under ``out``."""
    out = out or new_work_dir(spark, "reviews")
    ds = reviews(spark, folder, seed)
    ds.write.mode("overwrite").parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    write_outputs(stored, out)
    return stored.select(*COLUMNS)
