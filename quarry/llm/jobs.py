"""Training-data jobs: one function per result, ``(spark, folder) -> DataFrame``,
over the tables ``documents``, ``pages`` and ``embeddings`` in ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import best_fit, frames, main_text, mixing, near_copies, packing, personal_data, placement, quality, repeats, vector_search, whitening
from quarry.llm.tokens import default_vocabulary
from quarry.sources.tables import read_table

SHARDS = [f"shard-{i:03d}" for i in range(64)]


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document to seekable token files and index them from the files."""
    return frames.token_files(read_table(spark, folder, "documents"), default_vocabulary())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return quality.judge(docs).drop("text", "lang", "source")


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return placement.place(read_table(spark, folder, "documents").select("doc_id"), SHARDS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in sequences of at most 2,048 ids."""
    return packing.pack(read_table(spark, folder, "documents"), default_vocabulary())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix at target weights takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", "taken")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = personal_data.find_spans(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["rank"] < len(personal_data.BASE))
    return found.select("doc_id", *[count(k.name) for k in personal_data.BASE], F.sha2(personal_data.listed(base), 256).alias("base_sha256"), personal_data.listed(F.col("spans")).alias("spans"), F.size("spans").cast("long").alias("n_spans"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", "url", main_text.main_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For each vector whose id is divisible by 20, the 20 others of highest inner product."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", vector_search.whole_steps(F.col("embedding")).alias("v"))
    return vector_search.nearest(vectors, F.col("vec_id") % 20 == 0, 20)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once passages of earlier documents are removed."""
    return repeats.sha256_of_kept(read_table(spark, folder, "documents"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document, and its number of links."""
    return near_copies.near_copies(read_table(spark, folder, "documents"))


def fewest_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, whole if it fits, in as few sequences of at most 2,048 ids as possible."""
    return best_fit.pack(read_table(spark, folder, "documents"), default_vocabulary())


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the four components that vary most, scaled to unit variance."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", whitening.whole_numbers(F.col("embedding")).alias("x"))
    return whitening.whiten(vectors)
