"""Jobs over the document table (``doc_id, text, lang, source, n_chars``) and web pages.

Every job is a narrow, shuffle-free projection except ``sensitive_audit``,
whose group-by aggregates partially before its one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import chunking, privacy, textops
from quarry.sources.tables import read_table


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def chunk_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """900-character windows every 780 characters, stripped, empties dropped."""
    return chunking.chunk_fixed(_docs(spark, folder), ["doc_id"])


def chunk_chars(spark: SparkSession, folder: str) -> DataFrame:
    """Unstripped 1,200-character windows overlapping by 200."""
    return chunking.chunk_chars(_docs(spark, folder), ["doc_id"])


def chunk_words(spark: SparkSession, folder: str) -> DataFrame:
    """Windows of 1,200 words overlapping by 200, joined by single spaces."""
    return chunking.chunk_words(_docs(spark, folder), ["doc_id"])


def chunk_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs packed greedily into chunks of about 1,200 characters."""
    return chunking.chunk_paragraphs(_docs(spark, folder), ["doc_id"])


def chunk_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines packed by a rough token cost, closing after the line that reaches 800."""
    return chunking.chunk_lines(_docs(spark, folder), ["doc_id"])


def chunk_tokens(spark: SparkSession, folder: str, max_tokens: int = 200) -> DataFrame:
    """Chunks of at most ``max_tokens`` tokens that end at sentence ends where possible."""
    return chunking.chunk_tokens(_docs(spark, folder), ["doc_id"], max_tokens=max_tokens)


def split_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Sentences split at white space after . ! or ?"""
    return chunking.split_sentences(_docs(spark, folder), ["doc_id"])


def ensure_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Each article with a labelled line appended per missing target keyword."""
    r = textops.ensure_keywords(F.col("text"))
    return _docs(spark, folder).select("doc_id", r["text"].alias("text"), r["added"].alias("added"))


def thumbnail_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Each script's topic and a short upper-case headline."""
    d = _docs(spark, folder).select("doc_id", textops.extract_topic(F.col("text")).alias("topic"))
    return d.select("doc_id", "topic", textops.make_headline(F.col("topic")).alias("headline"))


def detect_sensitive(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the sorted names of the sensitive-data rules its text matches."""
    return privacy.detect_sensitive(_docs(spark, folder))


def sensitive_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Matching documents and their characters per (source, rule)."""
    return privacy.sensitive_audit(_docs(spark, folder))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Three cleaned forms of each web page: flat text, paragraph text and a comparison key."""
    html = F.coalesce(F.col("html"), F.lit(""))
    return read_table(spark, folder, "pages").select(
        "page_id",
        textops.flat_text(html).alias("flat"),
        textops.para_text(html).alias("para"),
        textops.comparison_key(html).alias("key"),
    )


def html_to_markdown(spark: SparkSession, folder: str) -> DataFrame:
    """Each web page as Markdown-like text, without script or style content."""
    html = F.col("html")
    return read_table(spark, folder, "pages").select(
        "page_id", "url", textops.html_title(html).alias("title"), textops.html_to_markdown(html).alias("markdown")
    )
