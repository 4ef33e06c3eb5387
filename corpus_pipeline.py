"""From raw documents to packed training sequences, as a row of stages.

Each stage takes (spark, docs, folder) and returns the documents that go on;
its result is written and read again before the next stage starts.  The last one
returns the token ids of every sequence, ready for training.

Null and empty texts fail the quality rules.  Null languages and sources are groups of
their own, other columns pass through until the packing, and an empty table gives none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import mixing, near_copies, packing, personal_data, quality
from quarry.llm.storage import stored
from quarry.llm.tokens import default_vocabulary
from quarry.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.clean_documents(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_copies.one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data masked."""
    return personal_data.mask(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A row for each time that the source mix takes a document."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every piece of the mix in its sequence, with its token ids."""
    return packing.pack(docs, default_vocabulary(), keep_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_copy),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
