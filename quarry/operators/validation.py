"""Validation of incoming questions, with rejected rows kept in a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import null_as_empty, ustrip


def validate_questions(questions: DataFrame, default_k: int = 5, min_k: int = 1, max_k: int = 10) -> DataFrame:
    """All questions with the stripped query, ``k`` defaulted and a ``reject_reason`` (null when valid)."""
    q = questions.withColumn("query", ustrip(null_as_empty(F.col("query")))).withColumn(
        "k", F.coalesce(F.col("k"), F.lit(default_k)).cast("int")
    )
    reason = (
        F.when(F.col("query") == "", F.lit("blank_query"))
        .when((F.col("k") < min_k) | (F.col("k") > max_k), F.lit("k_out_of_range"))
    )
    return q.withColumn("reject_reason", reason)


def write_quarantine(rows: DataFrame, path: str) -> None:
    """Append the rejected rows (``reject_reason`` set) to the quarantine table at ``path``."""
    rows.where(F.col("reject_reason").isNotNull()).write.mode("append").parquet(path)
