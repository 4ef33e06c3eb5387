"""Result memoisation keyed by a declared fingerprint.

A stored result table holds ``op, path, size_bytes, modified_at, result``.
A file is a miss when no stored row with its fingerprint has a non-empty
result.  Fingerprints are joined as plain columns (no hashing), so a
changed size or timestamp is always a miss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINGERPRINT = ["op", "path", "size_bytes", "modified_at"]
RESULT_SCHEMA = "op string, path string, size_bytes bigint, modified_at timestamp, result string"


def with_fingerprint(files: DataFrame, op: str) -> DataFrame:
    return files.withColumn("op", F.lit(op))


def usable(results: DataFrame) -> DataFrame:
    """Stored fingerprints with a non-empty result (one row per fingerprint)."""
    ok = results.where(F.col("result").isNotNull() & (F.col("result") != ""))
    return ok.groupBy(*FINGERPRINT).agg(F.max("result").alias("result"))


def misses(files: DataFrame, results: DataFrame) -> DataFrame:
    """Files (with ``op``) whose fingerprint has no usable stored result."""
    return files.join(usable(results).select(*FINGERPRINT), FINGERPRINT, "left_anti")


def joined(files: DataFrame, results: DataFrame) -> DataFrame:
    """Every file with its usable stored result (null when none)."""
    return files.join(usable(results), FINGERPRINT, "left")
