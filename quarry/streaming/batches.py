"""A Parquet table with one folder per micro-batch.

A batch that is replayed after a failure overwrites its own folder instead of being
applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_batch(rows: DataFrame, root: str, batch_id: int) -> None:
    """Write the rows of a micro-batch under its number."""
    rows.write.mode("overwrite").parquet(f"{root}/batches/batch={batch_id}")


def batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of all micro-batches."""
    return spark.read.schema(schema).parquet(f"{root}/batches")
