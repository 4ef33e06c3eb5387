"""Access to the Parquet tables a job reads.

Every job takes the folder holding its tables as an argument; tables are
``<folder>/<name>.parquet``.  Nothing here names a concrete location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as a table at ``path`` and read it back, for jobs that use a result twice."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
