"""Files and intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from quarry.session import new_work_dir

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession, size: int = 4 << 20) -> None:
    """Let Python workers get about ``size`` bytes of rows at a time, unless the
    session sets a bound itself.  Spark's bound by rows says little about texts."""
    if not spark.conf.get(BATCH_BYTES, None):
        spark.conf.set(BATCH_BYTES, size)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table in a new shared folder and read it back.

    This cuts the lineage, so work after it survives lost executors without
    starting over, and Spark knows the table's size when it plans a join.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_file_folder(spark: SparkSession, purpose: str) -> str:
    """A new shared folder for files that tasks write themselves."""
    folder = new_work_dir(spark, purpose)
    store, path = location(folder)
    store.create_dir(path, recursive=True)
    return folder


def location(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or absolute path, and the path in it."""
    return fs.FileSystem.from_uri(path)
