"""The shared file store: a table of stored file versions with their bytes.

``corpus_files`` holds ``file_id, path, modified_at, size_bytes, content``;
a path can appear several times.  The current version of a path is the row
with the greatest ``(modified_at, file_id)``.  It is chosen on those columns alone,
so contents are not sorted or compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import utf8_lenient
from quarry.operators.collection import pick_per_key
from quarry.session import new_work_dir
from quarry.sources.tables import read_table, staged


def last_segment(path) -> Column:
    return F.substring_index(path, "/", -1)


def extension(path) -> Column:
    """Lower-cased suffix of the last path segment from its last dot ('' when none).

    Leading dots do not start a suffix, so ``.DS_Store`` has none.
    """
    name = F.regexp_replace(last_segment(path), "^\\.+", "")
    return F.when(name.contains("."), F.lower(F.regexp_extract(name, "(\\.[^.]*)$", 1))).otherwise(F.lit(""))


def stem(path) -> Column:
    """Last segment without its last suffix (leading dots kept)."""
    seg = last_segment(path)
    lead = F.regexp_extract(seg, "^(\\.*)", 1)
    rest = F.regexp_replace(seg, "^\\.+", "")
    body = F.when(rest.contains("."), F.regexp_replace(rest, "\\.[^.]*$", "")).otherwise(rest)
    return F.concat(lead, body)


def latest_versions(files: DataFrame) -> DataFrame:
    """One row per path: its latest version by (modified_at, file_id)."""
    return pick_per_key(files, "path", ["modified_at", "file_id"], latest=True)


def store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "corpus_files")


def current_files(spark: SparkSession, folder: str, prefix: str, where: Column | None = None) -> DataFrame:
    """Latest versions of the paths under ``prefix`` (filtered before the aggregation)."""
    f = store(spark, folder).where(F.col("path").startswith(prefix))
    if where is not None:
        f = f.where(where)
    return newest_rows(f, "path", ["modified_at", "file_id"])


def newest_rows(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The last row of each key by ``order``, which ends with a unique id.

    The ids of these rows are stored first.  So Spark knows how many there are when it
    plans the join, and sends them to the wide rows unless they are too many.
    """
    row_id = order[-1]
    ids = rows.groupBy(key).agg(F.max(F.struct(*order)).alias("last")).select(F.col("last")[row_id].alias(row_id))
    ids = staged(ids, new_work_dir(rows.sparkSession, "newest"))
    return rows.join(ids, row_id, "left_semi").select(*rows.columns)


def with_text(files: DataFrame) -> DataFrame:
    """Adds ``text``: content decoded as UTF-8 with invalid bytes dropped."""
    return files.withColumn("text", utf8_lenient(F.col("content")))
