"""Structured Streaming jobs: the point collection, the kb collection and slow calls.

All three read a folder of Parquet files as a stream, keep their progress
in a checkpoint folder and can stop and resume at any micro-batch:

* ``point_write_stream`` — every micro-batch appends its valid writes (the
  last per point within the batch) to an upsert log; invalid writes go to a
  quarantine folder of the same batch.  The collection is the last write
  per point over the log, so late, older writes change nothing.
* ``ingest_stream`` — every micro-batch indexes its knowledge-base files as
  ``ingest_corpus`` does and appends one row per file version holding all
  of its chunks; the collection is the chunks of the latest version of each
  path, so a newer version replaces all chunks of an older one.
* ``slow_call_stream`` — slow calls are de-duplicated on ``call_id`` by the
  streaming state store and appended exactly once to a Parquet log by the file
  sink.  The store forgets an id once the log times are past it by more than the
  longest delay; copies that come even later are recognised by their log time.

``run`` starts a query with the ``availableNow`` trigger, which processes
what is in the folder and stops; a scheduler can run it again later, or use
a processing-time trigger for a long-running job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.vectors import reject_reason
from quarry.operators import collection as coll
from quarry.operators.calls import metric_columns
from quarry.plans import corpus
from quarry.sources import files as fs
from quarry.streaming.batches import append_batch, batches

DIM = 64
POINT_ORDER = ["batch_id", "write_id"]
POINT_LOG_SCHEMA = (
    "point_id string, source string, chunk int, ext string, text string, embedding array<float>, "
    "write_id bigint, batch_id bigint"
)
VERSION_ORDER = ["modified_at", "file_id"]
CHUNKS = "array<struct<point_id:string,chunk:int,text:string,embedding:array<float>>>"
VERSION_LOG_SCHEMA = f"path string, modified_at timestamp, file_id bigint, ext string, chunks {CHUNKS}"


def file_stream(spark: SparkSession, landing: str, schema, max_files_per_trigger: int = 1) -> DataFrame:
    """A Parquet folder read as a stream, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )


def run(query_builder, checkpoint: str) -> StreamingQuery:
    """Start with the ``availableNow`` trigger and wait until the folder is drained."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


# ---------------------------------------------------------------- point writes


def point_batch_writer(root: str, dim: int = DIM) -> Callable[[DataFrame, int], None]:
    def apply(batch: DataFrame, batch_id: int) -> None:
        bad = batch.withColumn("reject_reason", reject_reason(F.col("embedding"), dim))
        bad.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(
            f"{root}/_quarantine/mb={batch_id:012d}"
        )
        winners = coll.upsert(batch, dim).select(
            "point_id", "source", "chunk", "ext", "text", "embedding", "write_id", "batch_id"
        )
        append_batch(winners, root, batch_id)

    return apply


def point_write_stream(writes: DataFrame, root: str, checkpoint: str, dim: int = DIM) -> StreamingQuery:
    """Apply a stream of point writes to the collection at ``root``."""
    return run(writes.writeStream.foreachBatch(point_batch_writer(root, dim)), checkpoint)


def points_view(spark: SparkSession, root: str) -> DataFrame:
    """The collection kept by ``point_write_stream``."""
    return coll.pick_per_key(batches(spark, root, POINT_LOG_SCHEMA), "point_id", POINT_ORDER).select(*coll.POINT_COLUMNS)


# ---------------------------------------------------------------- knowledge-base files


def ingest_batch_writer(root: str, dim: int = DIM, model: Callable | None = None) -> Callable[[DataFrame, int], None]:
    def apply(batch: DataFrame, batch_id: int) -> None:
        visible = batch.where(F.col("path").startswith("kb/") & ~fs.last_segment(F.col("path")).rlike("^[._]"))
        latest = fs.latest_versions(visible)
        files = fs.with_text(latest.withColumn("ext", fs.extension(F.col("path"))))
        version = ["path", "ext", "modified_at", "file_id"]
        pieces = corpus.file_chunks(files, keep=version[2:]).select(*version, F.posexplode_outer("pieces").alias("chunk", "text"))
        chunks = corpus.embedded(pieces.withColumn("point_id", coll.point_id(F.col("path"), F.col("chunk"))), dim, model)
        # A version without text counts too: it replaces the chunks of the one before.
        held = F.when(F.col("chunk").isNotNull(), F.struct("point_id", "chunk", "text", "embedding"))
        versions = chunks.groupBy(*version).agg(F.collect_list(held).cast(CHUNKS).alias("chunks"))
        append_batch(versions, root, batch_id)

    return apply


def ingest_stream(files: DataFrame, root: str, checkpoint: str, dim: int = DIM, model: Callable | None = None) -> StreamingQuery:
    """Keep the kb collection at ``root`` current from a stream of stored files."""
    return run(files.writeStream.foreachBatch(ingest_batch_writer(root, dim, model)), checkpoint)


def kb_view(spark: SparkSession, root: str) -> DataFrame:
    """The kb collection kept by ``ingest_stream``: chunks of each path's latest version."""
    cur = coll.pick_per_key(batches(spark, root, VERSION_LOG_SCHEMA), "path", VERSION_ORDER)
    out = cur.select("path", "ext", F.explode("chunks").alias("c"))
    return out.select(
        F.col("c.point_id").alias("point_id"),
        F.col("path").alias("source"),
        F.col("c.chunk").alias("chunk"),
        "ext",
        F.col("c.text").alias("text"),
        F.col("c.embedding").alias("embedding"),
    )


# ---------------------------------------------------------------- slow calls


def slow_call_stream(calls: DataFrame, log_dir: str, checkpoint: str, slow_ms: int = 2000, longest_delay: str = "7 days") -> StreamingQuery:
    """Append each slow call's metrics to the Parquet log at ``log_dir`` exactly once.

    Records may arrive ``longest_delay`` behind the latest ``logged_at`` seen; a record further
    behind is taken for a copy.
    """
    slow = calls.select(*metric_columns(), "logged_at").where(F.col("latency_ms") >= slow_ms)
    slow = slow.withWatermark("logged_at", longest_delay).dropDuplicatesWithinWatermark(["call_id"]).drop("logged_at")
    return run(slow.writeStream.format("parquet").option("path", log_dir).outputMode("append"), checkpoint)


def reported_calls(spark: SparkSession, log_dir: str) -> DataFrame:
    return spark.read.parquet(log_dir)


__all__ = [
    "file_stream",
    "run",
    "point_write_stream",
    "points_view",
    "ingest_stream",
    "kb_view",
    "slow_call_stream",
    "reported_calls",
]
