"""Vector collections kept as tables of points.

A collection is the result of applying a log of point writes.  All the
write rules (last write wins, first write wins, replace a source) are
group-by aggregations with ``max_by``/``min_by`` on a struct, which Spark
aggregates partially before the shuffle; no window sorts a whole key, so a
point or source with many writes does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.ids import uuid5
from quarry.functions.vectors import is_valid_vector

DIM = 64
POINT_COLUMNS = ["point_id", "source", "chunk", "ext", "text", "embedding", "write_id"]


def valid_writes(writes: DataFrame, dim: int = DIM, vector: str = "embedding") -> DataFrame:
    return writes.where(is_valid_vector(F.col(vector), dim))


def pick_per_key(df: DataFrame, key: str | list[str], order: list[str], latest: bool = True) -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order`` tuple.

    Each column has its own aggregate, so Spark drops those that nobody reads
    and never scans or shuffles wide columns for their sake.  All aggregates
    see the same rows in the same order, so ties fall to the same row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    pick = F.max_by if latest else F.min_by
    return df.groupBy(*keys).agg(*[pick(F.col(c), F.struct(*order)).alias(c) for c in others])


def upsert(writes: DataFrame, dim: int = DIM) -> DataFrame:
    """Last valid write per point in (batch_id, write_id) order."""
    return pick_per_key(valid_writes(writes, dim), "point_id", ["batch_id", "write_id"], latest=True)


def insert_new(writes: DataFrame, dim: int = DIM) -> DataFrame:
    """First valid write per point: later writes of an existing id change nothing."""
    return pick_per_key(valid_writes(writes, dim), "point_id", ["batch_id", "write_id"], latest=False)


def replace_by_source(writes: DataFrame, dim: int = DIM) -> DataFrame:
    """Only each source's last batch survives; within it the last write per point."""
    valid = valid_writes(writes, dim)
    last = valid.groupBy("source").agg(F.max("batch_id").alias("batch_id"))
    kept = valid.join(last, ["source", "batch_id"], "left_semi")
    return pick_per_key(kept, "point_id", ["write_id"], latest=True)


def collection(writes: DataFrame, dim: int = DIM) -> DataFrame:
    """The collection after all writes: last valid write per point, all columns."""
    return upsert(writes, dim)


def collection_info(writes: DataFrame, name: str = "kb", metric: str = "cosine", dim: int = DIM) -> DataFrame:
    """Size, dimension and metric of the collection, with the count of refused writes.

    One group-by over point_id finds each point's winning valid write and
    counts its writes; a global aggregate then sums per-point figures.
    """
    valid = is_valid_vector(F.col("embedding"), dim)
    per_point = writes.groupBy("point_id").agg(
        F.max_by(F.col("source"), F.when(valid, F.struct("batch_id", "write_id"))).alias("source"),
        F.max(valid.cast("int")).alias("has_valid"),
        F.count(F.lit(1)).alias("n_writes"),
        F.sum((~valid).cast("int")).alias("n_rejected"),
    )
    return per_point.agg(
        F.sum("has_valid").cast("bigint").alias("points"),
        F.count_distinct(F.when(F.col("has_valid") == 1, F.col("source"))).alias("sources"),
        F.sum("n_writes").cast("bigint").alias("writes"),
        F.sum("n_rejected").cast("bigint").alias("rejected"),
    ).select(
        F.lit(name).alias("name"),
        F.lit(metric).alias("metric"),
        F.lit(dim).cast("int").alias("dim"),
        F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
        "sources",
        F.coalesce("writes", F.lit(0)).cast("bigint").alias("writes"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
    )


def ingest_summary(points: DataFrame) -> DataFrame:
    """Documents (distinct sources) and chunks (points) per lower-cased file type."""
    return points.groupBy(F.lower("ext").alias("ext")).agg(
        F.count_distinct("source").alias("documents"), F.count(F.lit(1)).alias("chunks")
    )


def point_key(source: Column, chunk: Column) -> Column:
    return F.concat(source, F.lit("::"), chunk.cast("string"))


def point_id(source: Column, chunk: Column) -> Column:
    """UUIDv5 (URL name space) of ``source::chunk``."""
    return uuid5(point_key(source, chunk))


REPLY_PATHS = ["$.vector", "$.embedding", "$.values", "$.data[0].embedding", "$.embeddings[0]"]


def reply_vector(body: Column) -> Column:
    """First non-empty all-number array among the known reply shapes."""
    cands = [F.from_json(F.get_json_object(body, p), "array<double>") for p in REPLY_PATHS]
    ok = [
        F.when((F.size(c) > 0) & F.forall(c, lambda x: x.isNotNull()), c) for c in cands
    ]
    return F.coalesce(*ok)


def normalize_replies(replies: DataFrame, width: int | None = None, keep: list[str] | None = None) -> DataFrame:
    """Embedding-service replies to vectors, or a reject reason per reply.

    With ``width``, vectors of another length are rejected too.  ``keep`` names more
    columns of the replies to return.
    """
    is_object = F.json_object_keys(F.col("body")).isNotNull()
    vec = reply_vector(F.col("body"))
    reason = F.when(~is_object, F.lit("bad_json")).when(vec.isNull(), F.lit("no_vector"))
    if width is not None:
        reason = reason.when(F.size(vec) != width, F.lit("bad_width"))
    return replies.select(
        "reply_id",
        "request_key",
        F.when(reason.isNull(), vec.cast("array<float>")).alias("embedding"),
        F.when(reason.isNull(), F.size(vec)).cast("int").alias("dim"),
        reason.alias("reject_reason"),
        *(keep or []),
    )


def points_of_replies(replies: DataFrame) -> DataFrame:
    """Per model and request, the point of the latest accepted reply.

    A request key is ``source::chunk``; where no whole number follows the last ``::``, all
    of it is the source.
    """
    accepted = replies.where("reject_reason is null").select("model", "request_key", "received_at", "reply_id", "embedding")
    latest = pick_per_key(accepted, ["model", "request_key"], ["received_at", "reply_id"])
    parts = "(?s)^(.*)::([0-9]+)$"
    chunk = F.regexp_extract("request_key", parts, 2).try_cast("int")
    return latest.select(
        "model",
        uuid5(F.col("request_key")).alias("point_id"),
        F.when(chunk.isNull(), F.col("request_key")).otherwise(F.regexp_extract("request_key", parts, 1)).alias("source"),
        chunk.alias("chunk"),
        "embedding",
        "reply_id",
    )


def unanswered(replies: DataFrame) -> DataFrame:
    """Requests to send again: those without an accepted reply, how often they were
    answered, and why the last answer was refused."""
    latest = F.struct("received_at", "reply_id")
    requests = replies.groupBy("model", "request_key").agg(
        F.count("*").alias("replies"), F.max_by("reject_reason", latest).alias("last_reason"), F.count_if(F.col("reject_reason").isNull()).alias("accepted")
    )
    return requests.where("accepted = 0").drop("accepted")


def write_points(points: DataFrame, path: str, metric: str = "cosine") -> DataFrame:
    """Store points as a new Parquet table and its dimension and metric beside it, in ``<path>-info``."""
    points.write.parquet(path)
    stored = points.sparkSession.read.schema(points.schema).parquet(path)
    about = stored.agg(F.max(F.size("embedding")).alias("dim"), F.count("*").alias("points")).withColumn("metric", F.lit(metric))
    about.write.parquet(f"{path}-info")
    return stored


def insert_points(points: DataFrame, path: str) -> DataFrame:
    """Append the points whose ids the Parquet table at ``path`` lacks, and return the table.

    A missing table is created.  Of new points that share an id, one is taken.
    """
    spark = points.sparkSession
    points.limit(0).write.mode("append").parquet(path)
    table = lambda: spark.read.schema(points.schema).parquet(path)
    points.dropDuplicates(["point_id"]).join(table().select("point_id"), "point_id", "left_anti").select(*points.columns).write.mode("append").parquet(path)
    return table()
