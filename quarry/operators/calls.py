"""Per-call resource metrics from a call log with retried (duplicated) rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRIC_COLUMNS = [
    "call_id", "func", "tag", "status", "level", "latency_ms", "cpu_percent", "rss_start", "rss_end", "rss_delta",
]


def metric_columns(wall: Column | None = None) -> list[Column]:
    wall = F.greatest(F.col("wall_s"), F.lit(1e-9)) if wall is None else wall
    cores = F.coalesce(F.col("cores"), F.lit(1))
    return [
        F.col("call_id"),
        F.col("func"),
        F.col("tag"),
        F.col("status"),
        F.when(F.col("status") == "ok", "INFO").otherwise("ERROR").alias("level"),
        F.floor(wall * 1000).cast("bigint").alias("latency_ms"),
        F.round(F.try_divide(F.col("cpu_s") / wall * 100, cores), 2).alias("cpu_percent"),
        F.round("rss_before_mb", 2).alias("rss_start"),
        F.round("rss_after_mb", 2).alias("rss_end"),
        F.round(F.col("rss_after_mb") - F.col("rss_before_mb"), 2).alias("rss_delta"),
    ]


def report(calls: DataFrame, slow_ms: int = 2000) -> DataFrame:
    """Load, errors and latency per function and UTC day.

    Percentiles are latencies that occur: the smallest that enough calls don't exceed.
    Calls are first counted per latency, so a busy function costs a task no more rows
    than it has different latencies.
    """
    day = F.to_date(F.to_utc_timestamp("started_at", F.current_timezone()))
    rows = one_per_call(calls).select(*metric_columns(), "cpu_s", day.alias("day"))
    counts = rows.groupBy("func", "day", "latency_ms").agg(
        F.count("*").alias("n"), F.count_if(~F.col("status").eqNullSafe("ok")).alias("failed"), F.sum("cpu_s").alias("cpu_s")
    )
    group = Window.partitionBy("func", "day")
    counts = counts.withColumns({"upto": F.sum("n").over(group.orderBy("latency_ms")), "all": F.sum("n").over(group)})
    reached = lambda share: F.min(F.when(F.col("upto") * 100 >= F.col("all") * share, F.col("latency_ms")))
    return counts.groupBy("func", "day").agg(
        F.sum("n").alias("calls"),
        F.sum("failed").alias("errors"),
        F.sum(F.when(F.col("latency_ms") >= slow_ms, F.col("n")).otherwise(0)).alias("slow"),
        reached(50).alias("p50_ms"),
        reached(95).alias("p95_ms"),
        F.sum("cpu_s").alias("cpu_s"),
    )


def one_per_call(calls: DataFrame) -> DataFrame:
    """Retried log rows are exact copies: keep one row per call_id (partial aggregation)."""
    return calls.dropDuplicates(["call_id"])


def metrics(calls: DataFrame, slow_ms: int = 2000, sample_rate: int = 1) -> DataFrame:
    """Metrics of sampled calls (every ``sample_rate``-th per function) at or above ``slow_ms``."""
    c = one_per_call(calls)
    if sample_rate > 1:
        w = Window.partitionBy("func").orderBy("started_at", "call_id")
        c = c.withColumn("_n", F.row_number().over(w)).where(F.col("_n") % sample_rate == 0)
    out = c.select(*metric_columns())
    return out.where(F.col("latency_ms") >= slow_ms)
