"""Mixing of document sources to target weights.

Every source gets a target in words from its weight.  The targets are dealt
out as equal blocks of words by Sainte-Laguë apportionment (the next block goes
to the highest quotient ``target / (2 blocks + 1)``).  The documents of a source
lie in a seeded random order, and its blocks are taken from the start on.  So
all documents of a source are taken whole but the one where its blocks end.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

from quarry.llm.storage import stored
from quarry.llm.words import WORD

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 16
#: Documents that a slice of a source holds at least, if the source has them.
SLICE_DOCS = 256


def n_words(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: Sequence[int], weights: Sequence[float], share: float = SHARE, most: float = MOST_REPEATS) -> np.ndarray:
    """Split ``share`` times all words by weight; a target above ``most`` times
    its source stops there and the others share the excess by weight."""
    caps, weights = most * np.asarray(sizes, float), np.asarray(weights, float)
    out, free, left = caps.copy(), caps > 0, share * float(np.sum(sizes, dtype=float))
    while free.any():
        fair = left * weights / weights[free].sum()
        over = free & (fair > caps)
        if not over.any():
            out[free] = fair[free]
            break
        left -= caps[over].sum()
        free &= ~over
    return out


def apportion(votes: Sequence[float], seats: int) -> np.ndarray:
    """Sainte-Laguë seats; of equal quotients the first in order wins."""
    votes = np.asarray(votes, float)
    if seats <= 0 or not votes.sum() > 0:
        return np.zeros(len(votes), np.int64)
    won = np.floor(votes * (seats / votes.sum()) + 0.5).astype(np.int64)
    missing = seats - int(won.sum())
    sign = 1 if missing > 0 else -1
    # Rounding is out by at most half a seat for each; add or take back seats one by one.
    queue = [(-v / (2 * s + 1), i) if sign > 0 else (v / (2 * s - 1), -i) for i, (v, s) in enumerate(zip(votes, won)) if v > 0 and (sign > 0 or s > 0)]
    heapq.heapify(queue)
    for _ in range(abs(missing)):
        i = abs(heapq.heappop(queue)[1])
        won[i] += sign
        if sign > 0 or won[i] > 0:
            heapq.heappush(queue, (-votes[i] / (2 * won[i] + 1), i) if sign > 0 else (votes[i] / (2 * won[i] - 1), -i))
    return won


def mix(docs: DataFrame, seed: int = 0, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS, block: int = BLOCK_WORDS) -> DataFrame:
    """Say how many words of each document the mix takes.

    ``docs`` holds ``doc_id, text, source``; sources in code point order, null
    last, have the ``weights`` in turn.  Adds ``size`` (words), ``source_size``,
    ``target`` (its source's) and ``taken`` (words taken, repeats counted, at
    most ``most`` times its size); columns of these names are replaced.  Null
    and empty texts have size 0 and nothing is taken.  Equal rows are separate
    documents.  The same rows and seed give the same mix.

    A source is cut into slices by hash, so that no task holds a large source
    alone; the order of a source runs on from slice to slice.  The driver sees
    one row per source.
    """
    spark = docs.sparkSession
    named = "p_source string, p_slices long"
    counts = [(r.source, max(1, min(r["count"] // SLICE_DOCS, math.isqrt(r["count"])))) for r in docs.groupBy("source").count().collect()]
    # Both passes must cut alike: names that the caller's columns can't have.
    sized = docs.drop("size", "source_size", "target", "taken").withColumns({"size": n_words(F.col("text")), "_order": F.xxhash64(F.lit(seed), "doc_id", "text")})
    sized = sized.join(F.broadcast(spark.createDataFrame(counts, named)), F.col("source").eqNullSafe(F.col("p_source")))
    sized = sized.withColumn("_slice", F.pmod("_order", "p_slices")).drop("p_source", "p_slices")
    totals = stored(sized.groupBy("source", "_slice").agg(F.sum("size").alias("size")), "mix-slices")

    whole = {r.source: r["size"] for r in totals.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    sources = sorted(whole, key=lambda s: (s is None, (s or "").encode()))
    sizes = [whole[s] for s in sources]
    target = targets(sizes, [weights[i % len(weights)] for i in range(len(sources))], share, most).tolist()
    blocks = apportion(target, round(sum(target) / block)).tolist()
    plan = [(s, size, t, min(won * block, most * size)) for s, size, t, won in zip(sources, sizes, target, blocks)]
    planned = spark.createDataFrame(plan, "t_source string, source_size long, target double, p_words long")
    earlier = W.Window.partitionBy("source").orderBy("_slice").rowsBetween(W.Window.unboundedPreceding, -1)
    starts = totals.select(F.col("source").alias("p_source"), F.col("_slice").alias("p_slice"), F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("p_start"))
    starts = starts.join(F.broadcast(planned), F.col("p_source").eqNullSafe(F.col("t_source")))

    here = W.Window.partitionBy("source", "_slice").orderBy("_order", "doc_id", "text").rowsBetween(W.Window.unboundedPreceding, W.Window.currentRow)
    begin = F.col("p_start") + F.col("_end") - F.col("size")
    turns = F.when(F.col("source_size") > 0, F.expr("p_words div source_size")).otherwise(0)
    run = F.col("p_words") - turns * F.col("source_size")
    taken = turns * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), run - begin))
    joined = sized.withColumn("_end", F.sum("size").over(here)).join(starts, F.col("source").eqNullSafe(F.col("p_source")) & (F.col("_slice") == F.col("p_slice")))
    kept = [c for c in docs.columns if c not in ("size", "source_size", "target", "taken")]
    return joined.select(*kept, "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: a row for each time that a document is taken, with the
    columns of ``docs``.  Documents stay whole: the one where the blocks of a source
    end is taken once more if at least half of it lies in them."""
    taken = mix(docs.withColumn("_row", F.struct("*")), seed).withColumn("_times", F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int"))
    return taken.where("_times > 0").select("_row", F.explode(F.sequence(F.lit(1), "_times"))).select("_row.*")
