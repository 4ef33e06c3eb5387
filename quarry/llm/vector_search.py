"""Exact top-k search by inner product over vector-approximation cells.

Each component is cut into cells of equal width.  A scan of the cells alone
bounds every score from both sides.  Exact vectors are then read in the order
of their upper bounds, until the next bound is below the k-th exact score.

Queries and candidates are dealt into blocks by hash.  A task searches one
block of candidates for one block of queries and returns k rows per query,
so its memory is bounded and no task sees all vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

#: Width of a cell, in integer steps of a component.
CELL = 4
CANDIDATES, QUERIES = 65_536, 4_096
#: Exact vectors read at a time.
READ = 256


def best_of_block(query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, upper: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best candidates other than ``own``; of equal
    scores the smaller id wins.  ``ids`` ascend, ``upper`` bounds the scores."""
    best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
    # The candidates that can matter: their bound reaches the k-th best lower bound.
    slack = CELL * float(np.abs(query).sum())
    if len(upper) > k + 1:
        floor = -np.partition(-upper, k)[k] - slack
        near = np.flatnonzero(upper >= floor)
    else:
        near = np.arange(len(upper))
    order = near[np.argsort(-upper[near], kind="stable")]
    for at in range(0, len(order), READ):
        if len(best) == k and upper[order[at]] < best[-1]:
            break
        read = order[at : at + READ]
        read = read[ids[read] != own]
        all_ids, scores = np.concatenate([best_ids, ids[read]]), np.concatenate([best, (vectors[read] @ query).astype(np.int64)])
        top = np.lexsort((all_ids, -scores))[:k]
        best_ids, best = all_ids[top], scores[top]
    return best_ids, best


def _search(k: int):
    def run(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        out = []
        candidates = candidates.sort_values("vec_id", kind="stable")
        for width, part in candidates.groupby(candidates["v"].map(len)):
            asked = queries[queries["v"].map(len) == width]
            if asked.empty:
                continue
            ids, vectors = part["vec_id"].to_numpy(), np.stack(part["v"].to_numpy()).astype(np.float64)
            middles = (np.floor(vectors / CELL) * CELL + CELL / 2).astype(np.float32)
            for own, v in zip(asked["vec_id"], asked["v"]):
                query = np.asarray(v, np.float64)
                reach = CELL / 2 * float(np.abs(query).sum())
                # One part in 10,000 covers the rounding of single precision.
                bound = (middles @ query.astype(np.float32)).astype(np.float64)
                upper = bound + reach + 1e-4 * (np.abs(bound) + reach) + 1
                found, scores = best_of_block(query, own, ids, vectors, upper, k)
                out.append(pd.DataFrame({"query_id": own, "vec_id": found, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return run


def whole_steps(vector: Column, steps: int = 64) -> Column:
    """Each component as ``floor(steps * x)``; null if the vector is null or
    empty, or any component is null or not finite."""
    sound = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("int")))


def nearest(vectors: DataFrame, asked: Column, k: int) -> DataFrame:
    """The ``k`` best other vectors of each row for which ``asked`` holds.

    ``vectors`` holds ``vec_id`` and integer components ``v``; rows with a null
    in either take no part, and vectors of different lengths never meet.
    Returns ``query_id, rank, vec_id, score``, fewer than ``k`` rows if there are
    fewer candidates.  Repeated rows of an id are searched once.
    """
    rows = vectors.where("vec_id is not null and v is not null").select(F.col("vec_id").cast("long"), "v")
    rows = rows.groupBy("vec_id").agg(F.min("v").alias("v"))
    total, questions = rows.agg(F.count("*"), F.count_if(asked)).first()
    blocks, groups = max(1, math.ceil(total / CANDIDATES)), max(1, math.ceil(questions / QUERIES))
    dealt = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select("vec_id", "v", dealt(blocks, 1).alias("block"), every(groups).alias("group"))
    queries = rows.where(asked).select("vec_id", "v", dealt(groups, 2).alias("group"), every(blocks).alias("block"))
    found = queries.groupBy("group", "block").cogroup(candidates.groupBy("group", "block")).applyInPandas(_search(k), "query_id long, vec_id long, score long")
    best = W.Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
