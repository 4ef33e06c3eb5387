"""Top-k similarity search of query vectors against a point table.

Points are dealt into blocks and queries into groups, and Spark brings each block together with
each group that it can matter to.  One task scores one pair of them with matrix products
and returns k rows per query, so its memory is bounded and no vector passes through the
driver.  A last ranking per query, which Spark limits before its shuffle, picks the overall
top k.

The matrix products are in single precision.  They only decide which pairs may be among the
best, with room for their rounding; those pairs are then scored in double precision.

With cells (see ``ivf``), a block holds points of one cell, and a query goes only to the
cells that it probes.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import new_work_dir
from quarry.sources.tables import staged

#: Points of a block and queries of a group, at most about.
BLOCK, GROUP = 262_144, 32_768
#: Pairs that are worth a task of their own.
WORTH = 1 << 26
#: Queries and points of one matrix product.  Many queries make it fast, and with few points most queries find none to keep.
ROWS, COLUMNS = 1_024, 512
#: Pairs that wait for their exact scores, at most about.
WAITING = 1 << 20


def _matrix(column: pa.ChunkedArray, order: np.ndarray | None = None) -> np.ndarray:
    """The vectors of a column as rows, in ``order`` if given."""
    chunks = [c.flatten().to_numpy(zero_copy_only=False).reshape(len(c), -1) for c in column.chunks if len(c)]
    rows = np.concatenate(chunks) if len(chunks) > 1 else chunks[0]
    return rows if order is None else rows[order]


def _exact(points: np.ndarray, queries: np.ndarray, metric: str) -> np.ndarray:
    """Exact scores row by row, the same whatever else is in the block; greater is better."""
    scores = np.empty(len(points))
    for lo in range(0, len(points), 65_536):
        p, q = points[lo : lo + 65_536].astype(np.float64), queries[lo : lo + 65_536].astype(np.float64)
        scores[lo : lo + 65_536] = -((p - q) ** 2).sum(axis=1) if metric == "l2" else (p * q).sum(axis=1) / np.sqrt((p**2).sum(axis=1) * (q**2).sum(axis=1))
    return scores


def _few_copies(points: np.ndarray, k: int) -> np.ndarray:
    """The rows of ``points`` but for those that ``k`` earlier rows equal: they can't be among the best ``k``."""
    whole = np.ascontiguousarray(points).view(np.dtype((np.void, points.shape[1] * points.itemsize))).ravel()
    order = np.argsort(whole, kind="stable")
    late = order[k:][whole[order[k:]] == whole[order[:-k]]]
    return np.delete(np.arange(len(points)), late)


def _true_at(mask: np.ndarray) -> np.ndarray:
    """Flat places of the few true values of ``mask``, found eight values at a time."""
    flat = mask.ravel()
    even = len(flat) // 8 * 8
    near = (np.flatnonzero(flat[:even].view(np.uint64))[:, None] * 8 + np.arange(8)).ravel()
    return np.concatenate([near[flat[near]], np.flatnonzero(flat[even:]) + even])


def _first_of_each(row: np.ndarray, k: int) -> np.ndarray:
    """Whether each entry is among the first ``k`` of its ``row`` (sorted)."""
    return np.arange(len(row)) - np.searchsorted(row, row) < k


def _nearest(points: np.ndarray, queries: np.ndarray, k: int, metric: str, min_score: float | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query rows, point rows and exact scores of the best ``k`` points of each query; earlier points win ties."""
    size = lambda rows: np.sqrt(np.einsum("ij,ij->i", rows, rows, dtype=np.float64))
    p_size, q_size = size(points), size(queries)
    usable = np.flatnonzero(np.isfinite(p_size) & ((p_size > 0) | (metric == "l2")))
    usable = usable[_few_copies(points[usable], k)] if len(usable) > k else usable
    asked = np.flatnonzero(np.isfinite(q_size) & ((q_size > 0) | (metric == "l2")))
    none = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    if not len(usable) or not len(asked):
        return none
    p_size, q_size = p_size[usable], q_size[asked]
    # A product is the score (for l2 without the query's own part) or up to ``spare`` too high; ``slack`` covers what else is rounded.
    rounding = (points.shape[1] + 8) * 2.0**-22
    if metric == "l2":
        unit = max(p_size.max(), q_size.max()) or 1.0
        p_square, q_square = (p_size / unit) ** 2, (q_size / unit) ** 2
        p = np.column_stack([points[usable] / unit, (rounding - 1) * p_square]).astype(np.float32)
        q = np.column_stack([2 * queries[asked] / unit, np.ones(len(asked))]).astype(np.float32)
        spare, slack, least = 2 * rounding * p_square, rounding * q_square, -np.inf
    else:
        p = np.divide(points[usable], p_size[:, None], dtype=np.float64).astype(np.float32)
        q = np.divide(queries[asked], q_size[:, None], dtype=np.float64).astype(np.float32)
        spare, slack, least = np.zeros(len(p)), np.full(len(q), rounding), -np.inf if min_score is None else min_score - rounding

    def settled(row: np.ndarray, point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of the best ``k`` pairs of each query, and their exact scores."""
        score = np.concatenate([_exact(points[usable[point[i : i + 65_536]]], queries[asked[row[i : i + 65_536]]], metric) for i in range(0, len(row), 65_536)] or [none[2]])
        order = np.lexsort((point, -score, row))
        order = order[_first_of_each(row[order], k)]
        return order, score[order]

    found = [none]
    room = np.empty(ROWS * COLUMNS, np.float32)
    for lo in range(0, len(q), ROWS):
        part = q[lo : lo + ROWS]
        bar = np.full(len(part), least)
        row, point, high = none
        waiting, count, pause = [], 0, 2 * COLUMNS
        for at in range(0, len(p), COLUMNS):
            tile = p[at : at + COLUMNS]
            near = np.matmul(part, tile.T, out=room[: len(part) * len(tile)].reshape(len(part), len(tile)))
            if at == 0 and near.shape[1] > k:
                bar = np.maximum(bar, np.partition(near - spare[:COLUMNS], -k, axis=1)[:, -k] - slack[lo : lo + ROWS])
            least_high = bar.astype(np.float32)
            hit = np.flatnonzero(near.max(axis=1) >= least_high)
            near = near[hit]
            places = _true_at(near >= least_high[hit, None])
            waiting.append((hit[places // near.shape[1]], places % near.shape[1] + at, near.ravel()[places]))
            count += len(places)
            end = at + len(tile)
            if end < pause and end < len(p) and count < WAITING:
                continue
            pause, count = 2 * end, 0
            row, point, high = (np.concatenate(c) for c in zip((row, point, high), *waiting))
            waiting = []
            # The k-th best pair so far raises the bar.
            low = high - spare[point]
            order = np.lexsort((-low, row))
            places = np.searchsorted(row[order], np.arange(len(part))) + k - 1
            full = np.flatnonzero(places < len(order))
            full = full[row[order[places[full]]] == full]
            bar[full] = np.maximum(bar[full], low[order[places[full]]] - slack[lo + full])
            kept = np.flatnonzero(high >= bar[row])
            if len(kept) > WAITING // 2:
                kept = kept[settled(row[kept] + lo, point[kept])[0]]
            row, point, high = row[kept], point[kept], high[kept]
        best, score = settled(row + lo, point)
        found.append((asked[row[best] + lo], usable[point[best]], score))
    row, point, score = (np.concatenate(c) for c in zip(*found))
    good = slice(None) if min_score is None else score >= min_score
    return row[good], point[good], score[good]


def _matching(points: pa.Table) -> Callable[[frozenset], np.ndarray]:
    """Finds the rows of the points whose payload holds every entry of a filter."""

    @functools.lru_cache(maxsize=16)
    def values(key: str) -> tuple[np.ndarray, pa.Array]:
        """The payloads' values of a key as numbers (-2 for none), and what these stand for."""
        held = pc.map_lookup(points["payload"], pa.scalar(key), "last").combine_chunks().dictionary_encode()
        return held.indices.fill_null(-2).to_numpy(), held.dictionary

    def rows(wanted: frozenset) -> np.ndarray:
        found = np.ones(len(points), bool)
        for key, value in wanted:
            numbers, names = values(key)
            found &= numbers == (-2 if value is None else names.index(value).as_py())
        return np.flatnonzero(found)

    return rows


def _search(k: int, metric: str, min_score: float | None, schema: pa.Schema):
    def run(queries: pa.Table, points: pa.Table) -> pa.Table:
        if not len(queries) or not len(points):
            return schema.empty_table()
        by_id = pc.sort_indices(points["point"]).to_numpy()
        ids = points["point"].take(pa.array(by_id))
        p, q = _matrix(points["vector"], by_id), _matrix(queries["vector"])
        if "filter" not in queries.column_names:
            parts = [_nearest(p, q, k, metric, min_score)]
        else:
            points, parts, askers = points.select(["payload"]).take(pa.array(by_id)), [], {}
            for i, wanted in enumerate(queries["filter"].to_pylist()):
                askers.setdefault(frozenset(wanted or []), []).append(i)
            matching = _matching(points)
            for wanted, rows in askers.items():
                held, rows = matching(wanted), np.array(rows)
                row, point, score = _nearest(p[held], q[rows], k, metric, min_score)
                parts.append((rows[row], held[point], score))
        row, point, score = (np.concatenate(c) for c in zip(*parts))
        return pa.table([queries["query"].take(pa.array(row)).cast(schema[0].type), ids.take(pa.array(point)).cast(schema[1].type), pa.array(score)], schema=schema)

    return run


def _deal(largest: int, cells: int, wanted: int, cores: int) -> tuple[int, int]:
    """Blocks of a cell and groups of queries: small enough for a task, and enough pairs for all cores.

    Every group gets a copy of the points, so there are no more groups than that takes.
    """
    blocks = max(1, math.ceil(largest / BLOCK))
    tasks = min(3 * cores, largest * wanted // WORTH)
    return blocks, max(1, math.ceil(wanted / GROUP), math.ceil(tasks / (blocks * max(1, cells))))


def search(
    points: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    metric: str = "cosine",
    min_score: float | None = None,
    point_key: str = "point_id",
    point_vec: str = "embedding",
    query_key: str = "question_id",
    query_vec: str = "query_vec",
    point_payload: str | None = None,
    query_filter: str | None = None,
    point_cell: str | None = None,
    query_probes: str | None = None,
) -> DataFrame:
    """Top-k points per query: ``query_key, rank, point_key, score``.

    ``metric`` is ``cosine`` (score descending) or ``l2`` (squared distance
    ascending, reported as ``score``).  Ties break by point key ascending.
    Vectors must all be of one width with no nulls; zero-norm vectors
    never match under cosine.  ``point_payload`` (a map column) and
    ``query_filter`` (a map column) restrict points to those whose payload
    holds every filter entry.  ``point_cell`` and ``query_probes`` restrict
    each query to points in its probed cells.
    """
    work = new_work_dir(points.sparkSession, "search")
    key_type = dict(queries.dtypes)[query_key]
    held = points.select(
        F.col(point_key).cast("string").alias("point"),
        F.col(point_vec).alias("vector"),
        *([F.col(point_payload).alias("payload")] if query_filter else []),
        (F.col(point_cell).cast("int") if point_cell else F.lit(0)).alias("cell"),
    )
    asked = queries.select(
        F.col(query_key).alias("query"),
        F.col(query_vec).alias("vector"),
        *([F.col(query_filter).alias("filter")] if query_filter else []),
        (F.col(query_probes).cast("array<int>") if query_probes else F.array(F.lit(0))).alias("cells"),
    )
    held, asked = staged(held, f"{work}/points"), staged(asked, f"{work}/queries")
    cells, largest = held.groupBy("cell").count().agg(F.count("*"), F.coalesce(F.max("count"), F.lit(0))).first()
    wanted = asked.count()
    blocks, groups = _deal(largest, cells, wanted, held.sparkSession.sparkContext.defaultParallelism)
    dealt = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = ["group", "cell", "block"]
    # Partitions outnumber the pairs of block and group, so that few hold two of them.
    apart = 4 * max(1, cells) * blocks * groups
    held = held.withColumn("block", dealt("point", blocks)).withColumn("group", every(groups)).repartition(apart, *deal)
    asked = asked.withColumn("group", dealt("query", groups)).withColumn("cell", F.explode("cells")).withColumn("block", every(blocks)).drop("cells").repartition(apart, *deal)
    key = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[key_type]
    schema = pa.schema([("query", key), ("point", pa.string()), ("score", pa.float64())])
    found = asked.groupBy(*deal).cogroup(held.groupBy(*deal)).applyInArrow(_search(k, metric, min_score, schema), f"query {key_type}, point string, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "point")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    score = -F.col("score") if metric == "l2" else F.col("score")
    return ranked.select(F.col("query").alias(query_key), F.col("rank").cast("int").alias("rank"), F.col("point").alias(point_key), score.alias("score"))
