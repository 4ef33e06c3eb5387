"""Packing of whole documents into as few sequences as possible.

Only the histogram of lengths decides how many sequences are needed, and it has
at most one entry per length, however many documents there are.  A linear program
over configurations (multisets of lengths that fit into one sequence) says how
often to use each.  Multiplicative weights solve it: lengths that lag behind gain
weight, and a knapsack by dynamic programming prices the configurations.  The
solution is rounded to whole uses, and best fit places what that leaves over.

Spark then deals the documents of each length to the places that the plan holds
for that length.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

from quarry.llm.storage import bound_batches, stored
from quarry.llm.tokens import encoder

WINDOW = 2048
#: Passes over all lengths for one program; each serves an equal share of every length.
PASSES = 4
#: How strongly the weight of a length falls with the share of it that is served.
RATE = 2.0
#: Configurations this close to the best one count as best.
CLOSE = 1e-3

Plan = list[tuple[int, Counter]]


class Knapsack:
    """The greatest value that fits into each room, lengths being used any number of times."""

    def __init__(self, values: np.ndarray):
        self.size, self.values = len(values) - 1, values
        self.best = np.zeros(len(values))  # of room r at index size - r
        for room in range(1, self.size + 1):
            at = self.size - room
            self.best[at] = max(self.best[at + 1], self._options(room).max())

    def _options(self, room: int) -> np.ndarray:
        """The best value if length 1, 2, ... is put into ``room`` first."""
        return self.best[self.size - room + 1 :] + self.values[1 : room + 1]

    def fill(self, first: int, served: np.ndarray) -> Counter:
        """A configuration close to the best of those that hold ``first``; among
        equals it takes the length that is served least."""
        lengths, room = Counter([first]), self.size - first
        while room and self.best[self.size - room] > 0:
            near = np.flatnonzero(self._options(room) >= self.best[self.size - room] * (1 - CLOSE)) + 1
            length = int(near[served[near].argmin()])
            lengths[length] += 1
            room -= length
        return lengths


def solve(counts: np.ndarray) -> tuple[Plan, float]:
    """Fractional uses of configurations that serve every length, and a lower bound
    on the number of sequences.

    ``counts[n]`` is the number of pieces of length ``n``.  The bound comes from the
    dual program: prices under which no configuration is worth more than one.
    """
    size = len(counts) - 1
    present = np.flatnonzero(counts)
    served = np.where(counts > 0, 0.0, np.inf)
    plan, bound = [], 0.0
    for done in range(PASSES):
        weights = np.exp(-RATE * np.clip(served - done / PASSES, -1, 1))
        values = np.where(counts > 0, np.arange(size + 1) * weights, -np.inf)
        knapsack = Knapsack(values)
        bound = max(bound, float(counts[present] @ values[present]) / knapsack.best[0])
        for length in present[::-1].tolist():
            behind = (done + 1) / PASSES - served[length]
            if behind > 0:
                lengths = knapsack.fill(length, served)
                uses = behind * counts[length] / lengths[length]
                plan.append((uses, lengths))
                for n, times in lengths.items():
                    served[n] += uses * times / counts[n]
    return plan, bound


def _best_fit(left: np.ndarray) -> Plan:
    """Place pieces from the longest on, each where the least room stays free.

    Equal sequences are filled together, so the work doesn't grow with the number of pieces.
    """
    by_room: list[Plan] = [[] for _ in range(len(left))]
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            room = next((r for r in range(length, len(left)) if by_room[r]), len(left) - 1)
            uses, lengths = by_room[room].pop() if by_room[room] else (count, Counter())
            times = min(room // length, count)
            filled = min(uses, count // times)
            if filled < uses and lengths:
                by_room[room].append((uses - filled, lengths))
            by_room[room - times * length].append((filled, lengths + Counter({length: times})))
            count -= filled * times
    return [entry for row in by_room for entry in row]


def plan_sequences(counts: np.ndarray) -> Plan:
    """How often to use which configuration, so that every piece has one place."""
    left, out = counts.copy(), []
    program = solve(counts)[0] if counts.any() else []
    for uses, lengths in sorted(program, key=lambda entry: -entry[0]):
        uses = min(round(uses), *(int(left[n]) // times for n, times in lengths.items()))
        if uses:
            out.append((uses, lengths))
            for n, times in lengths.items():
                left[n] -= uses * times
    return out + _best_fit(left)


def places(plan: Plan) -> np.ndarray:
    """The plan as runs of places: length, number of the run's first piece among those of
    its length, first sequence, pieces per sequence, offset of the first of them."""
    taken, rows, sequence = Counter(), [], 0
    for uses, lengths in plan:
        offset = 0
        for length, times in lengths.items():
            rows.append((length, taken[length], sequence, times, offset))
            taken[length] += uses * times
            offset += length * times
        sequence += uses
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _cut(docs: DataFrame, vocabulary: str, end_id: int, window: int, keep_ids: bool) -> DataFrame:
    """The pieces of every document; ``nth`` counts those of equal length in a partition."""
    end = struct.pack("<I", end_id)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, seen = encoder(vocabulary), TaskContext.get().partitionId(), [0] * (window + 1)
        for batch in batches:
            rows, kept = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.encode(text.as_py()) + end
                stop = (len(ids) // 4 - 1) % window + 1
                start = piece = 0
                while start < len(ids) // 4:
                    data = ids[4 * start : 4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(data), part, seen[stop - start]))
                    seen[stop - start] += 1
                    if keep_ids:
                        kept.append(data)
                    start, stop, piece = stop, stop + window, piece + 1
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * len(names)
            yield pa.RecordBatch.from_arrays(columns + [pa.array(kept, pa.binary())] * keep_ids, names=names + ["ids"] * keep_ids)

    schema = ", ".join(f"{n} long" for n in names) + ", ids binary" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def pack(docs: DataFrame, vocabulary: str, end_id: int = 0, window: int = WINDOW, keep_ids: bool = False) -> DataFrame:
    """Pack ``doc_id, text`` into few sequences of at most ``window`` ids.

    A document that fits into a sequence stays whole.  A longer one is cut into pieces of
    ``window`` ids, the first of which may be shorter.  Returns a row per piece:
    ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers),
    ``sequence_id`` and ``offset`` in the sequence; with ``keep_ids`` also the ``ids``
    themselves, which are then shuffled once.

    Null and empty texts hold only ``end_id``.  Rows that share a ``doc_id`` are packed
    one by one.  An empty table gives no rows, and other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    pieces = stored(_cut(docs, vocabulary, end_id, window, keep_ids), "pieces")
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = W.Window.partitionBy("length").orderBy("part").rowsBetween(W.Window.unboundedPreceding, -1)
    per_part = per_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = np.zeros(window + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[length] = n
    runs = places(plan_sequences(counts))
    shift = math.ceil(math.log2(counts.max() + 2))
    starts = (runs[:, 0] << shift) + runs[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = (batch.column(c).to_numpy() for c in ("length", "nth"))
            _, first, sequence, times, offset = runs[np.searchsorted(starts, (length << shift) + nth, side="right") - 1].T
            row, turn = np.divmod(nth - first, times)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence + row), pa.array(offset + turn * length)], names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    kept = ["doc_id", F.col("piece").cast("int"), "start", "length", "ids_crc32", *["ids"] * keep_ids]
    ranked = pieces.join(per_part, ["length", "part"]).select(*kept, (F.col("before") + F.col("nth")).alias("nth"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids + ", sequence_id long, offset long"
    return ranked.mapInArrow(place, schema)
