"""Packing of token streams into fixed windows by the sum-of-squares rule.

Each task packs its own documents as they come.  A document longer than a
window first fills whole windows; what remains is placed into the fill level
that keeps the sum of squared counts of part-filled windows lowest, which
keeps all levels open and so lets later documents close windows exactly.  An
array holds the number of windows at each level.

What is still open when the task's input ends is closed without waste: the
pieces of the emptiest windows are cut to fill the fullest, and the last
window is cut into sequences whose lengths are powers of two, which need no
padding.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import bound_batches
from quarry.llm.tokens import encoder

WINDOW = 2048

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
#: Bytes of ids that a task returns at a time.
BATCH = 4 << 20


@dataclass
class Piece:
    """Consecutive ids of one document; ``start`` counts its ids before them."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    def __len__(self) -> int:
        return len(self.ids) // 4

    def part(self, lo: int, hi: int) -> Piece:
        return Piece(self.doc_id, self.start + lo, self.doc_tokens, self.ids[4 * lo : 4 * hi])

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return self.part(0, n), self.part(n, len(self))


class Packer:
    """Online packing; ``add`` and ``finish`` yield closed sequences as lists of pieces."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.levels = np.zeros(window + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(window)]

    def level_for(self, size: int) -> int:
        """The level whose use by ``size`` more ids keeps the squares lowest; 0 is a new window.

        Moving a window from level h to h + size changes the sum by
        2 (count[h + size] - count[h]) + 2; a new or a closed window lacks one side.
        """
        counts = self.levels
        change = np.full(self.window - size + 1, np.iinfo(np.int64).max)
        h = np.flatnonzero(counts[: len(change)])
        change[h] = 2 * (counts[h + size] - counts[h]) + 2
        change[0] = 2 * counts[size] + 1
        closing = self.window - size
        if closing and counts[closing]:
            change[closing] = 1 - 2 * counts[closing]
        return int(len(change) - 1 - np.argmin(change[::-1]))  # of equal levels, the fullest

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        size = len(piece) % self.window
        whole = len(piece) - size
        for at in range(0, whole, self.window):
            yield [piece.part(at, at + self.window)]
        if not size:
            return
        piece = piece.part(whole, len(piece)) if whole else piece
        level = self.level_for(size)
        row = []
        if level:
            row = self.open[level].pop()
            self.levels[level] -= 1
        row.append(piece)
        if level + size == self.window:
            yield row
        else:
            self.open[level + size].append(row)
            self.levels[level + size] += 1

    def finish(self) -> Iterator[list[Piece]]:
        rest = [row for rows in reversed(self.open) for row in rows]
        self.open, self.levels = [[] for _ in range(self.window)], np.zeros(self.window + 1, np.int64)
        spare: list[Piece] = []  # taken from the emptiest windows
        last: list[Piece] = []
        while rest:
            row = rest.pop(0)
            gap = self.window - sum(map(len, row))
            while gap and (spare or rest):
                if not spare:
                    spare = rest.pop()
                piece = spare.pop()
                if len(piece) > gap:
                    piece, left = piece.cut(gap)
                    spare.append(left)
                row.append(piece)
                gap -= len(piece)
            if gap:
                last = row
            else:
                yield row
        last += spare
        while sum(map(len, last)) >= self.window:
            row, last = _split(last, self.window)
            yield row
        while last:
            row, last = _split(last, 1 << (sum(map(len, last)).bit_length() - 1))
            yield row


def _split(row: list[Piece], size: int) -> tuple[list[Piece], list[Piece]]:
    """The first ``size`` ids of a row of pieces, and the rest."""
    row, out = row[::-1], []
    while size:
        piece = row.pop()
        if len(piece) > size:
            piece, left = piece.cut(size)
            row.append(left)
        out.append(piece)
        size -= len(piece)
    return out, row[::-1]


def pack(docs: DataFrame, vocabulary: str, end_id: int = 1, window: int = WINDOW, keep_ids: bool = False) -> DataFrame:
    """Pack ``doc_id, text`` into sequences of at most ``window`` ids.

    Returns a row per piece: ``doc_id``, ``start`` (ids of the document before
    the piece), ``length``, ``ids_crc32`` (of the piece's ids as little-endian
    unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in
    the sequence; with ``keep_ids`` also the ``ids`` themselves.  Null text is an empty document, which holds only ``end_id``;
    rows that share a ``doc_id`` are packed one by one.  Nothing is shuffled:
    sequence ids hold the number of the input partition.
    """
    bound_batches(docs.sparkSession)
    end = struct.pack("<I", end_id)
    schema = PIECES + ", ids binary" * keep_ids
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, words = Packer(window), encoder(vocabulary)
        sequence = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []
        size = 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(c, pa.binary() if i == len(names) - 1 and keep_ids else pa.int64()) for i, c in enumerate(zip(*rows))]
            return pa.RecordBatch.from_arrays(columns, names=names)

        def close(done: Iterator[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, size
            for row in done:
                offset = 0
                for p in row:
                    rows.append((p.doc_id, p.start, len(p), zlib.crc32(p.ids), p.doc_tokens, sequence, offset, *[p.ids] * keep_ids))
                    offset += len(p)
                sequence += 1
                size += 4 * offset
                if size > BATCH:
                    yield batch_of(rows)
                    rows.clear()
                    size = 0

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.encode(text.as_py()) + end
                yield from close(packer.add(Piece(doc_id, 0, len(ids) // 4, ids)))
        yield from close(packer.finish())
        if rows:
            yield batch_of(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
