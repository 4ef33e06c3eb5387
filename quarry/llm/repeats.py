"""Passages that repeat across documents.

Windows of k consecutive words are the edges of a De Bruijn graph of the
corpus.  An edge that also lies in a document of smaller id is repeated;
consecutive repeated edges form a path, and the words that a path covers are
a repeated passage.

Edges travel as packed hashes.  Each task first settles what its own
documents decide among themselves, so an edge leaves a task once, however
many documents hold it; a passage in a third of all documents is no heavier
than another.  Groups of hash ranges then find the smallest document of each
edge and answer only those documents that must drop it.

The range of an edge comes from a second hash.  Two different windows are only
confused if they agree in 64 bits and in their range.  Ranges grow in number with the
corpus, so chance matches stay rare: about one is expected in 100 TB of text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import SECOND, buffers, grams, mix, words_of

WINDOW = 13
#: Bytes of text that a task handles at a time, and that a hash range stands for.
SLICE, RANGE = 6 << 20, 16 << 20

_EDGES = "range long, docs binary, counts binary, edges binary"
_HASH = 64 - 24


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Ids and texts of the rows with an id, ascending, a few megabytes at a time."""
    batch = batch.filter(batch.column(0).is_valid())
    if not batch.num_rows:
        return
    _, offsets = buffers(batch.column(1))
    cuts = np.searchsorted(offsets, np.arange(SLICE, offsets[-1], SLICE))
    bounds = np.unique([0, *cuts, batch.num_rows])
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        ids = batch.column(0)[lo:hi].to_numpy()
        order = np.argsort(ids, kind="stable")
        yield ids[order], batch.column(1)[lo:hi].take(pa.array(order))


def _grouped(groups: np.ndarray, ids: np.ndarray, rows: np.ndarray, edges: np.ndarray) -> pa.RecordBatch:
    """A row per group: its documents, how many edges each has there, the edges."""
    order = np.lexsort((rows, groups))
    groups, rows, edges = groups[order], rows[order], edges[order]
    run = np.flatnonzero(np.concatenate([[True], (groups[1:] != groups[:-1]) | (rows[1:] != rows[:-1])]))
    counts = np.diff(np.append(run, len(groups))).astype("<i4")
    first = np.flatnonzero(np.concatenate([[True], groups[run][1:] != groups[run][:-1]]))
    docs, out = ids[rows[run]].astype("<i8"), []
    for a, b in zip(first, np.append(first[1:], len(run))):
        lo, hi = run[a], run[b] if b < len(run) else len(edges)
        out.append((int(groups[lo]), docs[a:b].tobytes(), counts[a:b].tobytes(), edges[lo:hi].tobytes()))
    kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=["range", "docs", "counts", "edges"])


def _edges_of(window: int, ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in _slices(batch):
                words = words_of(texts)
                at, edges = grams(words, window)
                if not len(at):
                    continue
                order = np.argsort(edges, kind="stable")  # rows of an edge stay in id order
                edges, rows = edges[order], words.doc[at[order]]
                new = np.concatenate([[True], edges[1:] != edges[:-1]])
                settled = ids[rows] > ids[rows[new]][np.cumsum(new) - 1]
                spread = grams(words, window, SECOND)[1][order][new]
                hash_range = ((spread >> np.uint64(_HASH)) * np.uint64(ranges)) >> np.uint64(24)
                yield _grouped(hash_range.astype(np.int64), ids, rows[new], edges[new])
                if settled.any():
                    yield _grouped(_home(ids[rows[settled]], ranges), ids, rows[settled], edges[settled])

    return run


def _home(docs: np.ndarray, ranges: int) -> np.ndarray:
    """Groups from -1 down carry repeated edges back to their documents."""
    return -1 - (mix(docs.astype(np.uint64)) % np.uint64(ranges)).astype(np.int64)


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    read = lambda name, kind: np.concatenate([np.frombuffer(x.as_py(), kind) for x in table.column(name)])
    return np.repeat(read("docs", "<i8"), read("counts", "<i4")), read("edges", "<u8")


def _repeated(ranges: int):
    """The edges of a hash range that a smaller document holds too, on their way
    to the larger documents; what is on its way already passes."""

    def run(table: pa.Table) -> pa.Table:
        if table.column("range")[0].as_py() < 0:
            return table
        docs, edges = _unpacked(table)
        order = np.argsort(edges)
        docs, edges = docs[order], edges[order]
        new = np.concatenate([[True], edges[1:] != edges[:-1]])
        later = docs > np.minimum.reduceat(docs, np.flatnonzero(new))[np.cumsum(new) - 1]
        if not later.any():
            return table.slice(0, 0)
        ids, rows = np.unique(docs[later], return_inverse=True)
        return pa.Table.from_batches([_grouped(_home(docs[later], ranges), ids, rows, edges[later])])

    return run


def _by_document(table: pa.Table) -> pa.Table:
    docs, edges = _unpacked(table)
    order = np.argsort(docs, kind="stable")
    docs, edges = docs[order], edges[order]
    starts = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]]))
    packed = [edges[a:b].tobytes() for a, b in zip(starts, np.append(starts[1:], len(docs)))]
    return pa.table({"dropping": pa.array(docs[starts], pa.int64()), "edges": pa.array(packed, pa.binary())})


def repeated_edges(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``dropping`` (a document id) and ``edges``: packed hashes of its windows
    that also start in a document of smaller id."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, math.ceil(size / RANGE))
    edges = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_edges_of(window, ranges), _EDGES)
    found = edges.groupBy("range").applyInArrow(_repeated(ranges), _EDGES)
    return found.groupBy("range").applyInArrow(_by_document, "dropping long, edges binary")


def _cut(window: int):
    def run(texts: pa.Array, edges: pa.Array) -> pa.Array:
        words = words_of(texts)
        at, hashes = grams(words, window)
        row_key = mix(np.arange(len(texts), dtype=np.uint64) + np.uint64(1))
        dropped = [np.frombuffer(e.as_py(), "<u8") ^ row_key[i] for i, e in enumerate(edges) if e.is_valid]
        covered = np.zeros(len(words.hash) + 1, np.int64)
        if dropped:
            starts = at[np.isin(hashes ^ row_key[words.doc[at]], np.concatenate(dropped))]
            np.add.at(covered, starts, 1)
            np.add.at(covered, starts + window, -1)
        gone = np.cumsum(covered)[:-1] > 0
        counts = words.counts()
        ends = np.cumsum(counts)
        removed, kept = [], []
        for text, lo, hi in zip(texts, ends - counts, ends):
            said, out = (text.as_py() or "").encode().split(), gone[lo:hi]
            removed.append(int(out.sum()))
            kept.append(b" ".join([w for w, o in zip(said, out) if not o] if removed[-1] else said).decode())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], names=["n_words", "n_removed", "kept_text"])

    return run


def drop_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word that a repeated window of ``window`` words covers.

    ``docs`` holds ``doc_id, text``.  Windows are judged on the texts as given.
    Adds ``n_words``, ``n_removed`` and ``kept_text`` (the words left, joined by one
    space), replacing columns of those names.  Null text has no words.  Rows
    that share an id are one document for the rule and drop nothing from each
    other; rows with a null id are left whole.
    """
    cut = F.arrow_udf(_cut(window), "n_words long, n_removed long, kept_text string")
    joined = docs.join(repeated_edges(docs, window), F.col("doc_id") == F.col("dropping"), "left")
    kept = [docs[c] for c in docs.columns if c not in ("n_words", "n_removed", "kept_text")]
    return joined.select(*kept, cut(docs["text"], F.col("edges")).alias("_cut")).select(*[c for c in docs.columns if c not in ("n_words", "n_removed", "kept_text")], "_cut.*")


def sha256_of_kept(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed`` and the SHA-256 of the kept text."""
    return drop_repeats(docs.select("doc_id", "text"), window).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
