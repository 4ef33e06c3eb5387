"""Near copies by a chosen-path join on sets of word shingles.

Documents with equal sets are one row from the start.  Every run then sends
each set down a path of sampled tokens: documents that sample the same token
share a node, and a node with many documents is split on a further token,
sampled anew for that path.  Similar sets sample the same tokens with the
probability of their similarity.  Runs repeat until the wanted recall.

Small nodes are compared in full.  A node that stays large holds documents
that are much alike; it is cut into blocks, and each task compares two
blocks.  Short sketches pick the documents that have a likely partner; only
their sets travel, and the similarity is exact.  A pair is judged in the
first run that brings it together, so links are counted once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.storage import bound_batches, stored
from quarry.llm.words import Words, grams, in_parts, mix, words_of

_SET = "size long, key1 long, key2 long, sketch binary, nodes array<long>"
_SEEDS = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


@dataclass(frozen=True)
class Join:
    """``small``: documents of a node that is compared at once; ``block``: of a
    block of a node that can't be split; ``slack``: how far a sketch's estimate
    may lie below the wanted similarity (4 standard errors for 64 samples)."""

    words: int = 5
    similarity: float = 0.8
    recall: float = 0.995
    depth: int = 3
    small: int = 100
    block: int = 2_000
    sketch: int = 64
    slack: float = 0.2

    @property
    def runs(self) -> int:
        return math.ceil(math.log(1 - self.recall) / math.log(1 - self.similarity**self.depth))


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles as (document, hash), ordered by both.  A text of fewer
    than ``n`` words is one shingle."""
    at, hashes = grams(words, n)
    docs = words.doc[at]
    counts = words.counts()
    for k in range(1, n):
        some, short = grams(words, k)
        fits = counts[words.doc[some]] == k
        docs, hashes = np.concatenate([docs, words.doc[some[fits]]]), np.concatenate([hashes, short[fits]])
    order = np.lexsort((hashes, docs))
    docs, hashes = docs[order], hashes[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (hashes[1:] != hashes[:-1])
    return docs[new], hashes[new]


def _describe(join: Join):
    """Size, identity, sketch and node of each run and depth for a column of texts."""

    def run(texts: pa.Array) -> pa.Array:
        n = len(texts)
        docs, x = shingles(words_of(texts), join.words)
        starts = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]])) if len(docs) else np.zeros(0, np.int64)
        full, sizes = docs[starts], np.diff(np.append(starts, len(docs)))
        key1, key2 = np.zeros(n, np.int64), np.zeros(n, np.int64)
        sketch, nodes = np.zeros((n, join.sketch), "<u2"), np.zeros((n, join.runs * join.depth), np.int64)
        if len(full):
            least = lambda values: np.minimum.reduceat(values, starts)
            key1[full], key2[full] = np.add.reduceat(x, starts).view(np.int64), np.add.reduceat(mix(x), starts).view(np.int64)
            for i in range(join.sketch):
                sketch[full, i] = mix(least(x * _SEEDS[i])) & np.uint64(0xFFFF)
            for r in range(join.runs):
                seed = _SEEDS[join.sketch + r]
                path = mix(least((x ^ seed) * seed) + seed)
                for d in range(join.depth):
                    nodes[full, r * join.depth + d] = path.view(np.int64)
                    if d + 1 < join.depth:
                        path = mix(path ^ least((x ^ np.repeat(path, sizes)) * seed))
        size = np.bincount(docs, minlength=n)
        columns = [pa.array(size, pa.int64()), pa.array(key1), pa.array(key2), pa.array([row.tobytes() for row in sketch], pa.binary()), pa.array(list(nodes), pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, names=[c.split()[0] for c in _SET.split(", ")])

    return F.arrow_udf(in_parts(run), _SET)


def _nodes(sets: DataFrame, join: Join) -> DataFrame:
    """``key1, key2, run, node, parts``: the node of each set in each run, where it
    is not alone; ``parts`` is 1 or the number of blocks of a large node."""
    depth = join.depth
    levels = F.transform(F.sequence(F.lit(0), F.lit(join.runs - 1)), lambda r: F.struct(r.alias("run"), F.slice("nodes", r * depth + 1, depth).alias("path")))
    left = stored(sets.select("key1", "key2", F.inline(levels)), "near-copy-paths")
    found = None
    for d in range(depth):
        last = d + 1 == depth
        node = F.col("path")[d]
        counts = left.groupBy(node.alias("node")).agg(F.count("*").alias("n")).where("n > 1")
        joined = left.join(counts, node == F.col("node"))
        done = joined if last else joined.where(F.col("n") <= join.small)
        parts = F.when(F.col("n") <= join.block, 1).otherwise(F.ceil(F.col("n") / join.block)).cast("int")
        done = done.select("key1", "key2", "run", "node", parts.alias("parts"))
        found = done if found is None else found.union(done)
        if not last:
            left = stored(joined.where(F.col("n") > join.small).select("key1", "key2", "run", "path"), "near-copy-paths")
    return found


def _in_blocks(rows: DataFrame) -> DataFrame:
    """Send each set of a large node to every pair of blocks with its own."""
    own = F.pmod(F.xxhash64("key1", "key2"), F.col("parts")).cast("int")
    each = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = rows.withColumn("own", own).withColumn("other", each).withColumn("cell", F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")))
    # -1: the cell compares the sets of one block with each other.
    return dealt.withColumn("own", F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own"))).drop("node", "parts", "other")


def _cells(table: pa.Table) -> Iterator[tuple[np.ndarray, int]]:
    """The rows of each cell of a group of cells, and its run."""
    cells, runs = table.column("cell").to_numpy(), table.column("run").to_numpy()
    order = np.argsort(cells, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], cells[order][1:] != cells[order][:-1]]))
    for a, b in zip(starts, np.append(starts[1:], len(order))):
        if b - a > 1:
            yield order[a:b], int(runs[order[a]])


def _met_here(nodes: np.ndarray, own: np.ndarray, run: int) -> np.ndarray:
    """Pairs of a cell that no earlier run brought together and that no other
    pair of blocks holds.  ``nodes``: the node of each set in each run, 0 if alone."""
    here = ~np.eye(len(own), dtype=bool)
    here &= (own[:, None] != own[None, :]) | (own[:, None] < 0)
    for r in range(run):
        here &= (nodes[:, None, r] != nodes[None, :, r]) | (nodes[:, None, r] == 0)
    return here


def _matrix(column: pa.ChunkedArray, kind: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def _likely(join: Join):
    """Sets of a cell that have a likely partner, by their sketches."""

    def run(table: pa.Table) -> pa.Table:
        sketch, sizes, own = _matrix(table.column("sketch"), "<u2", join.sketch), table.column("size").to_numpy(), table.column("own").to_numpy()
        nodes = np.array(table.column("met").to_pylist(), np.int64)
        wanted = []
        for rows, at in _cells(table):
            s, n = sketch[rows], sizes[rows]
            same = np.zeros((len(rows), len(rows)), np.uint8)
            for i in range(join.sketch):
                same += s[:, None, i] == s[None, :, i]
            like = same >= (join.similarity - join.slack) * join.sketch
            like &= np.minimum(n[:, None], n) >= join.similarity * np.maximum(n[:, None], n) - 1e-9
            if np.count_nonzero(like) > len(rows):
                wanted.append(rows[(like & _met_here(nodes[rows], own[rows], at)).any(1)])
        found = table.select(["key1", "key2", "run", "cell", "own", "copies", "rep", "met"]).take(pa.array(np.concatenate([np.zeros(0, np.int64), *wanted])))
        return found.set_column(7, "met", found.column("met").cast(pa.list_(pa.int64())))

    return run


def common(rows: np.ndarray, tokens: np.ndarray, n: int) -> np.ndarray:
    """How many tokens each two of ``n`` sets share, from (set, token) pairs: a
    product of 0-1 matrices, some thousand tokens at a time."""
    _, index, times = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = times[index] > 1
    rows, index = rows[shared], (np.cumsum(times > 1) - 1)[index[shared]]
    order = np.argsort(index, kind="stable")
    rows, index = rows[order], index[order]
    total = np.zeros((n, n), np.float32)
    width = 4096
    for lo in range(0, int(index[-1]) + 1 if len(index) else 0, width):
        a, b = np.searchsorted(index, [lo, lo + width])
        part = np.zeros((n, min(width, int(index[-1]) + 1 - lo)), np.float32)
        part[rows[a:b], index[a:b] - lo] = 1
        total += part @ part.T
    return total


def _linked(join: Join):
    """The exact links of each cell: how many a set has, and the smallest
    representative that it reaches in the cell."""

    def run(table: pa.Table) -> pa.Table:
        sets, own = table.column("set").to_pylist(), table.column("own").to_numpy()
        nodes = np.array(table.column("met").to_pylist(), np.int64)
        copies, reps = table.column("copies").to_numpy(), table.column("rep").to_numpy()
        out = [np.zeros((0, 3), np.int64)]
        for rows, at in _cells(table):
            mine = [np.frombuffer(sets[i], "<u8") for i in rows]
            sizes = np.array([len(m) for m in mine])
            both = common(np.repeat(np.arange(len(rows)), sizes), np.concatenate(mine), len(rows))
            links = both >= join.similarity * (sizes[:, None] + sizes - both) - 1e-3
            links &= _met_here(nodes[rows], own[rows], at)
            if not links.any():
                continue
            root = reps[rows]
            while True:
                near = np.where(links, root[None, :], np.iinfo(np.int64).max).min(1)
                if (near >= root).all():
                    break
                root = np.minimum(root, near)
            some = links.any(1)
            out.append(np.stack([reps[rows], links @ copies[rows], root], 1)[some])
        done = np.concatenate(out)
        return pa.table({"rep": done[:, 0], "links": done[:, 1], "root": done[:, 2]})

    return run


def _sets(join: Join):
    def run(texts: pa.Array) -> pa.Array:
        docs, x = shingles(words_of(texts), join.words)
        ends = np.searchsorted(docs, np.arange(len(texts) + 1))
        return pa.array([x[a:b].astype("<u8").tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())

    return F.arrow_udf(in_parts(run), "binary")


def _may_be_wanted(docs: DataFrame, wanted: DataFrame, bits: int = 1 << 23) -> DataFrame:
    """Drop most rows of ``docs`` whose id is not among ``wanted.rep``, ahead of the
    exact join, so that their texts are not shuffled.  The filter is a bitmap of
    fixed size, so its broadcast is at most ``bits / 64`` rows."""
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(bits))
    bit = lambda c: F.call_function("shiftleft", F.lit(1).cast("long"), (slot(c) % 64).cast("int"))
    marks = wanted.groupBy(F.floor(slot("rep") / 64).alias("_word")).agg(F.bit_or(bit("rep")).alias("_bits"))
    marked = docs.withColumn("_word", F.floor(slot("doc_id") / 64)).join(F.broadcast(marks), "_word")
    return marked.where(F.col("_bits").bitwiseAND(bit("doc_id")) != 0).select(*docs.columns)


def near_copies(docs: DataFrame, join: Join = Join()) -> DataFrame:
    """``doc_id, class_id, n_links`` for every row of ``doc_id, text``.

    Two documents are linked if the Jaccard similarity of their sets of
    ``words``-word shingles reaches ``similarity``.  A class is what links connect;
    its id is its smallest document id.  ``n_links`` counts the other documents
    that a document is linked to, copies included.  Texts without words are
    alone in their class.  Rows with a null id have a null class and no links,
    and rows that share an id and a text count as copies.
    """
    bound_batches(docs.sparkSession)
    plain = docs.select(F.col("doc_id").cast("long"), "text")
    described = stored(plain.select("doc_id", _describe(join)(F.col("text")).alias("s")).select("doc_id", "s.*"), "near-copy-sets")
    alive = described.where("size > 0 and doc_id is not null")
    sets = stored(alive.groupBy("key1", "key2").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("sketch").alias("sketch"), F.first("nodes").alias("nodes")), "near-copy-sets")

    nodes = stored(_nodes(sets, join), "near-copy-nodes")
    met = nodes.groupBy("key1", "key2").agg(F.map_from_entries(F.collect_list(F.struct("run", "node"))).alias("m"))
    met = met.select("key1", "key2", F.transform(F.sequence(F.lit(0), F.lit(join.runs - 1)), lambda r: F.coalesce(F.try_element_at("m", r), F.lit(0))).alias("met"))
    rows = _in_blocks(nodes).join(met, ["key1", "key2"]).join(sets.drop("nodes"), ["key1", "key2"])
    # A set of a large node is there once for each of its blocks.
    groups = max(1, (nodes.agg(F.sum("parts")).first()[0] or 0) // 20_000)
    group = F.pmod("cell", F.lit(groups))
    fields = "key1 long, key2 long, run int, cell long, own int, copies long, rep long, met array<long>"
    likely = stored(rows.groupBy(group).applyInArrow(_likely(join), fields), "near-copy-pairs")

    wanted = likely.select("rep", "key1", "key2").distinct()
    texts = _may_be_wanted(plain, wanted).join(wanted, F.col("doc_id") == F.col("rep")).select("key1", "key2", _sets(join)(F.col("text")).alias("set"))
    texts = texts.dropDuplicates(["key1", "key2"])
    groups = max(1, likely.count() // 2_000)
    found = likely.join(texts, ["key1", "key2"]).groupBy(F.pmod("cell", F.lit(groups))).applyInArrow(_linked(join), "rep long, links long, root long")
    found = stored(found, "near-copy-links")

    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    classes = components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    judged = sets.select("key1", "key2", "rep", "copies").join(links, "rep", "left").join(classes, F.col("rep") == F.col("node"), "left")
    judged = judged.select(F.col("key1").alias("k1"), F.col("key2").alias("k2"), F.coalesce("root", "rep").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"))
    ids = described.select("doc_id", "key1", "key2", (F.col("size") > 0).alias("full"))
    out = ids.join(judged, F.col("full") & (F.col("key1") == F.col("k1")) & (F.col("key2") == F.col("k2")) & F.col("doc_id").isNotNull(), "left")
    return out.select("doc_id", F.coalesce("class", "doc_id").alias("class_id"), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"))


def one_of_each(docs: DataFrame, join: Join = Join()) -> DataFrame:
    """Keep the document of smallest id of each class, with all its columns.
    Of rows that share that id one stays; rows with a null id all stay."""
    heads = near_copies(docs, join).where("doc_id = class_id").select(F.col("doc_id").alias("_head")).distinct()
    first = docs.join(heads, F.col("doc_id") == F.col("_head"), "left_semi").dropDuplicates(["doc_id"])
    return first.union(docs.where("doc_id is null"))
