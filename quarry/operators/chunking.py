"""Chunkers: one text row to many chunk rows.

Each chunker builds the array of chunk texts for a row, then
``posexplode`` numbers the chunks from 0.  No shuffle is involved, so
chunking runs in the scan stage.  All chunkers but the token-budget one are
native expressions; that one runs a tokenizer, which is Python, in Arrow
batches.
The order-dependent packers (paragraphs, lines) are ``aggregate`` folds
over one document's pieces; documents are independent, so the work
parallelises across rows.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import (
    WS,
    col_or_name,
    null_as_empty,
    splitlines,
    ustrip,
    words,
)


def _explode(df: DataFrame, keys: list[str], arr: Column, index: str, text: str) -> DataFrame:
    return df.select(*keys, F.posexplode(arr).alias(index, text)).withColumn(
        index, F.col(index).cast("int")
    )


def _joined_blocks(blocks: Column, follow: int, sep: str = "") -> Column:
    """Each block joined with the ``follow`` blocks after it.

    Arrays enter the lambdas only as ``zip_with`` arguments, so each is
    built once per row; an array named inside a lambda would be rebuilt for
    every element, which is quadratic in the text length.
    """
    joined = blocks
    for j in range(1, follow + 1):
        nxt = F.slice(blocks, j + 1, F.greatest(F.size(blocks), F.lit(1)))
        joined = F.zip_with(
            joined, nxt, lambda a, b: F.when(b.isNull(), a).otherwise(F.concat(a, F.lit(sep), b))
        )
    return joined


def _char_blocks(t: Column, step: int) -> Column:
    """Consecutive ``step``-character blocks, cut in one linear regex pass."""
    return F.regexp_extract_all(t, F.lit("(?s).{1,%d}" % step), 0)


def fixed_windows(text, size: int = 900, step: int = 780) -> Column:
    """Windows ``text[s, s+size)`` for s = 0, step, … below the length; stripped, empties dropped."""
    if step <= 0 or size <= 0:
        raise ValueError("size and step must be positive")
    t = null_as_empty(text)
    follow = max(0, -(-(size - step) // step))
    joined = _joined_blocks(_char_blocks(t, step), follow)
    pieces = F.transform(joined, lambda w: ustrip(F.substring(w, 1, size)))
    return F.filter(pieces, lambda p: p != "")


def char_windows(text, size: int = 1200, overlap: int = 200) -> Column:
    """Unstripped windows of ``size`` characters overlapping by ``overlap``; last one reaches the end."""
    step = size - overlap
    if step <= 0:
        raise ValueError("overlap must be smaller than size")
    t = null_as_empty(text)
    n = F.length(t)
    count = F.lit(1) + F.ceil(F.greatest(n - size, F.lit(0)) / F.lit(step)).cast("int")
    follow = -(-overlap // step)
    joined = _joined_blocks(_char_blocks(t, step), follow)
    windows = F.transform(joined, lambda w: F.substring(w, 1, size))
    return F.when(n > 0, F.slice(windows, 1, count)).otherwise(F.array().cast("array<string>"))


def word_windows(text, size: int = 1200, overlap: int = 200) -> Column:
    """Windows of ``size`` words stepping by ``max(1, size - overlap)``, joined by one space."""
    step = max(1, size - overlap)
    w = words(null_as_empty(text))
    n = F.size(w)
    count = F.lit(1) + F.ceil(F.greatest(n - size, F.lit(0)) / F.lit(step)).cast("int")
    starts = F.when(n > 0, F.sequence(F.lit(0), (count - 1) * step, F.lit(step))).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(starts, lambda s: F.array_join(F.slice(w, s + 1, size), " "))


def paragraphs(text) -> Column:
    """Stripped text split at newline, optional white space, newline."""
    return F.split(ustrip(null_as_empty(text)), "\\n" + WS + "*\\n")


def pack_paragraphs(paras: Column, max_len: int = 1200) -> Column:
    """Greedy packing: append while ``len(buf) + len(p) + 1 <= max_len``, joined by a blank line."""
    init = F.struct(F.array().cast("array<string>").alias("chunks"), F.lit("").alias("buf"))

    def step(acc, p):
        fits = F.length(acc["buf"]) + F.length(p) + 1 <= max_len
        grown = F.when(acc["buf"] == "", p).otherwise(F.concat(acc["buf"], F.lit("\n\n"), p))
        closed = F.when(acc["buf"] != "", F.array_append(acc["chunks"], acc["buf"])).otherwise(
            acc["chunks"]
        )
        return F.when(fits, F.struct(acc["chunks"].alias("chunks"), grown.alias("buf"))).otherwise(
            F.struct(closed.alias("chunks"), p.alias("buf"))
        )

    def finish(acc):
        return F.when(acc["buf"] != "", F.array_append(acc["chunks"], acc["buf"])).otherwise(
            acc["chunks"]
        )

    return F.aggregate(paras, init, step, finish)


def line_cost_chunks(lines: Column, target: int = 800, per_token: int = 8) -> Column:
    """Pack lines by a rough token cost ``max(1, len // per_token)``.

    A chunk closes after the line whose running cost reaches ``target``.  The
    fold carries the finished chunks, the open buffer and its cost; it names
    no array but its own accumulator, so each document is one linear pass.
    """
    init = F.struct(
        F.array().cast("array<string>").alias("chunks"),
        F.lit(None).cast("string").alias("buf"),
        F.lit(0).alias("cost"),
    )

    def step(acc, line):
        cost = acc["cost"] + F.greatest(F.lit(1), F.floor(F.length(line) / per_token).cast("int"))
        buf = F.when(acc["buf"].isNull(), line).otherwise(F.concat(acc["buf"], F.lit("\n"), line))
        reached = cost >= target
        return F.struct(
            F.when(reached, F.array_append(acc["chunks"], buf)).otherwise(acc["chunks"]).alias("chunks"),
            F.when(reached, F.lit(None).cast("string")).otherwise(buf).alias("buf"),
            F.when(reached, F.lit(0)).otherwise(cost).alias("cost"),
        )

    def finish(acc):
        return F.when(acc["buf"].isNotNull(), F.array_append(acc["chunks"], acc["buf"])).otherwise(acc["chunks"])

    return F.aggregate(lines, init, step, finish)


def sentences(text) -> Column:
    """Stripped text split at white space directly after . ! or ?; empty pieces dropped."""
    s = ustrip(null_as_empty(text))
    return F.filter(F.split(s, "(?<=[.!?])" + WS + "+"), lambda p: p != "")


def chunk_fixed(df: DataFrame, keys: list[str], text: str = "text", size: int = 900, step: int = 780) -> DataFrame:
    return _explode(df, keys, fixed_windows(F.col(text), size, step), "chunk_index", "text")


def chunk_chars(df: DataFrame, keys: list[str], text: str = "text", size: int = 1200, overlap: int = 200) -> DataFrame:
    return _explode(df, keys, char_windows(F.col(text), size, overlap), "chunk_index", "text")


def chunk_words(df: DataFrame, keys: list[str], text: str = "text", size: int = 1200, overlap: int = 200) -> DataFrame:
    return _explode(df, keys, word_windows(F.col(text), size, overlap), "chunk_index", "text")


def chunk_paragraphs(df: DataFrame, keys: list[str], text: str = "text", max_len: int = 1200) -> DataFrame:
    return _explode(df, keys, pack_paragraphs(paragraphs(F.col(text)), max_len), "chunk_index", "text")


def chunk_lines(df: DataFrame, keys: list[str], text: str = "text", target: int = 800) -> DataFrame:
    lines = splitlines(null_as_empty(F.col(text)))
    return _explode(df, keys, line_cost_chunks(lines, target), "chunk_index", "text")


def split_sentences(df: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    return _explode(df, keys, sentences(F.col(text)), "sentence_no", "text")


__all__ = [
    "chunk_fixed",
    "chunk_chars",
    "chunk_words",
    "chunk_paragraphs",
    "chunk_lines",
    "split_sentences",
    "chunk_tokens",
    "token_chunks",
    "token_chunks_col",
    "word_piece_spans",
    "fixed_windows",
    "char_windows",
    "word_windows",
    "pack_paragraphs",
    "paragraphs",
    "line_cost_chunks",
    "sentences",
    "col_or_name",
]


# ---------------------------------------------------------------- token budgets

_WORD_PIECE = re.compile(r"\w+|[^\w\s]")
_SENTENCE_BREAK = re.compile(r"(?<=[.!?])\s+")


def word_piece_spans(text: str) -> list[tuple[int, int]]:
    """Default tokenizer: words and single punctuation marks, as (start, end) offsets."""
    return [m.span() for m in _WORD_PIECE.finditer(text)]


def token_chunks(text: str | None, max_tokens: int = 200, spans=word_piece_spans) -> list[str]:
    """Chunks of at most ``max_tokens`` tokens that end at sentence ends where possible.

    Whole sentences are packed greedily; a sentence longer than the budget
    is cut into budget-sized runs of tokens.  A chunk is the original text
    from its first token's start to its last token's end.
    """
    if not text:
        return []
    toks = spans(text)
    if not toks:
        return []
    breaks = [m.start() for m in _SENTENCE_BREAK.finditer(text)]
    sentences: list[list[tuple[int, int]]] = [[]]
    b = 0
    for t in toks:
        while b < len(breaks) and breaks[b] < t[0]:
            b += 1
            if sentences[-1]:
                sentences.append([])
        sentences[-1].append(t)
    out: list[str] = []
    cur: list[tuple[int, int]] = []

    def close(run):
        if run:
            out.append(text[run[0][0] : run[-1][1]])

    for sent in sentences:
        if len(cur) + len(sent) <= max_tokens:
            cur += sent
            continue
        close(cur)
        cur = []
        while len(sent) > max_tokens:
            close(sent[:max_tokens])
            sent = sent[max_tokens:]
        cur = list(sent)
    close(cur)
    return out


def token_chunks_col(text: Column, max_tokens: int = 200, spans=word_piece_spans) -> Column:
    """``token_chunks`` as an Arrow-batched column function; ``spans`` may wrap any tokenizer with offsets."""

    def run(s: pd.Series) -> pd.Series:
        return pd.Series([token_chunks(x, max_tokens, spans) for x in s], dtype=object)

    return F.pandas_udf(run, "array<string>")(text)


def chunk_tokens(df: DataFrame, keys: list[str], text: str = "text", max_tokens: int = 200, spans=word_piece_spans) -> DataFrame:
    return _explode(df, keys, token_chunks_col(F.col(text), max_tokens, spans), "chunk_index", "text")
