"""Fuzzy token-set similarity (0–100) of two strings.

Tokens are white-space separated, compared as case-sensitive sets.  With
``I`` the sorted intersection and ``A``/``B`` the sorted differences, each
space-joined, the score is 100 when one set holds the other, else the best
``r(x, y) = 200 * LCS(x, y) / (|x| + |y|)`` over (I, I+A), (I, I+B) and
(I+A, I+B), LCS being the longest common character subsequence.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import functions as F


#: Pairs whose characters are compared side by side, if one text of each has at most so many.
TOGETHER, SHORT = 512, 256


def lcs_length(a: str, b: str) -> int:
    """Longest common subsequence length, bit-parallel over the shorter string."""
    if len(a) > len(b):
        a, b = b, a
    if not a:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def _points(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The code points of all texts, each with the number of its text and its place there."""
    sizes = np.array([len(t) for t in texts])
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return points, np.repeat(np.arange(len(texts)), sizes), np.arange(len(points)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _side_by_side(short: list[str], long: list[str]) -> np.ndarray:
    """``lcs_length`` of each pair, in words of 64 bits that stand for the characters of the ``short`` text."""
    points, row, place = _points(short)
    letters, letter = np.unique(points, return_inverse=True)
    masks = np.zeros((place.max() // 64 + 1, len(short), len(letters) + 1), np.uint64)
    np.bitwise_or.at(masks, (place // 64, row, letter), np.uint64(1) << (place % 64).astype(np.uint64))
    points, row, place = _points(long)
    letter = np.searchsorted(letters, points)
    letter[np.append(letters, 0)[letter] != points] = len(letters)
    steps = np.full((max(map(len, long)), len(long)), len(letters))
    steps[place, row] = letter
    steps += np.arange(len(long)) * masks.shape[2]
    masks = masks.reshape(len(masks), -1)
    unmatched = np.full((len(masks), len(short)), ~np.uint64(0))
    for step in steps:
        carry = np.uint64(0)
        for mask, word in zip(masks, unmatched):
            met = word & mask[step]
            total = word + met
            over = total < met
            total += carry
            carry = (over | (total < carry)).astype(np.uint64)
            word[:] = total | (word - met)
    return np.bitwise_count(~unmatched).sum(axis=0, dtype=np.int64)


def lcs_lengths(a: Sequence[str], b: Sequence[str]) -> np.ndarray:
    """``lcs_length`` of each pair."""
    pairs = [(x, y) if len(x) <= len(y) else (y, x) for x, y in zip(a, b)]
    found = np.zeros(len(pairs), np.int64)
    few = sorted((i for i, (x, _) in enumerate(pairs) if 0 < len(x) <= SHORT), key=lambda i: ((len(pairs[i][0]) - 1) // 64, len(pairs[i][1])))
    for lo in range(0, len(few), TOGETHER):
        part = few[lo : lo + TOGETHER]
        found[part] = _side_by_side([pairs[i][0] for i in part], [pairs[i][1] for i in part])
    for i, (x, y) in enumerate(pairs):
        if len(x) > SHORT:
            found[i] = lcs_length(x, y)
    return found


def _compared(a: str | None, b: str | None) -> tuple[float, int, str, str]:
    """The score that the shared words give, their length, and the words of each side that are left to compare."""
    ta, tb = set((a or "").split()), set((b or "").split())
    inter = ta & tb
    if not ta or not tb or (inter and (ta <= tb or tb <= ta)):
        return 100.0 if inter else 0.0, 0, "", ""
    shared, ja, jb = (" ".join(sorted(words)) for words in (inter, ta - inter, tb - inter))
    # Joined texts start with the shared words and a space, which match in full.
    start = len(shared) + 1 if inter else 0
    return 100.0 * 2.0 * len(shared) / (len(shared) + start + min(len(ja), len(jb))), start, ja, jb


def token_set_ratios(a: Sequence[str | None], b: Sequence[str | None]) -> np.ndarray:
    """The token-set ratio of each pair."""
    if not len(a):
        return np.zeros(0)
    score, start, ja, jb = zip(*map(_compared, a, b))
    start = np.array(start)
    total = 2 * start + [len(x) + len(y) for x, y in zip(ja, jb)]
    return np.maximum(score, 100.0 * 2.0 * (start + lcs_lengths(ja, jb)) / np.maximum(total, 1))


def token_set_ratio(a: str | None, b: str | None) -> float:
    return float(token_set_ratios([a], [b])[0])


def _ratio_batch(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(token_set_ratios(a, b), dtype="float64")


def token_set_ratio_col(a, b):
    """Column expression: Arrow-batched token-set ratio of two string columns."""
    return F.pandas_udf(_ratio_batch, "double")(a, b)
