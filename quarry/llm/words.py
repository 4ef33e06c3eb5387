"""Words of Arrow text columns as flat NumPy arrays.

A word is a run of bytes other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return).  UTF-8 never uses those
bytes inside a longer character, so bytes give the same words as characters.
Every function works on a whole Arrow batch at once; a batch of nulls or
empty texts simply has no words.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

_SLICE = 1 << 20
_PART = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)
#: Another factor for ``grams``, whose hashes are independent of the usual ones.
SECOND = np.uint64(0xA0761D6478BD642F)


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_BYTE_VALUE = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _BASE)


@dataclass
class Words:
    """``doc``: row of each word in the batch; ``hash``: 64-bit hash of its bytes."""

    rows: int
    doc: np.ndarray
    hash: np.ndarray

    def counts(self) -> np.ndarray:
        return np.bincount(self.doc, minlength=self.rows)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the ``n + 1`` offsets of its rows; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64)[texts.offset : texts.offset + len(texts) + 1] if at else np.zeros(len(texts) + 1, np.int64)
    if data is None or not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def in_parts(run: Callable[[pa.Array], pa.Array], size: int = _PART) -> Callable[[pa.Array], pa.Array]:
    """Let ``run``, which maps rows one by one, see a batch in parts of about
    ``size`` bytes (or one text, if it is longer), so that its memory doesn't grow
    with the number of rows in a batch."""

    def whole(texts: pa.Array) -> pa.Array:
        _, offsets = buffers(texts)
        cuts = np.searchsorted(offsets, np.arange(size, offsets[-1], size))
        bounds = np.unique([0, *cuts, len(texts)])
        if len(bounds) < 3:
            return run(texts)
        return pa.concat_arrays([run(texts[lo:hi]) for lo, hi in zip(bounds[:-1], bounds[1:])])

    return whole


def words_of(texts: pa.Array) -> Words:
    """All words of a text column, in order.  Memory beyond the text itself is
    bounded by slices of about a megabyte (or one word, if it is longer)."""
    data, offsets = buffers(texts)
    if not len(data):
        return Words(len(texts), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    solid = ~_IS_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    borders = offsets[:-1][offsets[:-1] < len(data)]
    first[borders] = solid[borders]
    starts = np.flatnonzero(first)
    hashes = np.empty(len(starts), np.uint64)
    ends = np.append(starts[1:], len(data))
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + _SLICE)))
        lo, hi = starts[i], ends[j - 1]
        at = starts[i:j] - lo
        place = np.arange(hi - lo) - np.repeat(at, ends[i:j] - starts[i:j])
        powers = np.multiply.accumulate(np.full(int(place.max()) + 1, _STEP))
        value = _BYTE_VALUE[data[lo:hi]] * powers[place]
        value[~solid[lo:hi]] = 0
        hashes[i:j] = np.add.reduceat(value, at)
        i = j
    return Words(len(texts), np.searchsorted(offsets, starts, side="right") - 1, mix(hashes))


def grams(words: Words, n: int, factor: np.uint64 = _BASE) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``n`` consecutive words of one text: the index of the first
    word of each, and a hash of its word sequence."""
    m = len(words.hash) - n + 1
    if m <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(m, np.uint64)
    for k in range(n):
        total *= factor
        total += words.hash[k : k + m]
    at = np.flatnonzero(words.doc[n - 1 :] == words.doc[:m])
    return at, mix(total[at])
