"""Packing of whole documents into few sequences."""

import math
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import best_fit
from quarry.llm.tokens import default_vocabulary


def _check_plan(counts):
    plan = best_fit.plan_sequences(counts)
    placed = np.zeros_like(counts)
    for uses, lengths in plan:
        assert uses > 0 and sum(n * times for n, times in lengths.items()) < len(counts)
        for n, times in lengths.items():
            placed[n] += uses * times
    assert (placed == counts).all()
    return sum(uses for uses, _ in plan)


@pytest.mark.parametrize("scale", [1, 50, 10**6])
def test_plan_is_near_the_lower_bound(scale):
    rnd = np.random.default_rng(4)
    counts = np.bincount((rnd.gamma(2, 300, 20_000).astype(int) % 2048) + 1, minlength=2049) * scale
    used = _check_plan(counts)
    _, bound = best_fit.solve(counts)
    assert math.ceil(bound) <= used <= bound * 1.005 + 2
    assert bound >= counts @ np.arange(2049) / 2048 - 1e-6


@pytest.mark.parametrize("lengths, needed", [({1: 10**9}, 488_282), ({1025: 5, 1023: 5}, 5), ({600: 8, 1400: 2}, 4), ({2048: 3, 1: 1}, 4), ({}, 0)])
def test_plan_of_few_lengths(lengths, needed):
    counts = np.zeros(2049, np.int64)
    for n, count in lengths.items():
        counts[n] = count
    assert _check_plan(counts) == needed


def test_pieces_hold_every_id_once(spark):
    """Made-up texts: nulls, blanks, a hot length, shared ids, a long list without spaces."""
    words = ["plain", "naïve", "12,5", "日本"]
    rows = [(i, " ".join(words[(i + k) % 4] for k in range(i * 7 % 400)), "extra", "extra") for i in range(200)]
    rows += [(i, "same", "extra", "extra") for i in range(300, 500)]
    rows += [(1, None, None, None), (1, "", None, None), (None, "x", None, None), (600, "\n".join(f"{i}kg" for i in range(30_000)), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string, part string").repartition(6)
    found = best_fit.pack(docs, default_vocabulary(), keep_ids=True).collect()

    library = Tokenizer.from_file(default_vocabulary())
    expected, pieces = sorted(library.encode(text or "", add_special_tokens=False).ids + [0] for _, text, *_ in rows), defaultdict(list)
    sequences = defaultdict(list)
    for r in found:
        ids = list(struct.unpack(f"<{r.length}I", r.ids))
        assert zlib.crc32(r.ids) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.piece, ids))
    documents = []
    for of_id in pieces.values():
        for start, piece, ids in sorted(of_id):
            if start:  # only one document is longer than a sequence
                assert start == len(documents[-1]) and len(ids) == 2048
                documents[-1] += ids
            else:
                assert piece == 0
                documents.append(ids)
    assert sorted(documents) == expected
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= math.ceil(sum(map(len, expected)) / 2048) + 1


def test_no_documents(spark):
    assert best_fit.pack(spark.createDataFrame([], "doc_id long, text string"), default_vocabulary()).count() == 0
