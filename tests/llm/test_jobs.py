"""The jobs on small tables with odd rows, against plain Python versions of what they return.  Texts are made up."""

import hashlib
import math
import re
import struct
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import jobs
from quarry.llm.tokens import default_vocabulary

TEXTS = [
    "Mail a.b@c.org or x@y, call +49 (170) 123-4567, host 10.0.0.300 or 10.0.0.1.",
    "Pay 4111 1111 1111 1111 today; not 4111 1111 1111 1112. é@ü.de",
    None, "", " \n\t ", "\n".join(f"item{i}" for i in range(3000)),
    " ".join(f"w{i % 97}" for i in range(5000)),
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen",
    "zero one two three four five six seven eight nine ten eleven twelve thirteen end",
    "日本語 text " * 40,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = tmp_path_factory.mktemp("jobs")
    rows = [(i, t, "en", [None, "a"][i % 2], len(t or "")) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{out}/documents.parquet")
    rnd = np.random.default_rng(1)
    vectors = [(i, v.tolist()) for i, v in enumerate(rnd.standard_normal((70, 6)).astype(np.float32))]
    vectors += [(80, None), (100, [None] * 6), (120, [math.nan] * 6), (140, vectors[3][1])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{out}/embeddings.parquet")
    return str(out)


@pytest.fixture(scope="module")
def ids():
    library = Tokenizer.from_file(default_vocabulary())
    return lambda text, end: [*library.encode(text or "", add_special_tokens=False).ids, end]


def _crc(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_token_files(spark, folder, ids):
    at, want = 0, []
    for i, text in enumerate(TEXTS):
        said = ids(text, 0)
        want.append((i, at, len(said), _crc(said)))
        at += len(said)
    got = jobs.token_file_index(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32")
    assert sorted(tuple(r) for r in got.collect()) == want


@pytest.mark.parametrize("job, end", [(jobs.packed_sequences, 1), (jobs.fewest_sequences, 0)])
def test_packed_pieces(spark, folder, ids, job, end):
    docs, sequences = {}, {}
    for r in job(spark, folder).collect():
        said = ids(TEXTS[r.doc_id], end)
        assert r.ids_crc32 == _crc(said[r.start : r.start + r.length])
        docs.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces, total in [*((docs[i], len(ids(t, end))) for i, t in enumerate(TEXTS)), *((s, None) for s in sequences.values())]:
        reached = 0
        for start, length in sorted(pieces):
            assert start == reached and length > 0
            reached += length
        assert reached == total if total else reached <= 2048


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data(spark, folder):
    digits = lambda m: re.sub("[^0-9]", "", m)
    base = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    for r in jobs.personal_data_spans(spark, folder).collect():
        found = [(m.start(), rank, m.end(), kind) for rank, (kind, (pattern, check)) in enumerate(base.items()) for m in re.finditer(pattern, TEXTS[r.doc_id] or "") if check(m.group())]
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [r[f"n_{kind}"] for kind in base] == [sum(f[3] == kind for f in found) for kind in base]
        assert set(listed) <= set(r.spans.split(",")) and r.n_spans == len([s for s in r.spans.split(",") if s])


def test_repeated_passages(spark, folder):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in jobs.repeated_passages(spark, folder).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {i: (len((t or "").split()), 0, sha(" ".join((t or "").split()))) for i, t in enumerate(TEXTS)}
    want[8] = (15, 13, sha("zero end"))
    assert got == want


def test_nearest_vectors(spark, folder):
    rows = {r.vec_id: [math.floor(64 * float(x)) for x in r.embedding] for r in spark.read.parquet(f"{folder}/embeddings.parquet").where("vec_id not in (80, 100, 120)").collect()}
    score = lambda a, b: sum(x * y for x, y in zip(rows[a], rows[b]))
    want = {(q, rank, i, -minus) for q in rows if q % 20 == 0 for rank, (minus, i) in enumerate(sorted((-score(q, i), i) for i in rows if i != q)[:20], 1)}
    assert {tuple(r) for r in jobs.nearest_vectors(spark, folder).select("query_id", "rank", "vec_id", "score").collect()} == want


def test_verdicts_copies_and_shards(spark, folder):
    verdicts = {r.doc_id: r for r in jobs.quality_verdicts(spark, folder).collect()}
    assert {i: (r.n_words, r.base_failed) for i, r in verdicts.items()} == {i: (len((t or "").split()), i not in (5,)) for i, t in enumerate(TEXTS)}
    assert not any(r.kept for r in verdicts.values() if r.base_failed)
    assert {r.doc_id for r in jobs.near_copy_classes(spark, folder).collect()} == set(range(len(TEXTS)))
    shards = {r.doc_id: r.shard for r in jobs.shard_placement(spark, folder).collect()}
    assert set(shards) == set(range(len(TEXTS))) and set(shards.values()) <= set(jobs.SHARDS)
