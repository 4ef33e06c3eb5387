"""Corpus indexing against a plain-Python version of the same rules."""

import csv
import io
import os
import uuid

import numpy as np
import pandas as pd

from quarry.operators import embedding
from quarry.plans import corpus


def _ext(path):
    name = path.rsplit("/", 1)[-1].lstrip(".")
    return ("." + name.rsplit(".", 1)[1]).lower() if "." in name else ""


def _python_chunks(files: pd.DataFrame) -> set:
    kb = files[files.path.str.startswith("kb/")]
    kb = kb[~kb.path.str.rsplit("/", n=1).str[-1].str.match(r"^[._]")]
    kb = kb.sort_values(["path", "modified_at", "file_id"]).groupby("path").tail(1)
    out = set()
    for r in kb.itertuples():
        ext = _ext(r.path)
        text = bytes(r.content).decode("utf-8", errors="ignore")
        if ext in (".md", ".txt"):
            pieces = [text[s : s + 900].strip() for s in range(0, len(text), 780)]
            pieces = [p for p in pieces if p]
        elif ext == ".csv":
            recs = list(csv.reader(io.StringIO(text, newline="")))[:2001]
            buf = io.StringIO()
            csv.writer(buf, lineterminator="\n").writerows(recs)
            pieces = [buf.getvalue()] if buf.getvalue() else []
        else:
            pieces = []
        for i, p in enumerate(pieces):
            pid = str(uuid.uuid5(uuid.NAMESPACE_URL, f"{r.path}::{i}"))
            out.add((pid, r.path, i, ext, p))
    return out


def test_ingest_corpus_rows(spark, sf_small, tmp_path):
    files = pd.read_parquet(os.path.join(sf_small, "corpus_files.parquet"))
    want = _python_chunks(files)
    got_df = corpus.ingest_corpus(spark, sf_small, out=str(tmp_path / "kb"))
    got = got_df.toPandas()
    assert set(map(tuple, got[["point_id", "source", "chunk", "ext", "text"]].itertuples(index=False))) == want
    assert got["point_id"].is_unique
    assert (got["embedding"].map(len) == corpus.DIM).all()
    again = corpus.ingest_corpus(spark, sf_small, out=str(tmp_path / "kb")).toPandas()
    a = got.sort_values("point_id").reset_index(drop=True)
    b = again.sort_values("point_id").reset_index(drop=True)
    assert a[["point_id", "text"]].equals(b[["point_id", "text"]])
    assert all(np.array_equal(x, y) for x, y in zip(a["embedding"], b["embedding"]))
    summary = spark.read.parquet(str(next((tmp_path / "kb").glob("*/summary")))).toPandas()
    assert summary["chunks"].sum() == len(want)


def test_embed_with_model_rejects_empty(spark):
    def factory():
        # A stand-in model for the test: empty vector for texts containing "none".
        def run(texts):
            return [[] if "none" in t else [float(len(t)), 1.0] for t in texts]

        return run

    df = spark.createDataFrame([(1, "abc"), (2, "none here"), (3, None)], "id int, text string")
    got = {r.id: (r.embedding, r.reject_reason) for r in embedding.embed_with(df, factory, batch_size=2).collect()}
    assert got[1] == ([3.0, 1.0], None)
    assert got[2] == (None, "empty_vector")
    assert got[3] == ([0.0, 1.0], None)


def test_hashed_vectors_unit_length(spark):
    df = spark.createDataFrame([(1, "Alpha beta beta"), (2, "!!!")], "id int, text string")
    got = {r.id: np.array(r.embedding) for r in embedding.embed_hashed(df).collect()}
    assert abs(np.linalg.norm(got[1]) - 1.0) < 1e-6
    assert not got[2].any()
