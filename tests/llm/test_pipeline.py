"""The whole pipeline on made-up documents: packed ids are read back as texts."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm.tokens import default_vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(4)
    return [" ".join(rnd.choice(["river", "stone", "walks", "over", "green", "hills", "and", "sings", "w" + str(rnd.randint(0, 900))]) for _ in range(rnd.randint(60, 200))) for _ in range(60)]


def test_packed_ids_hold_whole_documents(spark, texts, tmp_path):
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate([*texts, texts[0], "too short", None, ""])]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    parts = {}
    for p in corpus_pipeline.run(spark, str(tmp_path)).collect():
        parts.setdefault(p.doc_id, set()).add((p.start, p.ids, p.doc_tokens))
    library = Tokenizer.from_file(default_vocabulary())
    for doc_id, pieces in parts.items():
        ids = b"".join(i.to_bytes(4, "little") for i in [*library.encode(rows[doc_id][1], add_special_tokens=False).ids, 1])
        assert all(4 * size == len(ids) and ids[4 * start : 4 * start + len(data)] == data for start, data, size in pieces)
    assert len(parts) > 30 and not {61, 62, 63} & set(parts) and len({0, 60} & set(parts)) <= 1


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
