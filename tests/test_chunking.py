import pyspark.sql.functions as F
import pytest

from quarry.operators import chunking

# Made-up strings covering white-space and line-break corner cases.
ODD = [
    "",
    " ",
    "abcdefghij",
    "a b c d e",
    "aaaa\n\nbbbbb\n \n\nc",
    "line\r\nnext\rthird\x0bfourth\x1cfifth last\n",
    "　 padded text \t\n",
    "Wait. Really?  Yes!\tNo. ok",
    "emoji 😀 text. more 😀😀 here!",
    "x" * 2500 + "\n\n" + "y" * 100,
]


def _lines(t, target):
    from quarry.functions.text import splitlines

    return chunking.line_cost_chunks(splitlines(t), target)


def test_fixture_edge_cases(spark):
    df = spark.createDataFrame([("abcdefghij",)], "text string")
    r = df.select(
        chunking.fixed_windows(F.col("text"), 4, 3).alias("a"),
        chunking.char_windows(F.col("text"), 4, 1).alias("b"),
    ).first()
    assert r["a"] == ["abcd", "defg", "ghij", "j"]
    assert r["b"] == ["abcd", "defg", "ghij"]


def test_token_chunks_budget_and_sentences():
    from quarry.operators.chunking import token_chunks, word_piece_spans

    # Made-up text for the test: three sentences of 4, 4 and 7 tokens.
    text = "One two three. Four five six! Seven eight nine ten eleven twelve?"
    assert token_chunks(text, 8) == ["One two three. Four five six!", "Seven eight nine ten eleven twelve?"]
    assert token_chunks(text, 5) == ["One two three.", "Four five six!", "Seven eight nine ten eleven", "twelve?"]
    assert token_chunks("", 5) == [] and token_chunks(None, 5) == []
    for chunk in token_chunks(text * 20, 10):
        assert len(word_piece_spans(chunk)) <= 10


def test_chunk_tokens_covers_every_token(spark, sf_small):
    from quarry.operators.chunking import word_piece_spans
    from quarry.plans import documents

    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    chunks = {}
    for r in documents.chunk_tokens(spark, sf_small).collect():
        chunks.setdefault(r.doc_id, []).append((r.chunk_index, r.text))
    for doc_id, text in docs.items():
        got = [t for _, t in sorted(chunks.get(doc_id, []))]
        assert all(len(word_piece_spans(t)) <= 200 for t in got)
        want = [text[a:b] for a, b in word_piece_spans(text or "")]
        assert [text_[a:b] for text_ in got for a, b in word_piece_spans(text_)] == want
