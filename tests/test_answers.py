"""Answering: cited context as in the cited-context job, abstention, provider fallback."""

from pyspark.sql import functions as F

from quarry.operators import context
from quarry.operators.generation import complete_col
from quarry.plans import retrieval


def test_answers_follow_cited_context(spark, sf_small, tmp_path):
    got = {r.question_id: r for r in retrieval.answer_questions(spark, sf_small, out=str(tmp_path / "a")).collect()}
    want = {r.question_id: r for r in retrieval.cited_context(spark, sf_small).collect()}
    assert set(got) == set(want)
    for qid, w in want.items():
        g = got[qid]
        assert g.context == w.context
        assert [tuple(u) for u in g.used_chunks] == [tuple(u) for u in w.used_chunks]
        if w.abstained:
            assert g.answer == context.ABSTAIN and g.context == "" and g.used_chunks == []
        else:
            assert g.answer and g.answer.strip()
    valid = retrieval.valid_questions(spark, sf_small).count()
    invalid = spark.read.parquet(str(tmp_path / "a" / "quarantine")).count()
    assert valid + invalid == spark.read.parquet(f"{sf_small}/questions.parquet").count()


def test_provider_fallback(spark):
    calls = []

    def broken():
        def run(p):
            raise RuntimeError("down")

        return run

    def empty_then_echo():
        def run(p):
            calls.append(p)
            return "" if p == "b" else p.upper()

        return run

    df = spark.createDataFrame([("a",), ("b",), (None,)], "p string")
    rows = df.select("p", complete_col(F.col("p"), [("x", broken), ("y", empty_then_echo)]).alias("c")).collect()
    got = {r.p: (r.c.output, r.c.provider, r.c.error) for r in rows}
    assert got["a"] == ("A", "y", None)
    assert got["b"][0] is None and "x: RuntimeError" in got["b"][2] and "y: ValueError: empty reply" in got["b"][2]
    assert got[None] == (None, None, None)
