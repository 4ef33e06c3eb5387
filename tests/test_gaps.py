"""Questions that the knowledge base cannot answer, on made-up askings."""

from quarry.operators.context import gaps


def test_one_good_match_removes_a_question(spark):
    rows = [
        ("How  to pay?", "u1", 1, 0.1),
        (" how to\u00a0PAY ", "u2", 3, 0.2),
        ("how to pay!", None, 2, 0.0),
        ("Where?", "u1", 1, 0.1),
        ("where", "u1", 2, 0.35),
        (" ?! ", "u1", 1, 0.0),
        (None, "u1", 1, 0.0),
    ]
    asked = spark.createDataFrame(rows, "query string, user_ref string, asked_at long, best_score double")
    assert [tuple(r) for r in gaps(asked).collect()] == [("how to pay", 3, 2, 0.2, 3)]
    assert gaps(asked.limit(0)).count() == 0
