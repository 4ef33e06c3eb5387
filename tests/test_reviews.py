"""The review dataset: dense seeded ids per block, labels, URLs and outputs."""

import os

from quarry.operators.dense import dense_index
from quarry.plans import reviews


def test_dense_index_is_gap_free(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr("id", "(id * 7919) % 1000 AS k")
    got = dense_index(df, ["k"], "i").collect()
    assert sorted(r.i for r in got) == list(range(1000))
    assert all(r.i == r.k for r in got)


def test_review_dataset(spark, sf_small, tmp_path):
    out = str(tmp_path / "r")
    ds = reviews.build_review_dataset(spark, sf_small, seed=7, out=out).toPandas()
    assert sorted(ds["uid"]) == list(range(len(ds)))
    blocks = ds.assign(b=(ds["type"] == "Test") * 2 + ((ds["type"] == "Train") & (ds["sentiment"] == "")))
    assert list(blocks.sort_values("uid")["b"]) == sorted(blocks["b"])
    assert set(ds["sentiment"]) <= {"Positive", "Negative", ""}
    assert (ds["filename"] == ds["id"].astype(str) + "_" + ds["stars"].astype(str) + ".txt").all()
    again = reviews.build_review_dataset(spark, sf_small, seed=7, out=str(tmp_path / "r2")).toPandas()
    assert ds.sort_values("uid").reset_index(drop=True).equals(again.sort_values("uid").reset_index(drop=True))
    names = sorted(os.listdir(out))
    for n in ["all", "test", "test_first100", "train_labeled", "train_labeled_first100", "train_unsup", "train_unsup_first100"]:
        assert n in names
    back = spark.read.option("header", True).csv(f"{out}/all").count()
    assert back == len(ds)
