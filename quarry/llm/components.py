"""Connected components of a graph that is far larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each vertex's neighbours to the smallest of them: the larger
    neighbours, or the smaller ones and the vertex itself."""
    both = edges.union(edges.select(F.col("b"), F.col("a"))) if larger else edges
    least = both.groupBy(F.col("a").alias("u")).agg(F.least(F.min("b"), F.col("u")).alias("least"))
    linked = both.join(least, both["a"] == least["u"])
    out = linked.where("b > a") if larger else linked
    stars = out.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return stars if larger else stars.union(least.select("u", "least"))


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``a, b``: the smallest node that it reaches.

    Rounds of large and small stars pull every node towards its root, and
    their number grows with the logarithm of the longest chain.  Loops and
    repeated edges do no harm.  Each round is stored, so lost executors cost at
    most one round.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    now = stored(ordered.where("a > b").distinct(), "components")
    state = None
    while True:
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        large = _stars(now, True).where("a > b").distinct()
        now = stored(_stars(large, False).where("a > b").distinct(), "components")
    return nodes.join(now, nodes["node"] == now["a"], "left").select("node", F.coalesce("b", "node").alias("root"))
