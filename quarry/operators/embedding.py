"""Text to vectors.

Two paths, both row-parallel with no shuffle:

* ``embed_hashed`` — an offline, lexical embedder on the JVM: lower-cased
  word tokens are hashed into ``dim`` buckets by Spark ML's ``HashingTF``
  and the counts scaled to unit length.  It needs no model.
* ``embed_with`` — any caller-supplied model, applied through an iterator
  pandas UDF: the model factory runs once per task, texts go to it in
  batches, and a reply without a vector is recorded as a reject reason
  instead of failing the task.

Both support a document mode and a query mode (a text prefix some models
expect, e.g. ``"search_query: "``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import col_or_name

DEFAULT_DIM = 64
EMBEDDED = "struct<embedding:array<float>,reject_reason:string>"


def word_tokens(text, prefix: str = "") -> Column:
    """Lower-cased word tokens of ``prefix + text``."""
    t = F.lower(F.concat(F.lit(prefix), F.coalesce(col_or_name(text), F.lit(""))))
    return F.regexp_extract_all(t, F.lit("(?U)\\w+"), 0)


def embed_hashed(df: DataFrame, text: str = "text", out: str = "embedding", dim: int = DEFAULT_DIM, prefix: str = "") -> DataFrame:
    """Adds ``out``: the unit-length hashed term-count vector of the text's word tokens.

    Term counts come from Spark ML's ``HashingTF`` (JVM side); a text
    without word tokens gives the all-zero vector, which never matches under
    cosine.  ``reject_reason`` is always null.
    """
    from pyspark.ml.feature import HashingTF
    from pyspark.ml.functions import vector_to_array

    toks = df.withColumn("_tokens", word_tokens(text, prefix))
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=dim).transform(toks)
    counts = vector_to_array(F.col("_tf"))
    norm = F.sqrt(F.aggregate(counts, F.lit(0.0), lambda acc, x: acc + x * x))
    vec = F.transform(counts, lambda x: F.when(norm > 0, x / norm).otherwise(F.lit(0.0))).cast("array<float>")
    return tf.withColumn(out, vec).withColumn("reject_reason", F.lit(None).cast("string")).drop("_tokens", "_tf")


def embed_with(
    df: DataFrame,
    factory: Callable[[], Callable[[list[str]], list]],
    text: str = "text",
    out: str = "embedding",
    batch_size: int = 64,
    prefix: str = "",
) -> DataFrame:
    """Vectors from a caller's model; ``factory()`` returns ``embed(texts) -> vectors``.

    The factory is called once per task.  A missing or empty vector gives a
    null ``out`` and ``reject_reason`` 'empty_vector'; a failing batch gives
    'embed_error: ...' for its rows.
    """

    def run(it: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = factory()
        for s in it:
            texts = [prefix + ("" if x is None else x) for x in s]
            vecs: list = []
            reasons: list = []
            for lo in range(0, len(texts), batch_size):
                part = texts[lo : lo + batch_size]
                try:
                    got = list(model(part))
                    if len(got) != len(part):
                        raise ValueError(f"{len(got)} vectors for {len(part)} texts")
                except Exception as exc:
                    vecs += [None] * len(part)
                    reasons += [f"embed_error: {type(exc).__name__}: {exc}"[:300]] * len(part)
                    continue
                for v in got:
                    if v is None or len(v) == 0:
                        vecs.append(None)
                        reasons.append("empty_vector")
                    else:
                        vecs.append([float(x) for x in v])
                        reasons.append(None)
            yield pd.DataFrame({"embedding": vecs, "reject_reason": reasons})

    udf = F.pandas_udf(run, EMBEDDED)
    res = df.withColumn("_e", udf(F.col(text)))
    return res.withColumn(out, F.col("_e.embedding")).withColumn("reject_reason", F.col("_e.reject_reason")).drop("_e")
