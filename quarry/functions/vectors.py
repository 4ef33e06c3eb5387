"""Vector column predicates and arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import col_or_name


def is_valid_vector(c, dim: int) -> Column:
    """True when the array has exactly ``dim`` values and none is null."""
    v = col_or_name(c)
    return (
        v.isNotNull()
        & (F.size(v) == dim)
        & F.forall(v, lambda x: x.isNotNull())
    )


def reject_reason(c, dim: int) -> Column:
    v = col_or_name(c)
    return (
        F.when(v.isNull(), F.lit("null_vector"))
        .when(F.size(v) == 0, F.lit("empty_vector"))
        .when(F.size(v) != dim, F.lit("wrong_dimension"))
        .when(F.exists(v, lambda x: x.isNull()), F.lit("null_value"))
    )


def l2_norm(c) -> Column:
    v = col_or_name(c)
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def unit(c) -> Column:
    """Scale to unit length (null for a zero vector)."""
    v = col_or_name(c)
    n = l2_norm(v)
    # As an argument the norm is worked out once; inside the lambda, once per value.
    return F.when(n > 0, F.zip_with(v, F.array_repeat(n, F.size(v)), lambda x, size: x.cast("double") / size))
