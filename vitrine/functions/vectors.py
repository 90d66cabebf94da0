"""Vector column expressions: validity, norms, normalization, quantization, cosine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INDEX_DIM = 128
SCORE_DIGITS = 12


def vector_status(vec: Column, dim: int = INDEX_DIM) -> Column:
    """Whether the vector index can use a vector, else the first reason it cannot."""
    return (F.when(vec.isNull(), F.lit("missing"))
            .when(F.exists(vec, lambda x: x.isNull()), F.lit("null element"))
            .when(F.size(vec) != dim, F.lit("wrong length"))
            .when(F.forall(vec, lambda x: x == 0), F.lit("zero"))
            .otherwise(F.lit("valid")))


def is_valid_vector(vec: Column, dim: int = INDEX_DIM) -> Column:
    """Not null, exactly ``dim`` elements, none null, not all zero."""
    return vector_status(vec, dim) == "valid"


def is_finite_vector(vec: Column) -> Column:
    """No element is infinite or not a number."""
    return F.forall(vec, lambda x: F.abs(x) < float("inf"))


def squared_norm(vec: Column) -> Column:
    return F.aggregate(vec, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def l2_norm(vec: Column) -> Column:
    return F.sqrt(squared_norm(vec))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    A column referenced inside a higher-order function's lambda is evaluated again for
    every element; binding it through a one-element array keeps per-row work linear.
    """
    return F.get(F.transform(F.array(value), body), 0)


def normalize(vec: Column) -> Column:
    """Unit-length float vector (element / norm in double); a zero vector stays zero."""
    return let(l2_norm(vec), lambda norm: F.transform(
        vec, lambda x: F.when(norm == 0, F.lit(0.0)).otherwise(x.cast("double") / norm).cast("float")))


def max_abs(vec: Column) -> Column:
    return F.array_max(F.transform(vec, lambda x: F.abs(x.cast("double"))))


def quantize(vec: Column) -> Column:
    """Signed 8-bit codes: 127 * x / max|x|, rounded half away from zero."""
    return let(max_abs(vec), lambda m: F.transform(
        vec, lambda x: F.round(F.lit(127.0) * x.cast("double") / m).cast("tinyint")))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def similarity_score(a: Column, b: Column) -> Column:
    """(1 + cosine) / 2, rounded so equal scores tie exactly."""
    cosine = dot(a, b) / (l2_norm(a) * l2_norm(b))
    return F.round((1 + cosine) / 2, SCORE_DIGITS)


def zeros(dim: int = INDEX_DIM) -> Column:
    return F.array_repeat(F.lit(0.0).cast("float"), dim)
