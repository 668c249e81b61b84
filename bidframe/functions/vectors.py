"""Vector arithmetic on ``array<double>`` columns, evaluated by Spark natively."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two equally long arrays."""
    return F.aggregate(F.zip_with(_col(a), _col(b), lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def dot_const(a: Column | str, weights: Sequence[float]) -> Column:
    """Dot product with a constant vector, unrolled into a sum of products."""
    arr = _col(a)
    terms = [arr[i] * F.lit(float(w)) for i, w in enumerate(weights) if w != 0.0]
    if not terms:
        return F.lit(0.0)
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def squared_distance_const(a: Column | str, centre: Sequence[float]) -> Column:
    arr = _col(a)
    out = None
    for i, c in enumerate(centre):
        d = arr[i] - F.lit(float(c))
        out = d * d if out is None else out + d * d
    return out


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def log1p_exp(z: Column) -> Column:
    """Overflow-safe log(1 + e^z)."""
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))
