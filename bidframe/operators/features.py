"""Feature encoding: vocabularies, one-hot ids, scaling, polynomial terms, bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidframe.operators.ordering import with_row_index


def build_vocabulary(items: DataFrame, keys: Sequence[str], name: str = "id", start: int = 0) -> DataFrame:
    """Dense ids for the distinct ``keys`` in ascending order, starting at ``start``.

    The dictionary stays a DataFrame: ids come from the distributed row index,
    never from a driver-side map.
    """
    distinct = items.select(*keys).distinct()
    out = with_row_index(distinct, list(keys), name=name)
    return out.withColumn(name, F.col(name) + F.lit(start)) if start else out


def fit_standardizer(df: DataFrame, col: str, ddof: int = 1) -> tuple[list[float], list[float]]:
    """Per-coordinate mean and deviation of an ``array<double>`` column, one aggregate."""
    width = df.select(F.max(F.size(col))).first()[0] or 0
    sd = F.stddev_samp if ddof == 1 else F.stddev_pop
    aggs = []
    for i in range(width):
        aggs += [F.avg(F.col(col)[i]), sd(F.col(col)[i])]
    row = df.agg(*aggs).first() if aggs else []
    means = [float(row[2 * i]) if row[2 * i] is not None else 0.0 for i in range(width)]
    sds = [float(row[2 * i + 1]) if row[2 * i + 1] is not None else 0.0 for i in range(width)]
    return means, sds


def apply_standardizer(col: str | Column, means: Sequence[float], sds: Sequence[float]) -> Column:
    """``(x - mean) / sd`` per coordinate; a zero (or undefined) deviation gives 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array(*[
        (c[i] - F.lit(m)) / F.lit(s) if s and s == s else F.lit(0.0)
        for i, (m, s) in enumerate(zip(means, sds))
    ])


def append_one(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(c, F.array(F.lit(1.0)))


def monomial_exponents(degree: int) -> list[tuple[int, int]]:
    """Exponent pairs (a, b) with 1 <= a + b <= degree, by total degree then falling a."""
    return [(d - b, b) for d in range(1, degree + 1) for b in range(d + 1)]


def polynomial_features(x1: Column, x2: Column, degree: int = 4) -> tuple[Column, list[tuple[int, int]]]:
    terms = monomial_exponents(degree)
    return F.array(*[F.pow(x1, a) * F.pow(x2, b) for a, b in terms]), terms


def bucketize(col: Column, edges: Sequence[float], missing_bucket: int) -> Column:
    """Left-closed bins ``[e_i, e_{i+1})`` numbered from 0; the last is open; negative -> missing."""
    expr = F.when(col < 0, F.lit(missing_bucket))
    for i in range(1, len(edges)):
        expr = expr.when(col < F.lit(edges[i]), F.lit(i - 1))
    return expr.otherwise(F.lit(len(edges) - 1))
