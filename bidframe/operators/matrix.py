"""Tall-matrix operators on ``array<double>`` rows.

Products are aggregations: every task sums its own rows' partial products and
Spark combines the partials, so only ``d × d`` numbers leave the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidframe.functions.vectors import dot_const


def width(df: DataFrame, col: str) -> int:
    return int(df.select(F.max(F.size(col))).first()[0] or 0)


def gram_entries(df: DataFrame, col: str, d: int) -> DataFrame:
    """``XᵀX`` as rows ``(i, j, value)`` for 0 <= i, j < d (one aggregate, upper triangle mirrored)."""
    x = F.col(col)
    aggs = [F.sum(x[i] * x[j]).alias(f"g_{i}_{j}") for i in range(d) for j in range(i, d)]
    wide = df.agg(*aggs)
    pairs = [(i, j) for i in range(d) for j in range(d)]
    stack = ", ".join(f"{i}, {j}, g_{min(i, j)}_{max(i, j)}" for i, j in pairs)
    return wide.selectExpr(f"stack({len(pairs)}, {stack}) AS (i, j, value)")


def covariance_entries(df: DataFrame, col: str, d: int) -> DataFrame:
    """Sample covariance (divisor n - 1) of every coordinate pair, as ``(i, j, value)``."""
    x = F.col(col)
    aggs = [F.covar_samp(x[i], x[j]).alias(f"c_{i}_{j}") for i in range(d) for j in range(i, d)]
    wide = df.agg(*aggs)
    pairs = [(i, j) for i in range(d) for j in range(d)]
    stack = ", ".join(f"{i}, {j}, c_{min(i, j)}_{max(i, j)}" for i, j in pairs)
    return wide.selectExpr(f"stack({len(pairs)}, {stack}) AS (i, j, value)")


def to_matrix(entries: DataFrame, d: int) -> np.ndarray:
    m = np.zeros((d, d))
    for r in entries.collect():
        m[r["i"], r["j"]] = r["value"] if r["value"] is not None else 0.0
    return m


def weighted_column_sums(x: DataFrame, v: DataFrame, key: str, col: str, weight: str) -> DataFrame:
    """``vᵀX``: one row per column j with sum over joined rows of v·x_j."""
    j = x.join(v, key)
    return (
        j.select(F.posexplode(col).alias("j", "x"), F.col(weight).alias("v"))
        .groupBy("j").agg(F.sum(F.col("v") * F.col("x")).alias("value"))
        .select(F.col("j").cast("int"), "value")
    )


def coordinate_stats(df: DataFrame, col: str) -> DataFrame:
    """Mean and population deviation per coordinate."""
    return (
        df.select(F.posexplode(col).alias("index", "x"))
        .groupBy("index").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("stddev"))
        .select(F.col("index").cast("int"), "mean", "stddev")
    )


def project(col: str | Column, vectors: Sequence[Sequence[float]]) -> Column:
    """``[x·v for v in vectors]`` with the vectors as constants."""
    return F.array(*[dot_const(col, v) for v in vectors])


def concat_vectors(left: DataFrame, right: DataFrame, key: str, lcol: str, rcol: str, out: str) -> DataFrame:
    return left.join(right, key).select(key, F.concat(F.col(lcol), F.col(rcol)).alias(out))


def edit_vector(col: str) -> list[Column]:
    c = F.col(col)
    return [
        F.array_append(c, F.lit(1.0)).alias("appended"),
        F.slice(c, 2, F.greatest(F.size(c) - 1, F.lit(0))).alias("dropped"),
        F.get(c, 2).alias("picked"),
    ]


def nearest_centroid(col: str, centroids: Sequence[Sequence[float]]) -> Column:
    """Struct ``(distance, index)`` of the nearest centroid (lowest index on a tie)."""
    from bidframe.functions.vectors import squared_distance_const

    cands = [F.struct(squared_distance_const(col, c).alias("distance"), F.lit(k).alias("index"))
             for k, c in enumerate(centroids)]
    return F.array_min(F.array(*cands))
