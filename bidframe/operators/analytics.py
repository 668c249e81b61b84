"""Grouped analytics: sums, shares, token counts, summary statistics.

All of these are single aggregations with map-side partial aggregation, so a
hot key (one country, one app) is pre-aggregated in every task before the
shuffle and never gathers its raw rows in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def total_by(df: DataFrame, keys: Sequence[str], value: str, name: str = "total") -> DataFrame:
    """Grouped sum of ``value`` (cast to bigint)."""
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias(name))


def groups_below(df: DataFrame, keys: Sequence[str], value: str, limit: float, name: str = "total") -> DataFrame:
    """Groups whose sum is strictly below ``limit`` (a HAVING clause)."""
    return total_by(df, keys, value, name).where(F.col(name) < F.lit(limit))


def top_group(df: DataFrame, key: str, value: str, name: str = "total") -> DataFrame:
    """The group with the largest sum; ties go to the smallest key."""
    return total_by(df, [key], value, name).orderBy(F.desc(name), F.asc(key)).limit(1)


def best_per_group(df: DataFrame, group: str, key: str, value: str, name: str = "total") -> DataFrame:
    """For each ``group``, the ``key`` with the largest sum; ties go to the smallest key.

    Two aggregations and no window: the second keeps a running maximum of
    ``(sum, -key)`` per group, which Spark combines map-side.
    """
    sums = total_by(df, [group, key], value, name)
    best = sums.groupBy(group).agg(F.max(F.struct(F.col(name), (-F.col(key)).alias("_neg"))).alias("_b"))
    return best.select(group, (-F.col("_b._neg")).cast(sums.schema[key].dataType).alias(key), F.col("_b").getField(name).alias(name))


def multi_category_keys(df: DataFrame, key: str, category: str, name: str = "categories") -> DataFrame:
    """Keys seen with more than one distinct non-null category."""
    return (
        df.where(F.col(category).isNotNull())
        .groupBy(key)
        .agg(F.count_distinct(category).alias(name))
        .where(F.col(name) > 1)
    )


def value_share(df: DataFrame, key: Column, value: Column, dimension: str) -> DataFrame:
    """``count(key, value) / count(key)``, labelled with ``dimension``.

    The second step is a window over the already aggregated (key, value)
    counts, whose size is the number of distinct pairs, not rows.
    """
    counts = df.groupBy(key.alias("key"), value.alias("value")).count()
    per_key = F.sum("count").over(Window.partitionBy("key"))
    return counts.select(
        F.lit(dimension).alias("dimension"), "key", "value", (F.col("count") / per_key).alias("share")
    )


def token_counts(df: DataFrame, key: str, col: str, sep: str = ",", name: str = "count") -> DataFrame:
    """Counts the items of a delimited list per key; empty items and null lists are skipped."""
    items = F.explode(F.split(F.col(col), _escape(sep), -1)).alias("item")
    return (
        df.where(F.col(col).isNotNull())
        .select(key, items)
        .where(F.col("item") != "")
        .groupBy(key, "item")
        .agg(F.count(F.lit(1)).alias(name))
    )


def _escape(sep: str) -> str:
    import re

    return re.escape(sep)


def column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """n, mean, min, max, sample variance and deviation per column, in one pass.

    The wide one-row aggregate is turned into one row per column with
    ``stack`` so every statistic comes from the same scan.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"), F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"), F.var_samp(x).alias(f"{c}__var"), F.stddev_samp(x).alias(f"{c}__sd"),
        ]
    wide = df.agg(*aggs)
    pieces = ", ".join(
        f"'{c}', `{c}__n`, `{c}__mean`, `{c}__min`, `{c}__max`, `{c}__var`, `{c}__sd`" for c in cols
    )
    return wide.selectExpr(
        f"stack({len(cols)}, {pieces}) AS (column, n, mean, min, max, variance, stddev)"
    ).select("column", F.col("n").cast("bigint"), "mean", "min", "max", "variance", "stddev")


def word_count(df: DataFrame, col: str = "text", name: str = "count") -> DataFrame:
    """Words split on single spaces and line breaks; every empty token is the word ''."""
    words = F.explode(F.split(F.col(col), "[\n ]", -1)).alias("word")
    return df.where(F.col(col).isNotNull()).select(words).groupBy("word").agg(F.count(F.lit(1)).alias(name))


def daily_counts(df: DataFrame, date: Column, by: str, values: Sequence, names: Sequence[str]) -> DataFrame:
    """Per day: all rows and, for each named value of ``by``, its rows."""
    return df.groupBy(date.alias("date")).agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col(by) == F.lit(v)).alias(n) for v, n in zip(values, names)],
    )
