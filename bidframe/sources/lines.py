"""Parsers for the line-oriented training files.

Each parser takes a DataFrame with a key column and a ``line`` column (as
landed in ``example_lines``, ``rating_events`` ...) and returns typed rows.
Malformed lines are dropped by the parser, never by failing the job; every
parser is a chain of native expressions (``split``, ``transform``,
``try_cast``) so parsing runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidframe.functions.text import number
from bidframe.operators.selection import keep_where

WS = r"\s+"


def clean_lines(df: DataFrame, line: str = "line", comment: str | None = "#", min_length: int = 1) -> DataFrame:
    """Trims lines and drops comment lines and those with fewer than ``min_length`` characters."""
    t = F.trim(F.col(line))
    out = df.withColumn(line, t).where(F.length(F.col(line)) >= min_length)
    if comment:
        out = out.where(~F.col(line).startswith(comment))
    return out


def recode_label(label: Column, rule: str) -> Column:
    """``sign``: 0 up to zero, else 1; ``parity``: -1 if even, else 1; ``shift``: one less, for classes counted from 1."""
    if rule == "sign":
        return F.when(label <= 0, 0.0).when(label > 0, 1.0)
    if rule == "parity":
        return F.when(F.pmod(label.cast("long"), F.lit(2)) == 0, -1.0).otherwise(1.0)
    if rule == "shift":
        return label - 1.0
    raise ValueError(rule)


def _numbers(parts):
    """array<string> -> array<double>; null if any item is not a number."""
    nums = F.transform(parts, number)
    ok = F.forall(nums, lambda x: x.isNotNull())
    return F.when(ok & (F.size(parts) > 0), nums)


def parse_libsvm(df: DataFrame, key: str = "line_id", line: str = "line") -> DataFrame:
    """``label i:v ...`` with 1-based indices -> label, 0-based indices, values, size.

    ``size`` is the largest index over the whole input, shared by every row
    (and by any split made later), computed with one aggregate.
    """
    c = clean_lines(df, line)
    parts = F.split(F.col(line), WS)
    pairs = F.slice(parts, 2, 1 << 30)
    parsed = c.select(
        F.col(key),
        number(F.element_at(parts, 1)).alias("label"),
        F.transform(pairs, lambda p: F.substring_index(p, ":", 1).try_cast("int") - 1).alias("indices"),
        F.transform(pairs, lambda p: number(F.substring_index(p, ":", -1))).alias("values"),
    ).where(
        F.col("label").isNotNull()
        & F.forall("indices", lambda x: x.isNotNull() & (x >= 0))
        & F.forall("values", lambda x: x.isNotNull())
    )
    size = parsed.select(F.max(F.array_max("indices")).alias("m")).first()["m"]
    size = int(size) + 1 if size is not None else 0
    # Indices are sorted as given by the format; sort anyway so pairs stay aligned.
    zipped = F.array_sort(F.arrays_zip("indices", "values"))
    return parsed.select(
        key,
        "label",
        F.lit(size).alias("size"),
        F.transform(zipped, lambda z: z["indices"]).alias("indices"),
        F.transform(zipped, lambda z: z["values"]).alias("values"),
    )


def parse_feature_ids(df: DataFrame, key: str = "line_id", line: str = "line") -> DataFrame:
    """``label id:1 ...`` where ids may be zero, unsorted or repeated; ids kept in line order."""
    c = clean_lines(df, line, comment=None)
    parts = F.split(F.col(line), WS)
    ids = F.transform(F.slice(parts, 2, 1 << 30), lambda p: F.substring_index(p, ":", 1).try_cast("bigint"))
    return c.select(
        F.col(key), number(F.element_at(parts, 1)).alias("label"), ids.alias("ids")
    ).where(F.col("label").isNotNull() & F.forall("ids", lambda x: x.isNotNull()))


# Layouts of the dense labelled files: (field separator regex, label position).
LABELED_LAYOUTS = {
    "tumor": (",", "first"),
    "credit": (WS, "last"),
    "digits": (",", "last"),
    "exam_pairs": (",", "last"),
    "housing": ("label_comma_space", "first"),
}


def parse_labeled(df: DataFrame, dataset: str, key: str = "line_id", line: str = "line") -> DataFrame:
    """Dense labelled examples -> ``label double, features array<double>``.

    Layouts: label first (``tumor``), label last (``credit`` on white-space runs,
    ``digits`` and ``exam_pairs`` on commas), and ``y,x1 x2 x3`` (``housing``).
    Lines with a non-numeric field are dropped.  ``credit`` labels 1/2 become 0/1.
    """
    sep, pos = LABELED_LAYOUTS[dataset]
    c = clean_lines(df, line, comment=None)
    if sep == "label_comma_space":
        head = F.substring_index(F.col(line), ",", 1)
        tail = F.expr(f"substr({line}, length(substring_index({line}, ',', 1)) + 2)")
        parts = F.concat(F.array(head), F.split(F.trim(tail), WS))
        parts = F.when(F.col(line).contains(","), parts)
    else:
        parts = F.split(F.col(line), sep)
    nums = _numbers(parts)
    if pos == "first":
        label, feats = F.element_at(nums, 1), F.slice(nums, 2, 1 << 30)
    else:
        label, feats = F.element_at(nums, -1), F.slice(nums, 1, F.size(nums) - 1)
    if dataset == "credit":
        label = recode_label(label, "shift")
    out = c.select(F.col(key), F.lit(dataset).alias("dataset"), label.alias("label"), feats.alias("features"))
    return out.where(F.col("label").isNotNull() & (F.size("features") > 0))


def parse_vectors(df: DataFrame, key: str = "line_id", line: str = "line") -> DataFrame:
    """Unlabelled white-space separated vectors; runs of spaces count once."""
    c = clean_lines(df, line, comment=None)
    nums = _numbers(F.split(F.col(line), WS))
    return c.select(F.col(key), nums.alias("values")).where(F.col("values").isNotNull())


def parse_labeled_point(df: DataFrame, key: str = "line_id", line: str = "line") -> DataFrame:
    """``(y,[x1,...,xn])`` -> label, features; anything else is dropped."""
    c = clean_lines(df, line, comment=None)
    m = F.regexp_extract(F.col(line), r"^\(\s*([^,\[\]]+)\s*,\s*\[([^\]]*)\]\s*\)$", 1)
    v = F.regexp_extract(F.col(line), r"^\(\s*([^,\[\]]+)\s*,\s*\[([^\]]*)\]\s*\)$", 2)
    nums = _numbers(F.split(F.trim(v), r"\s*,\s*"))
    return c.select(
        F.col(key), number(m).alias("label"), nums.alias("features")
    ).where(F.col("label").isNotNull() & F.col("features").isNotNull())


def parse_ratings(df: DataFrame, key: str = "event_seq", line: str = "line") -> DataFrame:
    """``user::item::rating`` -> typed ratings; blank, comment and malformed lines dropped."""
    c = clean_lines(df, line).select(key, F.inline(F.array(F.struct(F.split(F.col(line), "::").alias("_parts")))))
    parts = F.col("_parts")
    user, item = F.trim(parts[0]), F.trim(parts[1])
    typed = c.where(F.size(parts) == 3).select(
        F.col(key),
        F.when(user.rlike(r"^[+-]?\d+$"), user.try_cast("int")).alias("user_id"),
        F.when(item.rlike(r"^[+-]?\d+$"), item.try_cast("int")).alias("item_id"),
        number(parts[2]).alias("rating"),
    )
    usable = F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rating").isNotNull() & ~F.isnan("rating")
    return keep_where(typed.withColumn("_usable", usable), "_usable").drop("_usable")
