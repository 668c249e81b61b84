"""Says of every line of the training files whether it can be used, and why not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidframe.functions.text import number
from bidframe.sources.lines import WS, recode_label

# Field separator, place of the label and number of features of each data set; pairs are `index:value` features, any number of them.
LAYOUTS = {
    "tumor": (",", "first", 9),
    "credit": (WS, "last", 24),
    "housing": (r"\s*,\s*|\s+", "first", 3),
    "stream_points": (r"\s*,\s*", "first", 4),
    "exam_pairs": (",", "last", 2),
    "digits": (",", "last", 20),
    "shapes": (WS, None, 8),
    "svm_regress": (WS, "first", None),
    "svm_click": (WS, "first", None),
    "click_ids": (WS, "first", None),
}
SHAPES = {"housing": r"^[^,\s]+\s*,[^,]*$", "stream_points": r"^\(\s*[^,\[\]]+,\s*\[[^\[\]]*\]\s*\)$"}
LEAST_INDEX = {"svm_regress": 1, "svm_click": 1, "click_ids": 0}
MIN_LENGTH = {"tumor": 19}


def _fields(dataset: str, line: Column) -> tuple[Column, Column, Column]:
    """Label, number of features and whether the line has the layout of its data set."""
    separator, place, width = LAYOUTS[dataset]
    if dataset == "stream_points":
        line = F.trim(F.regexp_replace(line, r"[()\[\]]", " "))
    parts = F.split(line, separator)
    label = {"first": number(parts[0]), "last": number(F.element_at(parts, -1)), None: F.lit(None).cast("double")}[place]
    if width is None:
        pairs = F.slice(parts, 2, 1 << 30)
        index = lambda p: F.when(p.rlike(r"^\d+:[^:]+$"), F.substring_index(p, ":", 1).try_cast("long"))
        right = F.forall(pairs, lambda p: F.coalesce((index(p) >= LEAST_INDEX[dataset]) & number(F.substring_index(p, ":", -1)).isNotNull(), F.lit(False)))
        return label, F.size(pairs), label.isNotNull() & right
    features = F.size(parts) - (0 if place is None else 1)
    return label, features, (features == width) & F.forall(parts, lambda p: number(p).isNotNull())


def checked_lines(lines: DataFrame, min_length: dict[str, int] = MIN_LENGTH) -> DataFrame:
    """Each ``dataset`` and ``line`` with ``status``, and for usable lines ``label`` and ``features``, their number.

    The status is the first that fits of blank, comment, short (under the data
    set's ``min_length``), bad and kept.  Lines of unknown data sets are bad.
    """
    line, known = F.trim("line"), None
    short, fields = F.lit(False), F.lit(None).cast("struct<label: double, features: int, right: boolean>")
    for dataset in LAYOUTS:
        label, features, right = _fields(dataset, line)
        if dataset in SHAPES:
            right = right & line.rlike(SHAPES[dataset])
        found = F.struct(label.alias("label"), features.alias("features"), right.alias("right"))
        known = (F.when if known is None else known.when)(F.col("dataset") == dataset, found)
    for dataset, length in min_length.items():
        short = short | ((F.col("dataset") == dataset) & (F.length(line) < length))
    status = (F.when(F.coalesce(line, F.lit("")) == "", "blank").when(line.startswith("#"), "comment").when(short, "short")
              .when(F.coalesce(F.col("_found.right"), F.lit(False)), "kept").otherwise("bad"))
    kept = F.col("status") == "kept"
    return lines.select("*", F.coalesce(known, fields).alias("_found")).withColumn("status", status).select(
        *lines.columns, "status", F.when(kept, F.col("_found.label")).alias("label"), F.when(kept, F.col("_found.features")).alias("features"))


def folder_report(checked: DataFrame) -> DataFrame:
    """Per data set its lines by status, the most features on a line, and the range and positives of the labels."""
    counts = [F.count_if(F.col("status") == s).alias(s) for s in ("blank", "comment", "short", "bad", "kept")]
    return checked.groupBy("dataset").agg(
        F.count("*").alias("lines"), *counts, F.max("features").alias("max_features"), F.min("label").alias("label_min"),
        F.max("label").alias("label_max"), F.sum(recode_label(F.col("label"), "sign")).cast("long").alias("positives"))
