"""Parsed LIBSVM rows as ``pyspark.ml`` sparse vectors.

Spark's LIBSVM reader builds sparse ``VectorUDT`` columns natively, so parsed
rows are written back as canonical ``label i:v`` text (1-based, ascending)
and read with ``format('libsvm')`` and the dataset's common width; no row is
ever made dense.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def libsvm_text(parsed: DataFrame) -> DataFrame:
    pairs = F.transform(F.arrays_zip("indices", "values"),
                        lambda z: F.concat((z["indices"] + 1).cast("string"), F.lit(":"), z["values"].cast("string")))
    return parsed.select(F.concat_ws(" ", F.col("label").cast("string"), F.array_join(pairs, " ")).alias("value"),
                         *[c for c in parsed.columns if c in ("part", "fold")])


def to_ml_vectors(spark: SparkSession, parsed: DataFrame, size: int, path: str) -> DataFrame:
    """Rows of ``parse_libsvm`` (with an optional ``part`` column) as label/features vectors.

    With ``part`` (and ``fold``) columns the text is partitioned by them and
    the returned frame carries them back as partition columns.
    """
    text = libsvm_text(parsed)
    writer = text.write.mode("overwrite")
    keys = [c for c in ("part", "fold") if c in text.columns]
    if keys:
        writer = writer.partitionBy(*keys)
    writer.text(path)
    return spark.read.format("libsvm").option("numFeatures", size).load(path)
