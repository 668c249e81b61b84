"""Readers for raw files, for users whose feeds land as files rather than tables.

Each returns the same shape the table-based jobs start from, so every parser
and job in the package applies unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidframe.operators.ordering import with_row_index
from bidframe.sources.delimited import parse_quoted_csv


def read_lines(spark: SparkSession, path: str, key: str = "line_id") -> DataFrame:
    """One row per line of a file or folder, numbered from 0 by file path and place in the file.

    The numbers do not depend on how Spark splits the files.
    """
    df = spark.read.text(path).select(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
                                      F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line"))
    return with_row_index(df, ["_file", "_block", "_row"], name=key).select(key, "line")


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """Headerless typed records (TSV/CSV) with no quoting."""
    return spark.read.schema(schema).option("sep", sep).option("quote", "\u0000").csv(path)


def read_quoted_csv(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    """Quoted CSV lines (``"`` quotes, ``""`` escapes) as string fields; empty fields are null."""
    return parse_quoted_csv(read_lines(spark, path), fields)


def read_libsvm_file(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """``label i:v`` files as sparse ``pyspark.ml`` vectors (blank and ``#`` lines skipped)."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def read_bid_log(spark: SparkSession, path: str) -> DataFrame:
    """Request envelopes, one JSON document per line, as ``msg_id, value`` for ``flatten_requests``."""
    return read_lines(spark, path, key="msg_id").withColumnRenamed("line", "value")
