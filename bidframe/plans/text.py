"""Word counts over the document corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidframe.operators.analytics import word_count as _word_count
from bidframe.sources.tables import read_table


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, split on single spaces and line breaks, case kept."""
    return _word_count(read_table(spark, data_dir, "documents", spread=True).select("text"), "text")


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(text, '[\n ]')) AS word FROM documents WHERE text IS NOT NULL)
GROUP BY word
"""
