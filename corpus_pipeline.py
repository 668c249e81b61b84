"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables.  All but the last return documents with their columns
unchanged; the last returns token pieces with their places in sequences.
``run`` writes every stage's result under the session's checkpoint folder and
reads it back, so a lost executor repeats one stage at most.
"""

from pyspark.sql import DataFrame, SparkSession

from bidframe.llm.near_duplicates import keep_one_per_group
from bidframe.llm.packing import pack_documents
from bidframe.llm.quality_rules import keep_good
from bidframe.llm.repeated_passages import with_texts_cut
from bidframe.llm.toxicity import keep_civil
from bidframe.session import run_dir
from bidframe.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps documents that pass the quality rules."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps documents that are not toxic by their language's threshold."""
    return keep_civil(docs, read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return keep_one_per_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages that an earlier document already has."""
    return with_texts_cut(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences."""
    return pack_documents(docs)


STAGES = [("quality_rules", quality_rules), ("toxicity", toxicity), ("near_duplicates", near_duplicates),
          ("repeated_passages", repeated_passages), ("packing", packing)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
