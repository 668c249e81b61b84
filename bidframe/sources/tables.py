"""Table access: one Parquet file (or folder) per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Batch scan of a table; Catalyst prunes columns and pushes filters.

    A table stored as one or a few row groups scans in a handful of tasks.
    With ``spread`` (used before CPU-heavy parsing such as JSON), a scan with
    fewer partitions than the cluster's default parallelism (never the case
    for a large table) is spread round-robin so the parsing uses every core.  Filters and column
    pruning still reach the scan below the repartition.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df


def stream_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False, **options) -> DataFrame:
    """The same table as a file stream.

    The file source needs a directory or a glob, so the table path is given as
    a glob; numbered files that land beside it (``name-17.parquet``) join the stream.
    As for batch scans, when the files present at start give fewer partitions
    than the default parallelism, micro-batches are spread round-robin.
    """
    pattern = f"{data_dir.rstrip('/')}/{name}{{,-[0-9]*}}.parquet"
    static = spark.read.parquet(pattern)
    reader = spark.readStream.schema(static.schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    stream = reader.parquet(pattern)
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if static.rdd.getNumPartitions() < cores:
            stream = stream.repartition(cores)
    return stream
