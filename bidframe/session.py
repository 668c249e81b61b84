"""Session helpers: shared work folders and lineage cuts.

Jobs that persist intermediate tables (streaming state, model files, staged
merges) put them under the cluster's shared checkpoint folder, which is read
from the session (``spark.checkpoint.dir``).  Nothing here falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure DataFrame.checkpoint() can be used, returning the root folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/bidframe/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder of a job over ``source``, the same in every run, so that a restarted job resumes from its state."""
    return f"{checkpoint_root(spark)}/bidframe/{job}/{uuid.uuid5(uuid.NAMESPACE_URL, source.rstrip('/')).hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: materializes ``df`` in the shared folder.

    Used before iterative loops and before plans that read the same data in
    several jobs, so that a lost executor recomputes from the checkpoint rather
    than from the whole lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Persisting first lets the checkpoint write reuse the computed partitions
    # instead of evaluating the plan a second time.
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = held.checkpoint(eager=True)
    held.unpersist()
    return out
