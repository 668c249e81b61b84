"""bidframe: advertising analytics and model training on Spark DataFrames.

Subpackages:

* ``sources``   – readers for the raw feeds (bid logs, delimited, LIBSVM and
  labelled text lines) and text/Parquet sinks.
* ``functions`` – column expressions (keyed hashing, vector arithmetic, user
  agent classes) that stay inside Spark's code generation.
* ``operators`` – reusable DataFrame operators: grouped analytics, global
  ordering, matrix products, metrics and feature encoding.
* ``models``    – trainers whose per-iteration work is one distributed pass.
* ``plans``     – the named jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` – Structured Streaming jobs with restart-safe state.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "models"]
