"""Streaming retraining of the rating factorization.

Each micro-batch of parsed ratings is appended to a Parquet history (one
folder per batch id, so a replay rewrites its own folder), the model is
retrained from scratch on the whole history, and the batch's row count and
test RMSE are recorded with the commit.  A job that starts again in its folder
keeps the history and test set stored there and goes on after its last commit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bidframe.streaming.ledger import BatchLedger, run_available


class RetrainOnStream:
    def __init__(self, spark: SparkSession, root: str, initial: DataFrame, test: DataFrame,
                 fit: Callable[[DataFrame], object], report: Callable[[object, DataFrame, DataFrame], DataFrame]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger = BatchLedger(spark, self.root)
        self.fit, self.report = fit, report
        self.columns = initial.columns
        if not self.ledger.committed():
            initial.write.mode("overwrite").parquet(f"{self.root}/initial")
            test.write.mode("overwrite").parquet(f"{self.root}/test")

    def history(self, extra: DataFrame | None = None) -> DataFrame:
        h = self.spark.read.parquet(f"{self.root}/initial")
        streamed = self.ledger.read_outputs("history")
        if streamed is not None:
            h = h.unionByName(streamed.select(*self.columns))
        return h if extra is None else h.unionByName(extra.select(*self.columns))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.ledger.is_committed(batch_id):
            return
        batch.select(*self.columns).write.mode("overwrite").parquet(self.ledger.output("history", batch_id))
        fresh = self.spark.read.parquet(self.ledger.output("history", batch_id))
        history = self.history(fresh).cache()
        model = self.fit(history)
        test = self.spark.read.parquet(f"{self.root}/test")
        rep = self.report(model, history, test).first()
        rows = history.count()
        self.spark.createDataFrame([(batch_id, rows, rep["rmse"])], "batch long, history_rows long, rmse double") \
            .write.mode("overwrite").parquet(self.ledger.output("reports", batch_id))
        history.unpersist()
        self.ledger.commit(batch_id, {"history_rows": rows, "rmse": rep["rmse"]})

    def run(self, stream: DataFrame) -> None:
        run_available(stream.writeStream.foreachBatch(self.handle), f"{self.root}/checkpoint")

    def final(self) -> DataFrame:
        last, state = self.ledger.latest()
        if last is None:
            rows = self.history().count()
            return self.spark.createDataFrame([(rows, None)], "history_rows bigint, rmse double")
        return self.spark.createDataFrame([(state["history_rows"], state["rmse"])], "history_rows bigint, rmse double")


