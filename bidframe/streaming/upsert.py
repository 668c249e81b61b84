"""A request table keyed by auction id, merged batch by batch.

A batch is first reduced to one row per auction id and stored as a part of its
own; then it is committed.  Parts are merged into one, again with one row per
auction id, once the newer ones together are as large as the largest, and
before the table is read.  So a row is rewritten only each time the table has
about doubled, however many batches there are.

Keeping the smallest ``msg_id`` is idempotent and order-free, so replaying a
batch, or batches arriving in any order, leaves the same table.  A part or merge
without its commit is written again.

Parts are Parquet files in folders by a hash bucket of the auction id, with
several files for each bucket, so a bucket may outgrow a task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bidframe.streaming.ledger import BatchLedger, run_available

BUCKETS = 64
FILES_PER_BUCKET = 4


def keep_first(rows: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the smallest ``order`` per ``key`` (a partial aggregate on a struct)."""
    others = [c for c in rows.columns if c not in (key, order)]
    best = rows.groupBy(key).agg(F.min(F.struct(order, *others)).alias("_r"))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in [order, *others]])


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, key: str = "auction_id", order: str = "msg_id",
                 buckets: int = BUCKETS, files: int = FILES_PER_BUCKET, combine: Callable[[DataFrame], DataFrame] | None = None):
        """``combine`` reduces rows to one per key, whatever their order or number; by default it keeps the first by ``order``."""
        self.spark = spark
        self.root = f"{root.rstrip('/')}/parts"
        self.key, self.buckets, self.files = key, buckets, files
        self.combine = combine or (lambda rows: keep_first(rows, key, order))
        self.ledger = BatchLedger(spark, f"{self.root}/batches")
        self.merges = BatchLedger(spark, f"{self.root}/merges")

    def _store(self, rows: DataFrame, path: str) -> int:
        """Writes one row per key and returns their number; the shuffle that brings equal keys together also deals them to files."""
        met = self.combine(rows.repartition(self.buckets * self.files, self.key))
        stored = Observation()
        (met.withColumn("bucket", F.pmod(F.hash(self.key), F.lit(self.buckets))).observe(stored, F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").partitionBy("bucket").parquet(path))
        return stored.get["rows"]

    def _parts(self) -> tuple[dict[str, int], list[int]]:
        """The folders that make up the table with their numbers of rows, and the batches in them."""
        last, merged = self.merges.latest()
        batches = self.ledger.states()
        parts = {} if last is None else {self.merges.output("rows", last): merged["rows"]}
        parts |= {self.ledger.output("rows", k): s["rows"] for k, s in batches.items() if k not in merged.get("batches", [])}
        return {path: n for path, n in parts.items() if n}, sorted(batches)

    def _merge_parts(self, parts: dict[str, int], batches: list[int]) -> str:
        last, _ = self.merges.latest()
        number = 0 if last is None else last + 1
        path = self.merges.output("rows", number)
        rows = reduce(DataFrame.unionByName, [self.spark.read.parquet(p).drop("bucket") for p in parts])
        self.merges.commit(number, {"rows": self._store(rows, path), "batches": batches})
        return path

    def read(self) -> DataFrame | None:
        parts, batches = self._parts()
        if not parts:
            return None
        return self.spark.read.parquet(self._merge_parts(parts, batches) if len(parts) > 1 else next(iter(parts)))

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        if self.ledger.is_committed(batch_id):
            return
        rows = self._store(batch.where(F.col(self.key).isNotNull()), self.ledger.output("rows", batch_id))
        self.ledger.commit(batch_id, {"rows": rows})
        parts, batches = self._parts()
        if len(parts) > 1 and sum(parts.values()) >= 2 * max(parts.values()):
            self._merge_parts(parts, batches)

    def run(self, stream: DataFrame) -> None:
        run_available(stream.writeStream.foreachBatch(self.merge), f"{self.root}/checkpoint")
