"""Streaming jobs fed from several small files: batch-cut independence, replays and restarts."""

import datetime as dt
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from bidframe.plans import ratings
from bidframe.sources.tables import stream_table
from bidframe.streaming.upsert import KeyedTable

T0 = dt.datetime(2026, 5, 4)


def land(spark, folder, table, rows, schema, pieces):
    """Writes ``rows`` as ``pieces`` files ``<table>-<k>.parquet`` (made-up feed files)."""
    size = -(-len(rows) // pieces)
    for k in range(pieces):
        part = rows[k * size:(k + 1) * size]
        spark.createDataFrame(part, schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{table}-{k}.parquet")


def tumor_rows(n, seed=0):
    rng = np.random.default_rng(seed)
    out = []
    for i in range(n):
        x = rng.integers(1, 11, size=3)
        label = int(x.sum() > 16)
        line = ",".join(map(str, [label, *x])) if i % 17 else ""
        out.append((1000 + i, "tumor", T0 + dt.timedelta(seconds=i), line))
    return out


EX_SCHEMA = "line_id long, dataset string, arrived_at timestamp, line string"


def _stream(spark, folder, per_trigger):
    from bidframe.sources import lines
    s = stream_table(spark, folder, "example_lines", maxFilesPerTrigger=per_trigger)
    p = lines.parse_labeled(s.select("line_id", "line"), "tumor")
    y = F.when(F.pmod(F.col("label").cast("long"), F.lit(2)) == 0, -1.0).otherwise(1.0)
    return p.select("line_id", y.alias("label"), F.concat("features", F.array(F.lit(1.0))).alias("x"))


REQ_SCHEMA = "msg_id long, kafka_partition int, received_at timestamp, msg_key string, value string"


def _request(i, auction):
    payload = {"imp": [{"bidfloor": 0.1 * i, "banner": {"w": 1, "h": 2}}], "device": {"geo": {"country": "X"}}}
    return json.dumps({"auction_id": auction, "create_datetime": "2026-05-04 10:00:00", "exchange_id": i % 3,
                       "json": json.dumps(payload)})


def test_upsert_is_idempotent_and_order_free(spark, scratch_dir):
    rows = [(i, f"a{i % 7}", float(i)) for i in range(40)]
    batches = [spark.createDataFrame(rows[k::4], "msg_id long, auction_id string, bidfloor double") for k in range(4)]
    t1 = KeyedTable(spark, f"{scratch_dir}/t1", buckets=4)
    for k, b in enumerate(batches):
        t1.merge(b, k)
    t1.merge(batches[2], 2)
    t2 = KeyedTable(spark, f"{scratch_dir}/t2", buckets=4)
    for k in (3, 1, 0, 2):
        t2.merge(batches[k], 10 + k)
    t2.merge(batches[1], 20)
    expect = {f"a{j}": j for j in range(7)}
    for t in (t1, t2):
        got = {r["auction_id"]: r["msg_id"] for r in t.read().collect()}
        assert got == expect


def test_upsert_rewrites_a_row_only_when_the_table_has_doubled(spark, scratch_dir, monkeypatch):
    written = []
    store = KeyedTable._store
    monkeypatch.setattr(KeyedTable, "_store", lambda *a: written.append(store(*a)) or written[-1])
    table = KeyedTable(spark, f"{scratch_dir}/table", buckets=2, files=1)
    for k in range(12):
        table.merge(spark.createDataFrame([(100 * k + i, f"a{100 * k + i}") for i in range(10)], "msg_id long, auction_id string"), k)
    assert table.read().count() == 120 and KeyedTable(spark, f"{scratch_dir}/table").read().count() == 120
    assert sum(written) <= 4 * 120  # rewriting the whole table with every batch makes 780


def test_upsert_takes_empty_batches_and_splits_buckets(spark, scratch_dir):
    schema = "msg_id long, auction_id string"
    table = KeyedTable(spark, f"{scratch_dir}/table", buckets=2)
    table.merge(spark.createDataFrame([], schema), 0)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"  # else the few rows here would share one task
    spark.conf.set(coalesce, "false")
    try:
        table.merge(spark.createDataFrame([(i, f"a{i}") for i in range(200)], schema), 1)
    finally:
        spark.conf.unset(coalesce)
    table.merge(spark.createDataFrame([(7, None)], schema), 2)
    assert table.ledger.committed() == {0, 1, 2} and table.read().count() == 200
    files = table.read().select("bucket", F.input_file_name().alias("file")).distinct().groupBy("bucket").count().collect()
    assert len(files) == 2 and all(r["count"] > 1 for r in files)


def point_rows(n, seed=12):
    rng = np.random.default_rng(seed)
    return [(i, "stream_points", T0, f"({x @ [1, -2, 0.5, 3] + 0.1 * rng.normal():.4f},[{','.join(f'{v:.4f}' for v in x)}])")
            for i, x in enumerate(rng.normal(size=(n, 4)))]
