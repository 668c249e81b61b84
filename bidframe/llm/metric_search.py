"""Exact search for the vectors with the largest inner product, over a paged metric tree.

Adding one coordinate gives all vectors the same length, after which a larger
inner product means a smaller Euclidean distance.  In that space near vectors
are stored together in pages; a page keeps its centre, covering radius, the
centre's distance to the parent node and each entry's distance to the centre.

A query visits pages best-first, nearest possible entry first, and stops when
no page can hold anything closer than its current k-th result.  The stored
distances rule out pages and entries before any distance to them is computed.
Queries run in blocks against each part of the tree, and the parts' results are
merged, so no task holds all vectors or all queries.

Defined results: vectors that are null or hold a null or non-finite component
take no part; shorter vectors count as padded with zeros; rows that repeat an
id count once, with the smallest vector.  Components become
``floor(scale * x)``; scores are exact while they stay below 2^53.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidframe.session import run_dir
from bidframe.sources.tables import read_table

PAGE, FANOUT = 256, 16
VECTORS_PER_PART = 8192
QUERIES_PER_BLOCK = 2048
PIVOTS = 64


def _matrix(values, width: int) -> np.ndarray:
    out = np.zeros((len(values), width))
    for row, v in zip(out, values, strict=True):
        row[: len(v)] = v
    return out


def _distances(a: np.ndarray, b: np.ndarray, length: float) -> np.ndarray:
    """Distances between lifted vectors: both have squared length ``length``."""
    lift = np.sqrt(np.maximum(length - (a**2).sum(1), 0))[:, None] * np.sqrt(np.maximum(length - (b**2).sum(1), 0))
    return np.sqrt(np.maximum(2 * length - 2 * (a @ b.T + lift), 0))


def _reach(q: np.ndarray, b: np.ndarray, length: float) -> np.ndarray:
    """Distances from queries, whose added coordinate is zero, to lifted vectors; they fall as the inner product grows."""
    return np.sqrt(np.maximum((q**2).sum(1)[:, None] + length - 2 * (q @ b.T), 0))


def build_tree(vectors: DataFrame, width: int, length: float) -> DataFrame:
    """Stores ``vectors`` (``vec_id``, ``x``) as pages, one row each, in parts of similar vectors."""
    count = vectors.count()
    pivots = _matrix([r["x"] for r in vectors.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).collect()], width)

    def near(batches):
        for b in batches:
            if b.num_rows:
                d = _distances(_matrix(b.column(1).to_pylist(), width), pivots, length)
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(d.argmin(1)), pa.array(d.min(1))], names=["vec_id", "x", "pivot", "far"])

    def pages(batches):
        ids, rows = [], []

        def nodes(last: bool):
            """Pages of the next parent node."""
            nonlocal ids, rows
            while len(ids) >= PAGE * FANOUT or (last and ids):
                node_ids, x = np.array(ids[: PAGE * FANOUT]), _matrix(rows[: PAGE * FANOUT], width)
                ids, rows = ids[PAGE * FANOUT :], rows[PAGE * FANOUT :]
                parent = x[len(x) // 2 : len(x) // 2 + 1]
                for lo in range(0, len(x), PAGE):
                    own = x[lo : lo + PAGE]
                    centre = own[((own - own.mean(0)) ** 2).sum(1).argmin()][None]
                    spread = _distances(own, centre, length)[:, 0]
                    yield (parent.tobytes(), centre.tobytes(), float(_distances(centre, parent, length)[0, 0]), float(spread.max()),
                           spread.tobytes(), node_ids[lo : lo + PAGE].astype("<i8").tobytes(), own.tobytes())

        def batch(found):
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names=names)

        for b in batches:
            ids += b.column(0).to_pylist()
            rows += b.column(1).to_pylist()
            if found := list(nodes(False)):
                yield batch(found)
        if found := list(nodes(True)):
            yield batch(found)

    names = ["parent", "centre", "to_parent", "radius", "to_centre", "ids", "vectors"]
    path = f"{run_dir(vectors.sparkSession, 'metric_tree')}/pages"
    (vectors.mapInArrow(near, "vec_id long, x array<double>, pivot long, far double")
     .repartitionByRange(max(1, -(-count // VECTORS_PER_PART)), "pivot", "far", "vec_id").sortWithinPartitions("pivot", "far", "vec_id")
     .select("vec_id", "x").mapInArrow(pages, "parent binary, centre binary, to_parent double, radius double, to_centre binary, ids binary, vectors binary")
     .withColumn("part", F.spark_partition_id()).write.parquet(path))
    return vectors.sparkSession.read.parquet(path)


def _search(q_ids: np.ndarray, q: np.ndarray, pages: pd.DataFrame, k: int, length: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's k best entries in these pages; unused places have score -inf."""
    width = q.shape[1]
    as_rows = lambda column: np.stack([np.frombuffer(v) for v in pages[column]])
    parents, node = np.unique(as_rows("parent"), axis=0, return_inverse=True)
    centres, radius = as_rows("centre"), pages["radius"].to_numpy()
    slack = 1e-6 * np.sqrt(length) + 1e-6
    low = np.abs(_reach(q, parents, length)[:, node.ravel()] - pages["to_parent"].to_numpy()) - radius - slack
    computed, reach = np.zeros(low.shape, bool), np.zeros(low.shape)
    ids, best = np.full((len(q), k), np.iinfo(np.int64).max), np.full((len(q), k), -np.inf)
    own = (q**2).sum(1) + length
    limit = np.full(len(q), np.inf)
    while True:
        page = low.argmin(1)
        active = np.flatnonzero((low[np.arange(len(q)), page] <= limit) & np.isfinite(low[np.arange(len(q)), page]))
        if not len(active):
            return ids, best
        for p in np.unique(page[active]):
            here = active[page[active] == p]
            fresh = here[~computed[here, p]]
            if len(fresh):  # the stored bound did not rule the page out: now its centre's distance is needed
                reach[fresh, p] = _reach(q[fresh], centres[p : p + 1], length)[:, 0]
                low[fresh, p] = np.maximum(low[fresh, p], reach[fresh, p] - radius[p] - slack)
                computed[fresh, p] = True
            here = here[low[here, p] <= limit[here]]
            low[here, p] = np.inf
            if not len(here):
                continue
            row = pages.iloc[p]
            spread, entry_ids = np.frombuffer(row["to_centre"]), np.frombuffer(row["ids"], "<i8")
            wanted = (np.abs(reach[here, p][:, None] - spread) <= limit[here][:, None] + slack).any(0)
            x, entry_ids = np.frombuffer(row["vectors"]).reshape(-1, width)[wanted], entry_ids[wanted]
            found = q[here] @ x.T
            found[q_ids[here][:, None] == entry_ids] = -np.inf
            all_ids = np.concatenate([ids[here], np.broadcast_to(entry_ids, found.shape)], 1)
            all_scores = np.concatenate([best[here], found], 1)
            order = np.lexsort((all_ids, -all_scores))[:, :k]
            ids[here], best[here] = np.take_along_axis(all_ids, order, 1), np.take_along_axis(all_scores, order, 1)
            worst = best[here, -1]
            limit[here] = np.where(np.isfinite(worst), np.sqrt(np.maximum(own[here] - 2 * np.where(np.isfinite(worst), worst, 0), 0)), np.inf)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: float = 64.0) -> DataFrame:
    """The ``k`` best partners of each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``; ties go to the smaller id.

    Both tables hold ``vec_id`` and ``embedding``; a query is never its own partner.
    """
    def whole(df: DataFrame) -> DataFrame:
        x = F.transform(F.col("embedding").cast("array<double>"), lambda v: F.floor(v * scale).cast("double"))
        bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v.cast("double")) == float("inf")))
        return (df.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(~F.coalesce(bad, F.lit(True)))
                .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(x).alias("x")))

    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "metric_search")
    whole(vectors).write.parquet(f"{folder}/vectors")
    points, asked = spark.read.parquet(f"{folder}/vectors"), whole(queries)
    norm = F.aggregate("x", F.lit(0.0), lambda s, v: s + v * v)
    width, length = points.agg(F.max(F.size("x")), F.max(norm)).first()
    width, length = max(width or 0, asked.agg(F.max(F.size("x"))).first()[0] or 0, 1), length or 0.0
    pages = build_tree(points, width, length)
    parts = (pages.agg(F.max("part")).first()[0] or 0) + 1
    blocks = max(1, -(-asked.count() // QUERIES_PER_BLOCK))

    def search(key, asked_here: pd.DataFrame, pages_here: pd.DataFrame) -> pd.DataFrame:
        if asked_here.empty or pages_here.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        q_ids = asked_here["vec_id"].to_numpy()
        ids, best = _search(q_ids, _matrix(asked_here["x"], width), pages_here, k, length)
        used = np.isfinite(best)
        return pd.DataFrame({"query_id": np.repeat(q_ids, k)[used.ravel()], "vec_id": ids[used], "score": best[used].astype(np.int64)})

    left = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    right = pages.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding among all others."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return top_inner_products(vectors, vectors.where("vec_id % 20 = 0"))
