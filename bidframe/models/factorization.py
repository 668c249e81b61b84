"""Factorizes ratings by alternating least squares, with exact steps that cost little for short rating lists.

Users and items are dealt over blocks.  Each half step solves one ridge
regression per user (or item) on the vectors of what it rated; a vector travels
once to every block that needs it, however many ratings there refer to it.

The penalty grows with the number of ratings.  Repeated ratings of a pair enter
as one row weighted by their number, which leaves the regression as it is.  A
list of ``n`` pairs shorter than the vectors needs a system of ``n`` equations
only, since its solution is a combination of the ``n`` vectors.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidframe.functions.vectors import dot
from bidframe.session import cut_lineage, ensure_checkpoint_dir

CELLS = 1 << 20
CHECKPOINT_EVERY = 10


@dataclass
class RatingFactors:
    """One vector per trained user and item, as tables of ``id`` and ``features``; a rating is their inner product."""

    userFactors: DataFrame
    itemFactors: DataFrame

    def transform(self, pairs: DataFrame) -> DataFrame:
        """Adds ``prediction`` to pairs of ``user_id`` and ``item_id``; those with an unknown user or item are dropped."""
        users = self.userFactors.select(F.col("id").alias("user_id"), F.col("features").alias("_user"))
        items = self.itemFactors.select(F.col("id").alias("item_id"), F.col("features").alias("_item"))
        return (pairs.join(users, "user_id").join(items, "item_id")
                .withColumn("prediction", dot("_user", "_item").cast("float")).select(*pairs.columns, "prediction"))

    def save(self, path: str) -> None:
        self.userFactors.write.mode("overwrite").parquet(f"{path}/userFactors")
        self.itemFactors.write.mode("overwrite").parquet(f"{path}/itemFactors")


class Block(NamedTuple):
    """The users (or items) of a block; the pairs of ``ids[k]`` are ``first[k]`` to ``first[k + 1]``."""

    ids: np.ndarray
    first: np.ndarray
    other: np.ndarray  # each pair's place among the received vectors
    root: np.ndarray  # root of how often the pair was rated
    goal: np.ndarray  # its mean rating times that root
    ratings: np.ndarray  # how many ratings each id has
    needed: list[np.ndarray]  # ids whose vectors each block of the other side has to send


def _block(parts: list[np.ndarray], blocks: int) -> Block:
    own, other, sender, times, total = np.concatenate(parts, axis=1) if parts else np.zeros((5, 0))
    by_sender = np.lexsort((other, sender))
    ids, senders = other[by_sender].astype(np.int64), sender[by_sender]
    new = np.append(True, ids[1:] != ids[:-1])[: len(ids)]
    place = np.empty(len(ids), np.int64)
    place[by_sender] = np.cumsum(new) - 1
    needed = np.split(ids[new], np.searchsorted(senders[new], np.arange(1, blocks)))
    order = np.argsort(own, kind="stable")
    names, first = np.unique(own[order], return_index=True)
    ratings = np.add.reduceat(times[order], first) if len(first) else times
    root = np.sqrt(times[order])
    return Block(names.astype(np.int64), np.append(first, len(own)), place[order], root, total[order] / root, ratings, needed)


def solve(block: Block, vectors: np.ndarray, reg: float) -> np.ndarray:
    """The ridge solution of every id in the block."""
    rank = vectors.shape[1]
    out = np.zeros((len(block.ids), rank), np.float32)
    sizes = np.diff(block.first)
    for n in np.unique(sizes).tolist():
        alike = np.flatnonzero(sizes == n)
        step = max(1, CELLS // (n * rank)) if n <= rank else 1
        for k in range(0, len(alike), step):
            who = alike[k : k + step]
            penalty = reg * block.ratings[who]
            if n <= rank:
                at = block.first[who][:, None] + np.arange(n)
                rows = vectors[block.other[at]] * block.root[at][..., None]
                system = rows @ rows.transpose(0, 2, 1) + penalty[:, None, None] * np.eye(n)
                out[who] = (rows.transpose(0, 2, 1) @ np.linalg.solve(system, block.goal[at][..., None]))[..., 0]
                continue
            system, right = penalty[0] * np.eye(rank), np.zeros(rank)
            last = block.first[who[0] + 1]
            for a in range(block.first[who[0]], last, max(1, CELLS // rank)):
                at = slice(a, min(a + max(1, CELLS // rank), last))
                rows = vectors[block.other[at]] * block.root[at, None]
                system += rows.T @ rows
                right += rows.T @ block.goal[at]
            out[who[0]] = np.linalg.solve(system, right)
    return out


def _dealt(rdd: RDD, blocks: int) -> RDD:
    """One list per block with what was addressed to it."""
    return rdd.partitionBy(blocks, int).values().glom()


def _blocks(pairs: DataFrame, own: str, other: str, blocks: int) -> RDD:
    columns = [own, other, f"{other}_block", "times", "total", f"{own}_block"]

    def split(batches):
        for b in batches:
            rows, to = np.array([c.to_numpy(zero_copy_only=False) for c in b.columns[:5]], float), b.column(5).to_numpy()
            yield b.from_pydict({"block": np.unique(to), "rows": [pickle.dumps(rows[:, to == k]) for k in np.unique(to)]})

    rows = pairs.select(*columns).mapInArrow(split, "block int, rows binary").rdd.map(lambda r: (r[0], pickle.loads(r[1])))
    return _dealt(rows, blocks).map(lambda parts: _block(parts, blocks)).persist(StorageLevel.MEMORY_AND_DISK)


def _with_routes(senders: RDD, receivers: RDD, blocks: int) -> RDD:
    """Each sending block with the places of the vectors that every receiving block needs."""

    def ask(k: int, found: Iterator[Block]):
        for block in found:
            yield from ((to, (k, ids)) for to, ids in enumerate(block.needed) if len(ids))

    asked = _dealt(receivers.mapPartitionsWithIndex(ask), blocks)
    return senders.zip(asked).map(lambda x: (x[0], [(to, np.searchsorted(x[0].ids, ids)) for to, ids in x[1]])).persist(StorageLevel.MEMORY_AND_DISK)


def fit(ratings: DataFrame, rank: int, iters: int, reg: float, seed: int, blocks: int) -> RatingFactors:
    """Trains on ``user_id``, ``item_id`` and ``rating``; the penalty of a vector is ``reg`` times its number of ratings."""
    spark = ratings.sparkSession
    ensure_checkpoint_dir(spark)

    def dealt(c: str):
        return F.pmod(F.xxhash64(c), F.lit(blocks)).cast("int").alias(f"{c}_block")

    pairs = cut_lineage(ratings.groupBy("user_id", "item_id").agg(F.count("rating").alias("times"), F.sum(F.col("rating").cast("double")).alias("total"))
                        .select("*", dealt("user_id"), dealt("item_id")))
    user_blocks, item_blocks = _blocks(pairs, "user_id", "item_id", blocks), _blocks(pairs, "item_id", "user_id", blocks)
    users, items = _with_routes(user_blocks, item_blocks, blocks), _with_routes(item_blocks, user_blocks, blocks)

    def start(x):
        block, routes = x
        drawn = np.array([np.random.default_rng([seed, i & 0xFFFFFFFF]).normal(size=rank) for i in block.ids.tolist()]).reshape(-1, rank)
        return block.ids, (drawn / np.linalg.norm(drawn, axis=1, keepdims=True)).astype(np.float32), routes

    def send(k: int, found):
        for _, vectors, routes in found:
            yield from ((to, (k, vectors[at])) for to, at in routes)

    def update(x):
        received, (block, routes) = x
        sent = [v for _, v in sorted(received, key=lambda r: r[0])]
        return block.ids, solve(block, np.concatenate(sent) if sent else np.zeros((0, rank), np.float32), reg), routes

    def half_step(vectors: RDD, receivers: RDD) -> RDD:
        return _dealt(vectors.mapPartitionsWithIndex(send), blocks).zip(receivers).map(update)

    def table(vectors: RDD) -> DataFrame:
        rows = vectors.flatMap(lambda x: zip(x[0].tolist(), x[1].tolist(), strict=True))
        return cut_lineage(spark.createDataFrame(rows, "id int, features array<float>"))

    of_users, of_items = users.map(start), None
    for k in range(1, iters + 1):
        of_items = half_step(of_users, items)
        if k == iters:
            of_items.persist(StorageLevel.MEMORY_AND_DISK)
        of_users = half_step(of_items, users)
        if k % CHECKPOINT_EVERY == 0 or k == iters:
            of_users.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
            of_users.count()
    model = RatingFactors(table(of_users), table(of_items))
    for held in (user_blocks, item_blocks, users, items, of_users, of_items):
        held.unpersist()
    return model
