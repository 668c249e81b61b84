"""Best matches of vectors against vectors, block by block."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

USERS_PER_BLOCK, ITEMS_PER_BLOCK = 4096, 8192
ROWS_AT_ONCE = 256


def best_unseen(users: DataFrame, items: DataFrame, seen: DataFrame, n: int, users_per_block: int = USERS_PER_BLOCK,
                items_per_block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """The ``n`` items with the highest inner product for every user, without those in ``seen``.

    ``users`` and ``items`` have ``id`` and ``features``; ``seen`` has pairs of
    ``user`` and ``item``.  Returns ``user``, ``rank`` (from 1), ``item`` and
    ``score``; on a tie the smaller item comes first.

    A task multiplies one block of users with one block of items and keeps each
    user's best there, so the scores of all pairs are never stored.  A user's
    seen items are dealt over the blocks like the items themselves.
    """
    user_blocks = -(-users.count() // users_per_block) or 1
    item_blocks = -(-items.count() // items_per_block) or 1

    def block(c: str, blocks: int):
        return F.pmod(F.xxhash64(F.col(c).cast("long")), F.lit(blocks)).cast("int")

    hidden = seen.groupBy(F.col("user").alias("id"), block("item", item_blocks).alias("items")).agg(F.collect_set("item").alias("hidden"))
    left = (users.select("id", "features", block("id", user_blocks).alias("users"), F.explode(F.sequence(F.lit(0), F.lit(item_blocks - 1))).alias("items"))
            .join(hidden, ["id", "items"], "left"))
    right = items.select("id", "features", block("id", item_blocks).alias("items"), F.explode(F.sequence(F.lit(0), F.lit(user_blocks - 1))).alias("users"))

    def best(own: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        if own.empty or offered.empty:
            return pd.DataFrame({"user": [], "item": [], "score": []})
        offered = offered.sort_values("id")
        ids, vectors = offered["id"].to_numpy(), np.stack(offered["features"]).astype(float)
        found = []
        for k in range(0, len(own), ROWS_AT_ONCE):
            part = own.iloc[k : k + ROWS_AT_ONCE]
            scores = np.stack(part["features"]).astype(float) @ vectors.T
            for row, gone in enumerate(part["hidden"]):
                if gone is not None:
                    scores[row, np.searchsorted(ids, gone)] = -np.inf
            least = np.partition(scores, -n, axis=1)[:, -n, None] if len(ids) > n else -np.inf
            row, at = np.nonzero((scores >= least) & (scores > -np.inf))
            found.append(pd.DataFrame({"user": part["id"].to_numpy()[row], "item": ids[at], "score": scores[row, at]}))
        return pd.concat(found)

    kinds = f"user {users.schema['id'].dataType.simpleString()}, item {items.schema['id'].dataType.simpleString()}, score double"
    tops = left.groupBy("users", "items").cogroup(right.groupBy("users", "items")).applyInPandas(best, kinds)
    order = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return tops.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select("user", "rank", "item", "score")
