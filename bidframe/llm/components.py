"""Connected components of a table of links, found on the executors in a logarithmic number of passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidframe.session import cut_lineage


def connected(links: DataFrame) -> DataFrame:
    """``links`` holds node ids ``a`` and ``b``; returns each linked ``node`` once with its ``root``, the smallest id reachable.

    Alternates two rewrites until nothing changes: every node hands its larger
    neighbours to the smallest node it knows, then does the same with its
    smaller ones.  Long chains halve with each pass, and only minima are
    grouped, so a node with very many links is reduced before the shuffle.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                        .where("node <> root").distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.hash("node", "root").cast("long"))).first()
        if state == seen or not state[0]:
            return edges.unionByName(edges.select(F.col("root").alias("node"), "root")).distinct()
        seen = state
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("near")).select("node", F.least("near", "node").alias("near"))
        large = (both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("near").alias("root"))
                 .unionByName(least.select("node", F.col("near").alias("root")))
                 .where("node <> root").distinct())
        near = large.groupBy("node").agg(F.min("root").alias("near"))
        edges = cut_lineage(large.join(near, "node").select(F.col("root").alias("node"), F.col("near").alias("root"))
                            .unionByName(near.select("node", F.col("near").alias("root")))
                            .where("node <> root").distinct())


def with_links(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` as ``connected`` returns them, after more links: only whole groups are linked anew."""
    for side in ("a", "b"):
        known = roots.select(F.col("node").alias(side), F.col("root").alias("_root"))
        links = links.join(known, side, "left").withColumn(side, F.coalesce("_root", side)).drop("_root")
    merged = connected(links)
    nodes = roots.unionByName(merged.select("node", F.col("node").alias("root"))).distinct()
    return nodes.join(merged.select(F.col("node").alias("root"), F.col("root").alias("_into")), "root", "left").select(
        "node", F.coalesce("_into", "root").alias("root"))
