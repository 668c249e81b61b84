"""Best-fit packing of documents into training sequences of a fixed length.

Packing runs in rounds.  In each, tasks pack their own items by best fit,
longest first.  Nearly full bins are final; the others become the items of the
next round, dealt anew over fewer tasks, until one task holds the rest or a
round joins nothing.  A task never gets more than about ``ITEMS_PER_TASK``
items, and only ids and lengths are shuffled.

Defined results: every document ends with an end token, so a null or empty text
is a piece of length one; rows with a repeated or null ``doc_id`` are packed
each on its own; an empty table gives no pieces.  Extra columns are ignored.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidframe.llm.tokens import tokenizer_path, word_encoder
from bidframe.session import run_dir
from bidframe.sources.tables import read_table

CAPACITY = 1024
END_ID = 2
ITEMS_PER_TASK = 50_000
NEARLY_FULL = 8


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """Packs items in the given order, each into the fullest bin with room; returns bins, offsets and the bins' fills."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free space
    rooms, fills, bins, offsets = 0, [], [], []  # bit i of rooms: some bin has i free
    for length in lengths:
        fitting = rooms >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            b = open_bins[free].pop()
            if not open_bins[free]:
                rooms ^= 1 << free
        else:
            free, b = capacity, len(fills)
            fills.append(0)
        bins.append(b)
        offsets.append(capacity - free)
        fills[b] += length
        free -= length
        if free:
            open_bins[free].append(b)
            rooms |= 1 << free
    return bins, offsets, fills


def pack(items: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``items`` holds unique ``item_id`` and ``length`` from 1 to ``capacity``; returns ``item_id``, ``sequence_id``, ``offset``.

    A sequence is named after the first item in it.
    """
    spark, folder = items.sparkSession, run_dir(items.sparkSession, "packing")

    def fill(batches):
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
        if parts:
            ids, lengths = (np.concatenate(c) for c in zip(*parts, strict=True))
            order = np.lexsort((ids, -lengths))
            ids, lengths = ids[order], lengths[order]
            bins, offsets, fills = best_fit(lengths.tolist(), capacity)
            bins, offsets = np.array(bins), np.array(offsets, np.int64)
            names = np.zeros(len(fills), np.int64)
            names[bins[offsets == 0]] = ids[offsets == 0]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids, names[bins], offsets, np.array(fills, np.int64)[bins])],
                                             names=["item_id", "sequence_id", "offset", "fill"])

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rest, placed, step = items.select("item_id", F.col("length").cast("long").alias("length")), None, 0
    while True:
        n = rest.count()
        tasks = max(1, -(-n // ITEMS_PER_TASK))
        packed = stored(rest.repartition(tasks, F.xxhash64("item_id", F.lit(step)))
                        .mapInArrow(fill, "item_id long, sequence_id long, offset long, fill long"), f"round{step}")
        if placed is None:
            placed = packed.select("item_id", "sequence_id", "offset")
        else:
            moved = packed.select(F.col("item_id").alias("sequence_id"), F.col("sequence_id").alias("_into"), F.col("offset").alias("_at"))
            placed = placed.join(moved, "sequence_id", "left").select(
                "item_id", F.coalesce("_into", "sequence_id").alias("sequence_id"), (F.col("offset") + F.coalesce("_at", F.lit(0))).alias("offset"))
        bins = packed.where("offset = 0")
        if tasks == 1 or (step and bins.count() == n):
            return placed
        rest = bins.where(F.col("fill") <= capacity - NEARLY_FULL).select(F.col("sequence_id").alias("item_id"), F.col("fill").alias("length"))
        step += 1


def token_pieces(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json", folder: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Cuts each document's ids into pieces of at most ``capacity``; only the first piece of a long document may be shorter."""

    def cut(batches):
        encoder = word_encoder(tokenizer_path(tokenizer, folder))
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            ids = batch.column(0).to_pylist()
            for lo in range(0, len(ids), 500):
                for doc_id, found in zip(ids[lo : lo + 500], encoder.encode(batch.column(1).slice(lo, 500).to_pylist()), strict=True):
                    found += end
                    total = len(found) // 4
                    start, stop, piece = 0, (total - 1) % capacity + 1, 0
                    while start < total:
                        rows.append((doc_id, piece, start, stop - start, zlib.crc32(found[4 * start : 4 * stop])))
                        start, stop, piece = stop, stop + capacity, piece + 1
            if rows:
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json", folder: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece with its ``sequence_id`` and gapless ``offset``."""
    path = f"{run_dir(docs.sparkSession, 'packing')}/pieces"
    token_pieces(docs, tokenizer, folder, capacity).withColumn("item_id", F.monotonically_increasing_id()).write.parquet(path)
    pieces = docs.sparkSession.read.parquet(path)
    whole = F.col("length") == capacity
    placed = pack(pieces.where(~whole).select("item_id", "length"), capacity)
    return (pieces.where(~whole).join(placed, "item_id")
            .unionByName(pieces.where(whole).withColumns({"sequence_id": F.col("item_id"), "offset": F.lit(0).cast("long")}))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of at most 1,024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
