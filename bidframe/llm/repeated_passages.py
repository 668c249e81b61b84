"""Removes passages that an earlier document already has, byte for byte.

A byte goes if it lies in a run of ``LENGTH`` bytes that also starts in a
document with a smaller ``doc_id``.  Whole texts are compared, in these steps:

1. Every run of that length is filed under its smallest 16-byte substring (by
   hash), so equal runs always meet, and neighbouring runs share one entry.
2. Entries that no other document has are dropped.  Those whose surroundings
   are equal as a whole are copies: all but the first document's go at once.
3. What is left, the first copy of every distinct stretch, may still share runs
   with other stretches.  Their bytes are fetched, ends that no run could share
   are left out, and the rest is put in suffix order, block by block, where
   suffixes that start with the same run stand together.
4. A substring with very many distinct stretches, such as the start of a common
   footer, is dealt over several blocks.  Each names its distinct runs with their
   smallest document, and a run goes where another block has a smaller one.

Removal is judged on the input, not on what earlier removals leave.  Defined
results: null texts count as empty; rows without a ``doc_id`` stay whole and
remove nothing; rows with one ``doc_id`` never remove from each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidframe.llm import textbytes as tb
from bidframe.llm.columns import keeps_columns
from bidframe.llm.suffix_order import suffix_order
from bidframe.session import run_dir
from bidframe.sources.tables import read_table

LENGTH, ANCHOR = 50, 16
WIDTH = LENGTH - ANCHOR + 1
STEP = 2
BLOCK_BYTES = 1 << 16
PART_ENTRIES = 1 << 12


def _entries(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per entry: its document in the slice, first run and number of runs, the anchor's hash and that of all its bytes."""
    n = len(data) - LENGTH + 1
    room = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    if n <= 0 or not room.any():
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = tb.span_hashes(data, at, at + ANCHOR)
    mask = np.uint64((1 << max(20, len(data).bit_length())) - 1)
    least = (hashes & ~mask) | at.astype(np.uint64)
    width = 1
    while 2 * width <= WIDTH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (WIDTH - width)], least[WIDTH - width :])
    docs = np.repeat(np.arange(len(room)), room)
    runs = np.arange(len(docs)) - np.repeat(np.cumsum(room) - room, room) + offsets[docs]
    anchors = (least[runs] & mask).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    count = np.diff(np.append(first, len(runs)))
    start = runs[first]
    return docs[first], start, count, hashes[anchors[first]], tb.span_hashes(data, start, start + count + LENGTH - 1)


def _filed(docs: DataFrame) -> DataFrame:
    """All entries, packed in two numbers: 40 bits of the anchor, 50 of the stretch, the place (32) and the count (6)."""

    def file(batches):
        for b in batches:
            ids, keys = b.column(0).to_numpy(), b.column(1).to_numpy()
            for s in tb.slices(b.column(2)):
                doc, start, count, anchor, stretch = _entries(s.data, s.offsets)
                place = (start - s.offsets[doc]).astype(np.uint64)
                one = (anchor >> np.uint64(24) << np.uint64(24)) | (stretch & np.uint64(0xFFFFFF))
                two = (stretch >> np.uint64(38) << np.uint64(38)) | (place << np.uint64(6)) | count.astype(np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[s.first + doc], keys[s.first + doc], one.view(np.int64), two.view(np.int64))],
                                                 names=["doc_id", "text_key", "one", "two"])

    return docs.where("doc_id is not null").select("doc_id", "text_key", "text").mapInArrow(file, "doc_id long, text_key long, one long, two long")


def _may_share(stretches: list[bytes], anchors: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The first byte and the end of what each stretch could share with another one of its anchor; equal if nothing.

    Runs that are equal have the anchor at the same place.  For every ``STEP``
    places it can have in a run, the bytes that all runs with these places cover
    are compared: stretches that differ there share none of these runs.
    """
    sizes = np.array([len(s) for s in stretches])
    ends = np.cumsum(sizes)
    raw, names = np.frombuffer(b"".join(stretches), np.uint8), np.array(anchors, np.int64).view(np.uint64)
    at = np.arange(len(raw) - ANCHOR + 1)
    owner = np.repeat(np.arange(len(sizes)), sizes)[: len(at)]
    found = np.flatnonzero(((tb.span_hashes(raw, at, at + ANCHOR) >> np.uint64(24)) == names[owner]) & (at + ANCHOR <= ends[owner]))
    owner = owner[found]
    begins, stops = (ends - sizes)[owner], ends[owner]
    spans = []
    for least in range(0, WIDTH, STEP):
        most = min(least + STEP, WIDTH) - 1
        a, b = found - least, found - most + LENGTH
        fits = np.flatnonzero((a >= begins) & (b <= stops))
        spans.append((a[fits], b[fits], fits, np.full(len(fits), most - least), np.full(len(fits), least, np.uint64)))
    a, b, fits, slack, least = (np.concatenate(c) for c in zip(*spans, strict=True))
    keys = tb.span_hashes(raw, a, b) ^ tb.mixed(names[owner[fits]] + (least << np.uint64(40)))
    _, group, count = np.unique(keys, return_inverse=True, return_counts=True)
    again = count[group] > 1
    a, b, who, slack = a[again], b[again], owner[fits[again]], slack[again]
    first, end = sizes.copy(), np.zeros_like(sizes)
    np.minimum.at(first, who, np.maximum(a - slack - (ends - sizes)[who], 0))
    np.maximum.at(end, who, np.minimum(b + slack - (ends - sizes)[who], sizes[who]))
    return np.minimum(first, end), end


class _Runs(NamedTuple):
    """Whole runs of a block in suffix order: where each starts, its stretch, hash and document, and the smallest document that has it."""

    at: np.ndarray
    owner: np.ndarray
    hashes: np.ndarray
    doc: np.ndarray
    least: np.ndarray
    starts: np.ndarray


def _sorted_runs(stretches: list[bytes], docs: list[int]) -> _Runs:
    sizes = np.array([len(s) for s in stretches])
    starts = np.cumsum(sizes + 1) - sizes - 1
    raw = np.frombuffer(b"\0".join(stretches) + b"\0", np.uint8)
    text = raw.astype(np.int64) + 2
    text[starts + sizes] = 1
    text[-1] = 0
    order = suffix_order(text)
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    whole = order[(order - starts[owner[order]]) + LENGTH <= sizes[owner[order]]]
    hashes = tb.span_hashes(raw, whole, whole + LENGTH)
    group = np.cumsum(np.append(True, hashes[1:] != hashes[:-1])) - 1
    by_doc = np.array(docs, np.int64)[owner[whole]]
    least = np.full(group[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, by_doc)
    return _Runs(whole, owner[whole], hashes, by_doc, least[group], starts)


def _shared_runs(runs: _Runs) -> list[tuple[int, int, int]]:
    """Runs that a stretch of a smaller document has too, as (stretch, first byte, end) with neighbours joined."""
    again = runs.doc > runs.least
    where = np.argsort(runs.at[again])
    gone, owner = runs.at[again][where], runs.owner[again][where]
    if not len(gone):
        return []
    cut = np.flatnonzero(np.diff(gone) > 1)
    first, last = np.append(0, cut + 1), np.append(cut, len(gone) - 1)
    begin = runs.starts[owner[first]]
    return list(zip(owner[first].tolist(), (gone[first] - begin).tolist(), (gone[last] - begin + LENGTH).tolist(), strict=True))


def _first_runs(runs: _Runs) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Each distinct run's hash, with the places (stretch, first byte) where the block's smallest document has it."""
    first = runs.doc == runs.least
    hashes, owner = runs.hashes[first].view(np.int64), runs.owner[first]
    places = list(zip(owner.tolist(), (runs.at[first] - runs.starts[owner]).tolist(), strict=True))
    begins = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])).tolist()
    for a, b in zip(begins, [*begins[1:], len(places)], strict=True):
        yield int(hashes[a]), places[a:b]


def _shared_entries(docs: DataFrame) -> DataFrame:
    """Entries whose anchor another document has too, marked as ``copied`` if an earlier document has the whole stretch.

    ``part`` is 0, or from 1 up for anchors with more distinct stretches than one block should sort.
    """
    anchor = Window.partitionBy("anchor")
    filed = _filed(docs).select(
        "doc_id", "text_key", F.shiftrightunsigned("one", 24).alias("anchor"),
        (F.shiftleft(F.col("one").bitwiseAND(0xFFFFFF), 26) + F.shiftrightunsigned("two", 38)).alias("stretch"),
        F.shiftrightunsigned("two", 6).bitwiseAND(0xFFFFFFFF).alias("start"), F.col("two").bitwiseAND(63).cast("int").alias("runs"))
    copied = F.min("doc_id").over(Window.partitionBy("anchor", "stretch")) < F.col("doc_id")
    met = filed.repartition("anchor").withColumn("copied", copied).withColumns({
        "elsewhere": F.min("doc_id").over(anchor) < F.max("doc_id").over(anchor),
        "several": F.min("stretch").over(anchor) < F.max("stretch").over(anchor),
        "parts": F.ceil(F.count(F.when(~F.col("copied"), 1)).over(anchor) / PART_ENTRIES)})
    part = F.when(F.col("parts") > 1, 1 + F.pmod(F.xxhash64("doc_id", "text_key", "start"), "parts")).otherwise(0).cast("int")
    return met.where("elsewhere and (copied or several)").select("doc_id", "text_key", "anchor", part.alias("part"), "start", "runs", "copied")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans to remove: ``doc_id``, ``text_key``, ``start``, ``end``; they may overlap. ``docs`` holds ``doc_id``, ``text_key`` and ``text``."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "repeated_passages")
    span = pa.struct([("text_key", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
    fetched = pa.schema([("anchor", pa.int64()), ("part", pa.int32()), ("doc_id", pa.int64()), ("text_key", pa.int64()),
                         ("start", pa.int64()), ("bytes", pa.binary())])
    found_runs = pa.schema([("run", pa.int64()), ("doc_id", pa.int64()), ("places", pa.list_(span))])

    def batch(rows, schema):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    _shared_entries(docs).write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    copies = entries.where("copied").select("doc_id", "text_key", "start", (F.col("start") + F.col("runs") + LENGTH - 1).alias("end"))

    asked = entries.where("not copied").groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("anchor", "part", "start", "runs")).alias("asked"))

    def fetch(batches):
        for b in batches:
            anchor, part, start, runs = b.column(3).flatten().flatten()
            row = np.repeat(np.arange(b.num_rows), pc.list_value_length(b.column(3)).to_numpy())
            raw, ends = b.column(2).cast(pa.large_binary()).to_pylist(), start.to_numpy() + runs.to_numpy() + LENGTH - 1
            stretches = [raw[k][i:j] for k, i, j in zip(row.tolist(), start.to_pylist(), ends.tolist(), strict=True)]
            doc, key = (c.take(pa.array(row)) for c in b.columns[:2])
            yield pa.RecordBatch.from_arrays([anchor, part, doc, key, start, pa.array(stretches, pa.binary())], schema=fetched)

    def sort(batches):
        block, last, size = [], None, 0

        def found():
            parted = last[1] > 0
            kept = block
            if not parted:
                shared = zip(*(c.tolist() for c in _may_share([r[5] for r in block], [r[0] for r in block])), strict=True)
                kept = [(*r[:4], r[4] + a, r[5][a:b]) for r, (a, b) in zip(block, shared, strict=True) if b - a >= LENGTH]
            if not kept:
                return
            runs = _sorted_runs([r[5] for r in kept], [r[2] for r in kept])
            rows = [(None, kept[o][2], [(kept[o][3], kept[o][4] + a, kept[o][4] + b)]) for o, a, b in _shared_runs(runs)]
            if parted:
                rows += [(run, kept[places[0][0]][2], [(kept[o][3], kept[o][4] + a, kept[o][4] + a + LENGTH) for o, a in places])
                         for run, places in _first_runs(runs)]
            for i in range(0, len(rows), 1 << 14):
                yield batch(rows[i : i + (1 << 14)], found_runs)

        for b in batches:
            for row in zip(*(c.to_pylist() for c in b.columns), strict=True):
                # entries of one anchor stay together, and a part of an anchor is a block of its own
                if last is not None and row[:2] != last and (size > BLOCK_BYTES or row[1] or last[1]):
                    yield from found()
                    block, size = [], 0
                block.append(row)
                last, size = row[:2], size + len(row[5])
        if block:
            yield from found()

    texts = docs.join(asked, ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "asked")
    stretches = texts.mapInArrow(fetch, "anchor long, part int, doc_id long, text_key long, start long, bytes binary")
    runs = (stretches.repartition("anchor", "part").sortWithinPartitions("anchor", "part", "doc_id", "start")
            .mapInArrow(sort, "run long, doc_id long, places array<struct<text_key: long, start: long, end: long>>"))
    runs.write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    earlier = F.min("doc_id").over(Window.partitionBy("run")) < F.col("doc_id")
    across = runs.where("run is not null").withColumn("earlier", earlier).where("earlier").drop("earlier")
    shared = runs.where("run is null").unionByName(across).select("doc_id", F.inline("places"))
    return copies.unionByName(shared)


def without_repeats(docs: DataFrame, keep: list[str], as_text: bool = False) -> DataFrame:
    """The columns ``keep`` with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    With ``as_text``, ``kept`` is a string without the characters that a cut has split.
    """
    carried = [F.col(c).alias(f"_c{i}") for i, c in enumerate(keep)]
    text = F.coalesce("text", F.lit(""))
    source = docs.select(F.struct(*carried).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    spans = repeated_spans(source.drop("row")).groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def remove(batches):
        for b in batches:
            out, at = [], 0
            starts, ends = (c.to_pylist() for c in b.column(2).flatten().flatten())
            for raw, n in zip(b.column(1).cast(pa.large_binary()).to_pylist(), pc.list_value_length(b.column(2)).to_pylist(), strict=True):
                parts, done, removed, count = [], 0, 0, 0
                for start, end in zip(starts[at : at + (n or 0)], ends[at : at + (n or 0)], strict=True):
                    if start > done or not count:
                        parts.append(raw[done:start])
                        count, done = count + 1, start
                    if end > done:
                        removed, done = removed + end - done, end
                at += n or 0
                kept = b"".join([*parts, raw[done:]])
                out.append((kept.decode(errors="ignore") if as_text else kept, len(raw), removed, count))
            if out:
                yield pa.RecordBatch.from_arrays([b.column(0), *[pa.array(c) for c in zip(*out, strict=True)]], names=names)

    kind = "string" if as_text else "binary"
    names = ["row", "kept", "n_bytes", "n_removed", "n_spans"]
    joined = source.join(spans, ["doc_id", "text_key"], "left").select("row", "text", "spans")
    cut = joined.mapInArrow(remove, f"row {source.schema['row'].dataType.simpleString()}, kept {kind}, n_bytes long, n_removed long, n_spans long")
    return cut.select(*[F.col(f"row._c{i}").alias(c) for i, c in enumerate(keep)], *names[1:])


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are gone."""
    return without_repeats(read_table(spark, data_dir, "documents"), ["doc_id"]).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


@keeps_columns
def with_texts_cut(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut from ``text``; a character that a cut splits goes as a whole."""
    others = [c for c in docs.columns if c != "text"]
    return without_repeats(docs, others, as_text=True).withColumnRenamed("kept", "text").select(*docs.columns)
