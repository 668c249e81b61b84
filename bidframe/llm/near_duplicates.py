"""Exact similarity join of documents on their word n-grams, and the groups it forms.

A document's set holds its distinct runs of ``width`` words (a shorter text
counts as one run); two documents link when the sets' Jaccard similarity
reaches ``percent``.  The join never compares all pairs:

1. equal sets are folded into one class, so copies cost nothing further;
2. a bounded table of n-gram frequencies over the whole corpus orders each set
   rarest first; sets that are similar enough must share one of their first
   few n-grams (prefix filter), so only those are shuffled;
3. sizes (length filter) and the positions of the shared n-gram (positional
   filter) discard most pairs; counts of the n-grams in 64 hash ranges bound
   the possible overlap of the rest (suffix filter);
4. each surviving pair is verified once on the full sets.

Classes that already belong together need no further comparison.  So two linear
passes come first: each set is compared with its neighbours in size within an
n-gram, then with the n-gram's best-linked member, which joins even thousands of
near copies.  A last pass compares all that is still apart.

Defined results: null, empty and blank texts have an empty set and link with
nothing; rows that repeat a ``doc_id`` are each judged by their own text; extra
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidframe.llm import textbytes as tb
from bidframe.llm.columns import keeps_columns
from bidframe.llm.components import connected, with_links
from bidframe.session import cut_lineage, run_dir
from bidframe.sources.tables import read_table

FREQUENCY_CELLS = 1 << 18
RANGES = 64
PARITIES = 1024
WANTED_BITS = 1 << 24
NEIGHBOURS = 3


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each document of a slice."""
    w = tb.words(tb.LOWER[data], offsets)
    hashes = tb.span_hashes(tb.LOWER[data], w.starts, w.ends)
    runs, at = tb.windows(hashes, w.first, width)
    first = np.searchsorted(at, w.first)
    counts = w.counts
    for i in range(len(counts)):
        if counts[i] >= width:
            yield np.unique(runs[first[i] : first[i + 1]])
        elif counts[i]:
            part = hashes[w.first[i] : w.first[i + 1]]
            yield tb.windows(part, np.array([0, len(part)]), len(part))[0]
        else:
            yield np.zeros(0, np.uint64)


def _fingerprint(grams: np.ndarray) -> int:
    total = tb.mixed(grams ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
    return int(tb.mixed(np.array([total + np.uint64(len(grams))], np.uint64)).view(np.int64)[0])


def _batches_of_sets(batches: Iterator[pa.RecordBatch], text: int, width: int):
    """Rows and their sets, a slice at a time, so that a task holds few sets at once."""
    for batch in batches:
        for s in tb.slices(batch.column(text)):
            yield batch.slice(s.first, s.rows), list(shingle_sets(s.data, s.offsets, width))


def _describe(docs: DataFrame, width: int) -> DataFrame:
    """Per document its set's fingerprint, size and range counts; one extra row per task carries n-gram frequencies."""

    def describe(batches):
        seen = np.zeros(FREQUENCY_CELLS, np.int32)
        for batch, sets in _batches_of_sets(batches, 1, width):
            for grams in sets:
                seen += np.bincount(grams & np.uint64(FREQUENCY_CELLS - 1), minlength=FREQUENCY_CELLS).astype(np.int32) \
                    if len(grams) > FREQUENCY_CELLS else 0
            small = [g for g in sets if len(g) <= FREQUENCY_CELLS]
            if small:
                seen += np.bincount((np.concatenate(small) & np.uint64(FREQUENCY_CELLS - 1)).astype(np.int64),
                                    minlength=FREQUENCY_CELLS).astype(np.int32)
            counts = [np.bincount((g >> np.uint64(54)).astype(np.int64), minlength=PARITIES) for g in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                batch.column(2),
                pa.array([_fingerprint(g) if len(g) else None for g in sets], pa.int64()),
                pa.array([len(g) for g in sets], pa.int64()),
                pa.array([c.reshape(RANGES, -1).sum(1).astype(np.int32) for c in counts], pa.list_(pa.int32())),
                pa.array([np.packbits(c & 1).view(np.int64) for c in counts], pa.list_(pa.int64())),
                pa.nulls(len(sets), pa.list_(pa.int32())),
            ], names=names)
        yield pa.RecordBatch.from_arrays([*[pa.nulls(1, pa.int64())] * 4, pa.nulls(1, pa.list_(pa.int32())), pa.nulls(1, pa.list_(pa.int64())),
                                          pa.array([seen], pa.list_(pa.int32()))], names=names)

    names = ["doc_id", "text_key", "set_id", "n_shingles", "ranges", "parities", "frequencies"]
    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        describe, "doc_id long, text_key long, set_id long, n_shingles long, ranges array<int>, parities array<long>, frequencies array<int>")


def _least_overlap(a: Column, b: Column, percent: int) -> Column:
    return F.ceil((percent * (a + b)) / F.lit(100 + percent))


def _prefixes(docs: DataFrame, frequencies, width: int, percent: int) -> DataFrame:
    """The rarest n-grams of every set, enough of them that similar sets must share one."""

    def prefixes(batches):
        order = frequencies.value
        done: set[int] = set()
        for _, sets in _batches_of_sets(batches, 0, width):
            grams, owners, sizes, places = [], [], [], []
            for g in sets:
                if not len(g) or (owner := _fingerprint(g)) in done:
                    continue
                if len(done) < 1_000_000:  # repeats beyond this memory are folded after the shuffle
                    done.add(owner)
                keep = len(g) - -(-percent * len(g) // 100) + 1
                rare = np.argsort(order[(g & np.uint64(FREQUENCY_CELLS - 1)).astype(np.int64)], kind="stable")[:keep]
                grams.append(g[rare])
                owners.append(np.full(keep, owner))
                sizes.append(np.full(keep, len(g), np.int32))
                places.append(np.arange(keep, dtype=np.int32))
            if grams:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in ([g.view(np.int64) for g in grams], owners, sizes, places)],
                    names=["gram", "set_id", "size", "place"])

    return docs.select("text").mapInArrow(prefixes, "gram long, set_id long, size int, place int")


def _can_match(a: dict[str, Column], b: dict[str, Column], percent: int) -> Column:
    """Length and positional filters for two sets that share an n-gram at the given places."""
    left = F.least(a["size"] - a["place"], b["size"] - b["place"]) + F.least(a["place"], b["place"])
    return ((100 * F.least(a["size"], b["size"]) >= percent * F.greatest(a["size"], b["size"]))
            & (left >= _least_overlap(a["size"], b["size"], percent)))


def _ranges_allow(percent: int) -> Column:
    """Suffix filter: no more n-grams can be shared than fit in the smaller count of every hash range."""
    shared = F.aggregate(F.zip_with("a_ranges", "b_ranges", lambda x, y: F.least(x, y)), F.lit(0).cast("int"), lambda s, x: s + x)
    size = F.aggregate("a_ranges", F.lit(0).cast("int"), lambda s, x: s + x) + F.aggregate(
        "b_ranges", F.lit(0).cast("int"), lambda s, x: s + x)
    return (100 + percent) * shared >= percent * size


def _parities_allow(a: dict[str, Column], b: dict[str, Column], percent: int) -> Column:
    """A quick form of the suffix filter: each hash range with an odd count on one side only stands for an n-gram not shared."""
    apart = sum((F.bit_count(F.get("a_parities", F.lit(i)).bitwiseXOR(F.get("b_parities", F.lit(i)))) for i in range(PARITIES // 64)), F.lit(0))
    return apart <= a["size"] + b["size"] - 2 * _least_overlap(a["size"], b["size"], percent)


def _with_sides(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    for name in ("a", "b"):
        pairs = pairs.join(table.select(F.col("set_id").alias(name), F.col(value).alias(f"{name}_{value}")), name)
    return pairs.select("a", "b", f"a_{value}", f"b_{value}")


def _same_enough(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""

    def check(batches):
        for batch in batches:
            good = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_buffer(), "<u8"), np.frombuffer(y.as_buffer(), "<u8")
                shared = len(np.intersect1d(x, y, assume_unique=True))
                good.append((100 + percent) * shared >= percent * (len(x) + len(y)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(good, pa.bool_()))

    return _with_sides(pairs, sets, "grams").mapInArrow(check, "a long, b long")


def _sets_of(docs: DataFrame, pairs: DataFrame, classes: DataFrame, width: int) -> DataFrame:
    """The full sets of all classes named in ``pairs``.

    The first document of each class is read again rather than every set stored.
    A bitmap of fixed size tells the tasks which documents are asked for; where
    it errs, a set too many is returned and finds no pair.
    """
    cell = F.pmod("first_doc", F.lit(WANTED_BITS)) + 1
    asked = classes.join(pairs.select(F.explode(F.array("a", "b")).alias("set_id")), "set_id", "left_semi").where("first_doc is not null")
    parts = asked.groupBy(F.bitmap_bucket_number(cell).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    bits = np.zeros(WANTED_BITS // 8, np.uint8)
    for part, found in parts.toLocalIterator():
        bits[(part - 1) * len(found) : part * len(found)] = np.frombuffer(found, np.uint8)
    wanted = docs.sparkSession.sparkContext.broadcast(bits)

    def chosen(batches):
        for batch in batches:
            cells = batch.column(0).fill_null(0).to_numpy() % WANTED_BITS
            hit = (wanted.value[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)
            yield batch.filter(pa.array(hit | batch.column(0).is_null().to_numpy(zero_copy_only=False)))

    def full(batches):
        for _, sets in _batches_of_sets(chosen(batches), 1, width):
            sets = [g for g in sets if len(g)]
            yield pa.RecordBatch.from_arrays([pa.array([_fingerprint(g) for g in sets], pa.int64()),
                                              pa.array([g.astype("<u8").tobytes() for g in sets], pa.binary())], names=["set_id", "grams"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(full, "set_id long, grams binary").dropDuplicates(["set_id"])


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable over links."""
    return _grouped_rows(docs, width, percent).select("doc_id", "n_shingles", "component_id")


def _grouped_rows(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The same rows with ``text_key``, a hash of the text, and ``root``, which names the group even if ids repeat (null for empty sets)."""
    spark = docs.sparkSession
    folder = run_dir(spark, "near_duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    described = stored(_describe(docs, width), "described")
    counts = (described.where("frequencies is not null").select(F.posexplode("frequencies").alias("cell", "n"))
              .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    table = np.zeros(FREQUENCY_CELLS, np.int64)
    table[counts["cell"]] = counts["n"]
    members = described.where("frequencies is null").select("doc_id", "text_key", "set_id", "n_shingles", "ranges", "parities")
    classes = stored(members.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_doc"), F.first("ranges").alias("ranges"), F.first("parities").alias("parities")), "classes")

    frequencies = spark.sparkContext.broadcast(table)
    in_gram = Window.partitionBy("gram").orderBy("size", "set_id")
    entries = _prefixes(docs, frequencies, width, percent)
    near = lambda step: F.coalesce(step("set_id").over(in_gram) != F.col("set_id"), F.lit(False))
    groups = stored(entries.withColumn("others", near(F.lag) | near(F.lead)).where("others").drop("others"), "shared")

    links = roots = None
    for step, candidates in enumerate((_neighbours, _with_hub, _all_apart)):
        if roots is not None:
            groups = stored(_apart(groups, roots), f"apart{step}")
        pairs = candidates(groups, classes, links, percent).distinct()
        pairs = stored(_with_sides(pairs, classes, "ranges").where(_ranges_allow(percent)).select("a", "b"), f"pairs{step}")
        found = stored(_same_enough(pairs, _sets_of(docs, pairs, classes, width), percent), f"links{step}")
        links = found if links is None else links.unionByName(found)
        roots = stored(connected(found) if roots is None else with_links(roots, found), f"roots{step}")
    joined = (classes.select("set_id", "first_doc").join(roots.withColumnRenamed("node", "set_id"), "set_id")
              .select("set_id", "first_doc", "root"))
    smallest = joined.groupBy("root").agg(F.min("first_doc").alias("smallest"))
    linked = joined.join(smallest, "root").select("set_id", "smallest", "root")
    own = classes.select("set_id", "first_doc").join(linked, "set_id", "left").select(
        "set_id", F.coalesce("smallest", "first_doc").alias("component_id"), F.coalesce("root", "set_id").alias("root"))
    return members.join(own, "set_id", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "root")


def _apart(groups: DataFrame, roots: DataFrame) -> DataFrame:
    """Entries of the n-grams whose sets are not all in one group yet, with the group (root) of each."""
    everyone = Window.partitionBy("gram")
    return (groups.drop("root").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
            .withColumn("root", F.coalesce("root", "set_id"))
            .withColumn("apart", F.min("root").over(everyone) < F.max("root").over(everyone)).where("apart").drop("apart"))


_ENTRY = ("set_id", "size", "place")


def _pair(other: str) -> list[Column]:
    return [F.least("set_id", f"{other}.set_id").alias("a"), F.greatest("set_id", f"{other}.set_id").alias("b")]


def _neighbours(groups: DataFrame, classes: DataFrame, links: DataFrame | None, percent: int) -> DataFrame:
    """Each set with the few next smaller ones of its n-gram."""
    w = Window.partitionBy("gram").orderBy("size", "set_id")
    last = F.array(*[F.lag(F.struct(*_ENTRY), k).over(w) for k in range(1, NEIGHBOURS + 1)])
    rows = groups.select(*_ENTRY, last.alias("others")).select(*_ENTRY, F.explode("others").alias("other")).where("other is not null and other.set_id <> set_id")
    return rows.where(_can_match({c: F.col(c) for c in _ENTRY}, {c: F.col(f"other.{c}") for c in _ENTRY}, percent)).select(*_pair("other"))


def _with_hub(groups: DataFrame, classes: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Each set with the member of its n-gram that has most links, unless they belong together already."""
    degrees = links.select(F.explode(F.array("a", "b")).alias("set_id")).groupBy("set_id").agg(F.count("*").alias("degree"))
    known = groups.join(degrees, "set_id", "left").withColumn("degree", F.coalesce("degree", F.lit(0)))
    rows = known.withColumn("hub", F.max(F.struct("degree", *_ENTRY, "root")).over(Window.partitionBy("gram"))).where("root <> hub.root")
    return rows.where(_can_match({c: F.col(c) for c in _ENTRY}, {c: F.col(f"hub.{c}") for c in _ENTRY}, percent)).select(*_pair("hub"))


def _may_come_first(a: dict[str, Column], b: dict[str, Column], percent: int) -> Column:
    """Whether this can be the first n-gram that similar sets share: then all their overlap lies from here on."""
    return F.least(a["size"] - a["place"], b["size"] - b["place"]) >= _least_overlap(a["size"], b["size"], percent)


def _all_apart(groups: DataFrame, classes: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """All possible pairs from different groups: members outside an n-gram's largest group against everyone else."""
    sizes = groups.groupBy("gram", "root").agg(F.count("*").alias("n"))
    major = sizes.groupBy("gram").agg(F.max_by("root", F.struct("n", "root")).alias("major"))
    known = groups.join(classes.select("set_id", "parities"), "set_id").join(major, "gram").withColumn("minor", F.col("root") != F.col("major"))
    minor = known.where("minor").select(
        "gram", F.struct(*_ENTRY, "root").alias("other"), F.col("parities").alias("b_parities"))
    one, two = {c: F.col(c) for c in _ENTRY}, {c: F.col(f"other.{c}") for c in _ENTRY}
    once = ~F.col("minor") | (F.col("set_id") < F.col("other.set_id"))
    possible = (once & (F.col("root") != F.col("other.root")) & _can_match(one, two, percent)
                & _may_come_first(one, two, percent) & _parities_allow(one, two, percent))
    everyone = known.withColumnRenamed("parities", "a_parities")
    return everyone.join(minor, "gram").where(possible).select(*_pair("other"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word runs."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), width=4, percent=85)


@keeps_columns
def keep_one_per_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keeps one row of each group of near duplicates, one with the group's smallest ``doc_id``.

    Rows without an id stay.  Rows are told apart by id and text, so different
    texts under one ``doc_id`` are judged each by their own group.
    """
    groups = cut_lineage(_grouped_rows(docs, width, percent))
    later = groups.where("doc_id <> component_id").select("doc_id", "text_key")
    several = (groups.where("doc_id = component_id and root is not null").groupBy("doc_id", "root")
               .agg(F.min("text_key").alias("stays"), F.count("*").alias("n")).where("n > 1"))
    keyed = docs.withColumns({"_doc": F.col("doc_id").cast("long"), "_text": F.xxhash64("text")})

    def matching(rows: DataFrame, how: str, keys: DataFrame) -> DataFrame:
        keys = keys.toDF("_key_doc", "_key_text")
        return rows.join(keys, (F.col("_doc") == F.col("_key_doc")) & (F.col("_text") == F.col("_key_text")), how)

    if several.isEmpty():
        return matching(keyed, "left_anti", later).drop("_doc", "_text")
    others = groups.join(several, ["doc_id", "root"]).where("text_key <> stays").select("doc_id", "text_key")
    kept = matching(keyed, "left_anti", later.unionByName(others))
    stays = several.select("doc_id", "stays")
    one = matching(kept, "left_semi", stays).dropDuplicates(["_doc", "_text"])
    return matching(kept, "left_anti", stays).unionByName(one).drop("_doc", "_text")
