"""Quality rules whose cut-offs limit, with stated confidence, how many good documents they reject.

Every document gets a few counts (words, symbols, repeated lines and phrases,
capitals, ...) in one pass over its whole text.  For each stratum (language),
the cut-offs of all rules are put in one order, those first that tell poor
documents best from others.  Documents labelled good, which had no say in that
order, are the holdout: the rules are tightened together, one cut-off after the
other, as long as an exact binomial test shows that all of them reject less than
``max_rejection`` of the good documents.  Stopping at the first failed test
needs no correction within a stratum; over strata the error level is divided
evenly (Bonferroni).  All cut-offs therefore hold together with probability
``1 - error``.

Defined results: null or empty texts have no words and fail the base rule; a
stratum without enough labelled documents gets no cut-offs and rejects nothing
beyond the base rule; a null language is a stratum of its own; labels of a
repeated ``doc_id`` count once, with the lower quality.  Extra columns are
ignored, and rows with equal ids are judged each by their own text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidframe.llm import textbytes as tb
from bidframe.llm.columns import keeps_columns
from bidframe.session import cut_lineage
from bidframe.sources.tables import read_table

BINS = 50
MAX_REJECTION = 0.01
ERROR = 0.05
REFERENCE_PART = 16
LEAST_LIFT = 2

#: Rates in [0, 1] that grow as a text gets worse: name and SQL over the counts.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_phrases": "n_repeat_words / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "exclamations": "n_exclamations / greatest(n_words, 1)",
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
          "n_exclamations"]

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeat_words(w: tb.Words, hashes: np.ndarray, width: int = 3) -> np.ndarray:
    """Per document, the words that lie in a ``width``-word window found twice or more in it."""
    keys, at = tb.windows(hashes, w.first, width)
    marked = np.zeros(len(hashes), bool)
    if len(keys):
        keys = tb.mixed(keys + w.docs[at].astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        again = np.zeros(len(keys), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        for k in range(width):
            marked[at[again] + k] = True
    return tb.per_document(marked, w.first)


def _line_counts(data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per document: lines that hold a word, and how many of those equal an earlier line."""
    if not len(data):
        return np.zeros(len(offsets) - 1, np.int64), np.zeros(len(offsets) - 1, np.int64)
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(breaks + 1, offsets[:-1])
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = ends - (data[np.maximum(ends - 1, 0)] == 10)
    holds = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[holds], ends[holds]
    first = np.searchsorted(starts, offsets)
    docs = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    keys = tb.mixed(tb.span_hashes(data, starts, ends) + docs.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    _, kept = np.unique(keys, return_index=True)
    distinct = np.bincount(docs[kept], minlength=len(offsets) - 1)
    return np.diff(first), np.diff(first) - distinct


def slice_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The columns of ``COUNTS`` for the documents of one slice."""
    w = tb.words(data, offsets)
    leads = (data & 0xC0) != 0x80
    lines, dup_lines = _line_counts(data, offsets, w.starts)
    columns = [
        w.counts,
        tb.per_document(leads & ~tb.SPACE[data], offsets),
        tb.per_document(_SYMBOL[data], offsets),
        dup_lines,
        _repeat_words(w, tb.span_hashes(data, w.starts, w.ends)),
        lines,
        tb.per_document((data >= 65) & (data <= 90), offsets),
        tb.per_document(data == 33, offsets),
    ]
    return np.stack(columns, 1).astype(np.int64)


def with_counts(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds the quality counts to ``keep`` (all columns by default), one row per input row."""
    keep = docs.columns if keep is None else keep
    carried = [F.col(c).alias(f"_c{i}") for i, c in enumerate(keep)]
    source = docs.select(*carried, F.col(text).alias("_text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = batch.column(batch.num_columns - 1)
            counts = np.concatenate([slice_counts(s.data, s.offsets) for s in tb.slices(texts)])
            arrays = batch.columns[:-1] + [pa.array(np.ascontiguousarray(c)) for c in counts.T]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    names = [f"_c{i}" for i in range(len(keep))] + [f"_{c}" for c in COUNTS]
    fields = [f"`_c{i}` {source.schema[i].dataType.simpleString()}" for i in range(len(keep))]
    out = source.mapInArrow(count, ", ".join(fields + [f"`_{c}` long" for c in COUNTS]))
    taken = set(keep)
    return out.select(*[F.col(f"_c{i}").alias(c) for i, c in enumerate(keep)],
                      *[F.col(f"_{c}").alias(c if c not in taken else f"_{c}") for c in COUNTS])


def _base_failed(prefix: str = "") -> F.Column:
    words, repeats = F.col(f"{prefix}n_words"), F.col(f"{prefix}n_repeat_words")
    return (words < 50) | (100 * repeats > 50 * words)


def surely_below(rejected: int, total: int, limit: float, error: float) -> bool:
    """Exact binomial test: would ``rejected`` or fewer of ``total`` be this rare if the true rate were ``limit``?"""
    if not total or rejected >= limit * total:
        return False
    log_term = (math.lgamma(total + 1) - math.lgamma(rejected + 1) - math.lgamma(total - rejected + 1)
                + rejected * math.log(limit) + (total - rejected) * math.log1p(-limit))
    tail, ratio, k = 0.0, 1.0, rejected
    while k >= 0 and ratio > 1e-17:  # terms fall fast below the mean
        tail += ratio
        ratio *= k / (total - k + 1) * (1 - limit) / limit
        k -= 1
    return math.exp(log_term) * tail <= error


def _path(histogram: pd.DataFrame) -> np.ndarray:
    """Orders the cut-offs of all rules, most telling first: the step at which each rule starts to reject each bin (0: never).

    A cut-off tells much if poor documents pass it far more often than the
    reference.  None of the documents that later certify the path is seen here.
    """
    counts = np.zeros((2, len(RULES), BINS + 1))
    np.add.at(counts, tuple(histogram[c].to_numpy(np.int64) for c in ("poor", "rule", "bin")), histogram["n"].to_numpy())
    rest, poor = counts[:, :, ::-1].cumsum(2)[:, :, ::-1]  # documents in this bin or a worse one
    lift = poor * (rest[:, :1] + 1) / (np.maximum(poor[:, :1], 1) * (rest + 1))
    first, cut, step = np.zeros((len(RULES), BINS + 1), int), [BINS + 1] * len(RULES), 0
    for _, bin_, rule in sorted((-lift[r, c], -c, r) for r in range(len(RULES)) for c in range(1, BINS + 1) if lift[r, c] >= LEAST_LIFT):
        if -bin_ < cut[rule]:
            step += 1
            first[rule, -bin_ : cut[rule]] = step
            cut[rule] = -bin_
    return first


def _certified(first: np.ndarray, rejected: dict[int, int], max_rejection: float, error: float) -> list[float | None]:
    """The cut-offs after the last step before the first that may reject too many good documents."""
    total, lost, last = sum(rejected.values()), 0, 0
    for step in range(1, int(first.max(initial=0)) + 1):
        lost += rejected.get(step, 0)
        if not surely_below(lost, total, max_rejection, error):
            break
        last = step
    used = (first > 0) & (first <= last)
    return [float(np.argmax(u)) / BINS if u.any() else None for u in used]


def fit_cutoffs(counts: DataFrame, labels: DataFrame, stratum: str = "lang",
                max_rejection: float = MAX_REJECTION, error: float = ERROR) -> DataFrame:
    """One row per stratum with a cut-off for each rule, null where none can be guaranteed.

    ``counts`` holds ``doc_id``, the stratum and the columns of ``COUNTS``;
    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 poor).  The reference
    that orders the cut-offs is made of the unlabelled documents and one in
    ``REFERENCE_PART`` of the good ones; the other good ones certify them.  Only
    counts per stratum and bin, or per stratum and step, are grouped.
    ``max_rejection`` bounds all rules of a stratum together.
    """
    truth = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    bins = F.array(*[F.expr(f"cast(floor({BINS} * least({sql}, 1)) as int)") for sql in RULES.values()])
    judged = cut_lineage(counts.where(~_base_failed()).select("doc_id", F.col(stratum).alias("stratum"), bins.alias("bins"))
                         .join(truth, "doc_id", "left").select(
        "stratum", "bins", (F.coalesce("quality", F.lit(1)) == 0).cast("int").alias("poor"),
        (F.col("quality").isNotNull() & (F.col("quality") != 0) & (F.pmod(F.xxhash64("doc_id"), F.lit(REFERENCE_PART)) > 0)).alias("certifies")))
    binned = (judged.where("not certifies").select("stratum", "poor", F.posexplode("bins").alias("rule", "bin"))
              .groupBy("stratum", "poor", "rule", "bin").agg(F.count("*").alias("n")))
    paths = cut_lineage(binned.groupBy("stratum").applyInPandas(
        lambda part: pd.DataFrame({"stratum": part["stratum"].iloc[:1], "first": [_path(part).ravel().tolist()]}),
        "stratum string, first array<int>"))
    level = error / max(1, paths.count())

    good = judged.where("certifies").join(paths.withColumnRenamed("stratum", "_stratum"), F.col("stratum").eqNullSafe(F.col("_stratum")))
    steps = F.transform("bins", lambda b, rule: F.get("first", rule * (BINS + 1) + b))
    rejected = good.select("stratum", "first", F.coalesce(F.array_min(F.filter(steps, lambda s: s > 0)), F.lit(0)).alias("step")).groupBy(
        "stratum", "first", "step").agg(F.count("*").alias("n"))

    def certify(part: pd.DataFrame) -> pd.DataFrame:
        first = np.array(part["first"].iloc[0]).reshape(len(RULES), BINS + 1)
        cuts = _certified(first, dict(zip(part["step"], part["n"], strict=True)), max_rejection, level)
        return pd.DataFrame([{"stratum": part["stratum"].iloc[0]} | dict(zip(RULES, cuts, strict=True))])

    return rejected.groupBy("stratum").applyInPandas(certify, "stratum string, " + ", ".join(f"{r} double" for r in RULES))


def judge(counts: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to documents with quality counts."""
    limits = cutoffs.select(F.col("stratum").alias("_stratum"), *[F.col(r).alias(f"_cut_{r}") for r in RULES])
    rejected = F.lit(False)
    for rule, sql in RULES.items():
        rejected = rejected | F.coalesce(F.expr(sql) >= F.col(f"_cut_{rule}"), F.lit(False))
    return (counts.join(limits, counts[stratum].eqNullSafe(limits["_stratum"]), "left")
            .withColumn("base_failed", _base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~rejected)
            .drop("_stratum", *[f"_cut_{r}" for r in RULES]))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict for every document, with cut-offs fitted on the labelled ones."""
    counts = cut_lineage(with_counts(read_table(spark, data_dir, "documents"), keep=["doc_id", "lang"]))
    cutoffs = cut_lineage(fit_cutoffs(counts, read_table(spark, data_dir, "labels")))
    return judge(counts, cutoffs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                         "n_repeat_words", "base_failed", "kept")


@keeps_columns
def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the rules, with their columns unchanged."""
    columns = docs.columns
    counts = cut_lineage(with_counts(docs, keep=["doc_id", "lang"]))
    cutoffs = cut_lineage(fit_cutoffs(counts, labels))
    carried = docs.select(F.struct(*[F.col(c) for c in columns]).alias("row"), "lang", "text")
    return judge(with_counts(carried, keep=["row", "lang"]), cutoffs).where("kept").select("row.*")
