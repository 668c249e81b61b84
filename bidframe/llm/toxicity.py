"""Toxicity scores from a small convolutional text classifier, with thresholds per language.

A word (a run of letters and digits, lower-cased) becomes the sum of four rows
of one hashed embedding table, so that a chance collision touches a quarter of
it at most.  Filters over one, two and three neighbouring words respond where
their pattern occurs; the strongest response of each filter in the whole text
feeds a logistic output.  The network is trained in NumPy, in one task, on a
bounded sample of labelled documents; scoring runs over all documents.

A score depends on the text alone.  The decision threshold of a language is
chosen afterwards, on labelled documents that the training left out.

Defined results: null, empty and wordless texts get the score of a text in
which no filter responds; without any labelled document the table is empty and
every score is one half or less; a language with too few labelled documents
uses the threshold 0.5; a null language is a language of its own.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidframe.llm import textbytes as tb
from bidframe.llm.columns import keeps_columns
from bidframe.session import cut_lineage
from bidframe.sources.tables import read_table

ROWS, DEPTH, HASHES = 1 << 16, 8, 4
WIDTHS, FILTERS = (1, 2, 3), 8
SAMPLE_PER_CLASS = 4000
EPOCHS, BATCH, RATE = 4, 64, 0.05
LEAST_TOXIC_FOR_THRESHOLD = 20

BETWEEN = np.ones(256, bool)
BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


class Network(NamedTuple):
    """``filters`` has one column per filter and word offset; ``out`` weighs the pooled responses, its last entry is the bias."""

    table: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray


def word_rows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of every word, and where each document's words start; two blank words follow each document."""
    low = tb.LOWER[data]
    w = tb.words(low, offsets, BETWEEN)
    hashes = tb.span_hashes(low, w.starts, w.ends)
    pad = len(WIDTHS) - 1
    first = w.first + pad * np.arange(len(w.first))
    rows = np.full((first[-1], HASHES), ROWS, np.int32)
    at = np.arange(len(hashes)) + pad * w.docs
    for k in range(HASHES):
        rows[at, k] = (hashes >> np.uint64(16 * k)) & np.uint64(ROWS - 1)
    return rows, first


def _responses(net: Network, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embeddings of the words, and each filter's response at each word."""
    words = net.table[rows[:, 0]]
    for k in range(1, HASHES):
        words = words + net.table[rows[:, k]]
    parts = words @ net.filters
    found, column = [], 0
    for width in WIDTHS:
        response = parts[:, column : column + FILTERS].copy()
        for j in range(1, width):
            response[:-j] += parts[j:, column + j * FILTERS : column + (j + 1) * FILTERS]
        found.append(response)
        column += width * FILTERS
    return words, np.concatenate(found, 1) + net.bias


def scores(net: Network, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    _, found = _responses(net, rows)
    pooled = np.maximum(np.maximum.reduceat(found, first[:-1], axis=0), 0)
    return 1 / (1 + np.exp(-(pooled @ net.out[:-1] + net.out[-1]).astype(np.float64)))


def _start(docs: list[np.ndarray], toxic: np.ndarray, rng: np.random.Generator) -> Network:
    """Random small weights, but for one embedding value that starts as the word's log-odds of being in a toxic text."""
    seen = np.full((2, ROWS + 1), 4.0)
    for rows, label in zip(docs, toxic, strict=True):
        seen[int(label), np.unique(rows)] += 1
    odds = np.log(seen[1] / (toxic.sum() + 8)) - np.log(seen[0] / ((1 - toxic).sum() + 8))
    table = rng.normal(0, 0.02, (ROWS + 1, DEPTH)).astype(np.float32)
    table[:, 0] = odds / HASHES
    table[ROWS] = 0
    filters = rng.normal(0, 0.1, (DEPTH, sum(WIDTHS) * FILTERS)).astype(np.float32)
    column = 0
    for width in WIDTHS:
        filters[0, column : column + width * FILTERS] += 1 / width
        column += width * FILTERS
    n = len(WIDTHS) * FILTERS
    return Network(table, filters, np.full(n, -1, np.float32), np.append(np.full(n, 2 / n), -1).astype(np.float32))


def train(docs: list[np.ndarray], toxic: np.ndarray, seed: int = 7) -> Network:
    """Fits the network with Adagrad; only the strongest response of each filter passes a gradient back."""
    rng = np.random.default_rng(seed)
    net = _start(docs, toxic, rng)
    squares = [np.full(w.shape, 1e-3, np.float32) for w in net]

    def step(k: int, gradient: np.ndarray, at=slice(None)) -> None:
        squares[k][at] += gradient**2
        net[k][at] -= RATE * gradient / np.sqrt(squares[k][at])

    column_of = np.concatenate([[0], np.cumsum([w * FILTERS for w in WIDTHS])])
    for _ in range(EPOCHS):
        order = rng.permutation(len(docs))
        for lo in range(0, len(order), BATCH):
            batch = order[lo : lo + BATCH]
            rows = np.concatenate([docs[i] for i in batch])
            first = np.concatenate([[0], np.cumsum([len(docs[i]) for i in batch])])
            words, found = _responses(net, rows)
            peak = np.stack([found[a:b].argmax(0) + a for a, b in zip(first[:-1], first[1:], strict=True)])
            pooled = np.maximum(np.take_along_axis(found, peak, 0), 0)
            error = (1 / (1 + np.exp(-(pooled @ net.out[:-1] + net.out[-1]))) - toxic[batch]) / len(batch)
            back = error[:, None] * net.out[:-1] * (pooled > 0)
            filters, touched, changes = np.zeros_like(net.filters), [], []
            for f in range(len(WIDTHS) * FILTERS):
                width, own = WIDTHS[f // FILTERS], f % FILTERS
                for j in range(width):
                    column = column_of[f // FILTERS] + j * FILTERS + own
                    at = np.minimum(peak[:, f] + j, len(rows) - 1)
                    filters[:, column] = words[at].T @ back[:, f]
                    touched.append(rows[at])
                    changes.append(back[:, f, None] * net.filters[:, column])
            step(3, np.append(error @ pooled, error.sum()).astype(np.float32))
            step(2, back.sum(0).astype(np.float32))
            step(1, filters)
            touched, changes = np.concatenate(touched), np.concatenate(changes)
            used, place = np.unique(touched, return_inverse=True)
            gradient = np.zeros((len(used), DEPTH), np.float32)
            np.add.at(gradient, place.reshape(touched.shape), changes[:, None, :])
            gradient[used == ROWS] = 0
            step(0, gradient, used)
    return net


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Network | None:
    """Trains on at most ``per_class`` toxic and three times as many clean documents, picked by a hash of their ids."""
    truth = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    mixed = F.xxhash64("doc_id", F.lit("toxicity"))
    picked = truth.where("toxic = 1").orderBy(mixed).limit(per_class).unionByName(
        truth.where("toxic = 0").orderBy(mixed).limit(3 * per_class))
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", F.col("toxic").cast("double").alias("toxic"))
    shapes = [(ROWS + 1, DEPTH), (DEPTH, sum(WIDTHS) * FILTERS), (len(WIDTHS) * FILTERS,), (len(WIDTHS) * FILTERS + 1,)]

    def hashed(batches):
        for batch in batches:
            found = []
            for s in tb.slices(batch.column(0)):
                rows, first = word_rows(s.data, s.offsets)
                found += [rows[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], names=["rows", "toxic"])

    def learn(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["toxic", "rows"])
        texts = [np.frombuffer(x, np.int32).reshape(-1, HASHES) for x in part["rows"]]
        return pd.DataFrame({"weights": [b"".join(w.astype("<f4").tobytes() for w in train(texts, part["toxic"].to_numpy()))]})

    trained = (sample.mapInArrow(hashed, "rows binary, toxic double").withColumn("model", F.lit(1)).groupBy("model")
               .applyInPandas(learn, "weights binary").first())
    if trained is None:
        return None
    flat, weights = np.frombuffer(trained[0], "<f4"), []
    for shape in shapes:
        size = int(np.prod(shape))
        weights.append(flat[:size].reshape(shape))
        flat = flat[size:]
    return Network(*weights)


def with_scores(docs: DataFrame, net: Network | None, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with a ``score`` from 0 to 1, one row per document."""
    source = docs.select(*[F.col(c).alias(f"_c{i}") for i, c in enumerate(keep)], F.col("text").alias("_text"))
    back = [F.col(f"_c{i}").alias(c) for i, c in enumerate(keep)]
    if net is None:
        return source.select(*back, F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(tuple(net))

    def score(batches):
        model = Network(*shared.value)
        for batch in batches:
            if batch.num_rows:
                found = [scores(model, *word_rows(s.data, s.offsets)) for s in tb.slices(batch.column(batch.num_columns - 1))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate(found))], names=names)

    names = [f"_c{i}" for i in range(len(keep))] + ["score"]
    fields = [f"_c{i} {source.schema[i].dataType.simpleString()}" for i in range(len(keep))]
    return source.mapInArrow(score, ", ".join([*fields, "score double"])).select(*back, "score")


def fit_thresholds(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Per ``lang`` the score from which the F1 measure on labelled documents is highest, in steps of a hundredth."""
    truth = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    bins = (scored.join(truth, "doc_id").groupBy("lang", F.floor(F.col("score") * 100).cast("int").alias("bin"))
            .agg(F.sum("toxic").cast("long").alias("toxic"), F.count("*").alias("n")))

    def choose(part: pd.DataFrame) -> pd.DataFrame:
        toxic, n = np.zeros(101), np.zeros(101)
        np.add.at(toxic, part["bin"], part["toxic"])
        np.add.at(n, part["bin"], part["n"])
        best = 0.5
        if toxic.sum() >= LEAST_TOXIC_FOR_THRESHOLD:
            f1 = 2 * toxic[::-1].cumsum()[::-1] / (n[::-1].cumsum()[::-1] + toxic.sum())
            good = np.flatnonzero(f1 >= f1.max() - 1e-12)
            best = good[np.abs(good - 50).argmin()] / 100
        return pd.DataFrame({"lang": part["lang"].iloc[:1], "threshold": [float(best)]})

    return bins.groupBy("lang").applyInPandas(choose, "lang string, threshold double")


def with_thresholds(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    limits = thresholds.select(F.col("lang").alias("_lang"), F.col("threshold").alias("_threshold"))
    return (scored.join(limits, scored["lang"].eqNullSafe(limits["_lang"]), "left")
            .withColumn("threshold", F.coalesce("_threshold", F.lit(0.5))).drop("_lang", "_threshold"))


def _fold(doc_id: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5, F.lit(1))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document; a fifth of the labels is never used, another fifth only sets the thresholds."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    net = fit(docs, labels.where(_fold() > 1))
    scored = cut_lineage(with_scores(docs, net, ["doc_id", "lang"]))
    limits = cut_lineage(fit_thresholds(scored, labels.where(_fold() == 1)))
    return with_thresholds(scored, limits).select(
        "doc_id", (_fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold", (F.col("score") >= F.col("threshold")).alias("toxic_for_language"))


@keeps_columns
def keep_civil(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents scored below their language's threshold, with their columns unchanged."""
    net = fit(docs, labels.where(_fold() != 1))
    limits = cut_lineage(fit_thresholds(with_scores(docs, net, ["doc_id", "lang"]), labels.where(_fold() == 1)))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "lang", "text")
    return with_thresholds(with_scores(rows, net, ["row", "lang"]), limits).where("score < threshold").select("row.*")
