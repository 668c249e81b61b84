"""Labels the language of every word with a linear-chain conditional random field.

A word scores for each language by hashed features: the word itself, its first
and last one to three bytes, and all pairs and triples of bytes in it.  Learned
transitions say how likely the next word stays in the language.  The
forward-backward algorithm turns both into the probability of each language at
each word, given the whole text, so texts that switch language get the spans of
each.  A text's language is the one with the highest mean probability.

The field is trained in NumPy, in one task, on a bounded sample: about
``PER_LANGUAGE`` documents of each of the ``LANGUAGES`` most frequent
languages, ``SAMPLE_CHARS`` characters of each.  Stretches of different
documents are strung together, so that the transitions see switches.  Labelling
runs over all documents and whole texts.

Words are runs of letters; bytes beyond ASCII count as letters.  Defined
results: a null text, or one without any letter, has the language ``und``,
score 0 and no spans; without any labelled document every text has.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidframe.llm import textbytes as tb
from bidframe.session import cut_lineage
from bidframe.sources.tables import read_table

ROWS, AFFIX = 1 << 16, 3
PER_LANGUAGE, LANGUAGES, SAMPLE_CHARS = 1000, 100, 1000
LONGEST_STRETCH = 40
EPOCHS, BATCH, RATE = 3, 128, 0.1
UNDETERMINED = "und"
SLICE_BYTES = 4 << 20

BETWEEN = np.ones(256, bool)
BETWEEN[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


class Field(NamedTuple):
    """``weights[f]`` scores feature f for each language, ``moves[a, b]`` the step from language a to b."""

    weights: np.ndarray
    moves: np.ndarray
    names: list[str]


class Features(NamedTuple):
    """Feature rows of words: ``whole`` has a fixed number per word, ``inner`` two per byte, a word's bytes starting at ``first``."""

    whole: np.ndarray
    inner: np.ndarray
    first: np.ndarray


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[tb.Words, Features]:
    low = tb.LOWER[data]
    w = tb.words(low, offsets, BETWEEN)
    lengths = w.ends - w.starts
    padded = np.concatenate([low, np.zeros(AFFIX, np.uint8)]).astype(np.uint32)
    pairs = padded[:-2] | padded[1:-1] << 8
    triples = pairs[: len(low)] | padded[2 : len(low) + 2] << 16

    def row(values: np.ndarray, kind: int) -> np.ndarray:
        return ((values.astype(np.uint64) + np.uint64(kind << 24)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int32)

    whole = [(tb.span_hashes(low, w.starts, w.ends) & np.uint64(ROWS - 1)).astype(np.int32)]
    for k in range(1, AFFIX + 1):
        kept = np.minimum(lengths, k)
        mask = (np.uint32(1) << (8 * kept).astype(np.uint32)) - np.uint32(1)
        whole += [row(triples[w.starts] & mask, k), row(triples[w.ends - kept] & mask, AFFIX + k)]
    first = np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(first[-1]) + np.repeat(w.starts - first[:-1], lengths)
    left = np.repeat(w.ends, lengths) - at
    inner = np.stack([np.where(left > 1, row(pairs[at], 0), ROWS), np.where(left > 2, row(triples[at], 2 * AFFIX + 1), ROWS)], 1)
    return w, Features(np.stack(whole, 1), inner, first)


def word_scores(weights: np.ndarray, f: Features) -> np.ndarray:
    if not len(f.whole):
        return np.zeros((0, weights.shape[1]), np.float32)
    total = np.add.reduceat(weights[f.inner[:, 0]] + weights[f.inner[:, 1]], f.first[:-1], axis=0)
    for k in range(f.whole.shape[1]):
        total += weights[f.whole[:, k]]
    return total


def probabilities(scores: np.ndarray, moves: np.ndarray, first: np.ndarray, pairs: np.ndarray | None = None) -> np.ndarray:
    """Probability of each language at each word; text i has the words ``first[i]`` to ``first[i + 1]``.

    All texts advance together, word by word.  ``pairs`` takes up the expected
    number of steps from each language to each.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    starts = first[order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    likely = np.exp(scores - scores.max(1, keepdims=True)).astype(np.float64) + 1e-30
    step = np.exp(moves - moves.max()).astype(np.float64)
    forward = np.empty_like(likely)
    for t, n in enumerate(active):
        at = starts[:n] + t
        here = likely[at] if t == 0 else likely[at] * (here[:n] @ step)
        here /= here.sum(1, keepdims=True)
        forward[at] = here
    after = np.ones((len(starts), likely.shape[1]))
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        onward = likely[at] * after[: active[t]]
        back = onward @ step.T
        if pairs is not None:
            before = forward[at - 1]
            pairs += (before / (before * back).sum(1, keepdims=True)).T @ onward * step
        after[: active[t]] = back / back.sum(1, keepdims=True)
        forward[at - 1] *= after[: active[t]]
    return forward / forward.sum(1, keepdims=True)


def _ranges(first: np.ndarray, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The members of the picked groups one after another, and each one's place among the picked groups."""
    sizes = first[picked + 1] - first[picked]
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(first[picked] - before, sizes), np.repeat(np.arange(len(picked)), sizes)


def _strung(first: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
    """Word numbers of training texts: half of the texts whole, the others cut and strung together with up to three strangers."""
    whole, stretches = [], []
    for text, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
        if text % 2:
            whole.append(np.arange(a, b))
        while text % 2 == 0 and a < b:
            c = min(a + rng.integers(1, LONGEST_STRETCH + 1), b)
            stretches.append(np.arange(a, c))
            a = c
    mixed, k = [stretches[i] for i in rng.permutation(len(stretches))], 0
    while k < len(mixed):
        n = rng.integers(1, 5)
        whole.append(np.concatenate(mixed[k : k + n]))
        k += n
    return [w for w in whole if len(w)]


def train(features: Features, first: np.ndarray, truth: np.ndarray, names: list[str], seed: int = 11) -> Field:
    """Fits the field with Adagrad to texts whose words all have their text's language ``truth``."""
    rng = np.random.default_rng(seed)
    n = len(names)
    weights, moves = np.zeros((ROWS + 1, n), np.float32), np.zeros((n, n), np.float32)
    squares = np.full_like(weights, 1e-3), np.full_like(moves, 1e-3)
    of_word = np.repeat(truth, np.diff(first))
    for _ in range(EPOCHS):
        texts = _strung(first, rng)
        order = rng.permutation(len(texts))
        for k in range(0, len(order), BATCH):
            batch = [texts[i] for i in order[k : k + BATCH]]
            words = np.concatenate(batch)
            starts = np.concatenate([[0], np.cumsum([len(b) for b in batch])])
            at, word = _ranges(features.first, words)
            own = Features(features.whole[words], features.inner[at], np.concatenate([[0], np.cumsum(np.bincount(word))]))
            expected = np.zeros((n, n))
            error = probabilities(word_scores(weights, own), moves, starts, expected)
            label = of_word[words]
            error[np.arange(len(words)), label] -= 1
            inside = np.ones(len(words), bool)
            inside[starts[:-1]] = False
            later = np.flatnonzero(inside)
            np.add.at(expected, (label[later - 1], label[later]), -1)
            rows = np.concatenate([own.whole.ravel(), own.inner.ravel()])
            word = np.concatenate([np.repeat(np.arange(len(words)), own.whole.shape[1]), np.repeat(word, 2)])
            change = np.stack([np.bincount(rows, error[word, c], ROWS + 1) for c in range(n)], 1).astype(np.float32)
            change[ROWS] = 0
            for value, square, gradient in ((weights, squares[0], change), (moves, squares[1], expected.astype(np.float32))):
                square += gradient**2
                value -= RATE * gradient / np.sqrt(square)
    return Field(weights, moves, names)


def fit(docs: DataFrame, per_language: int = PER_LANGUAGE, languages: int = LANGUAGES) -> Field | None:
    """Trains on ``text`` and ``lang``; documents and the part of a longer text are picked by a hash of ``doc_id``."""
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    frequent = known.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(languages)
    mixed = F.xxhash64("doc_id", F.lit("language"))
    begin = F.pmod(mixed, F.greatest(F.char_length("text") - SAMPLE_CHARS, F.lit(1))).cast("int") + 1
    sample = (known.join(F.broadcast(frequent), "lang").where(F.pmod(mixed, F.lit(1 << 20)) * F.col("n") < (2 * per_language) << 20)
              .select("lang", F.substring("text", begin, F.lit(SAMPLE_CHARS)).alias("text"), mixed.alias("mixed"))
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("mixed", "text")))
              .where(F.col("place") <= per_language))

    def learn(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["mixed", "lang", "text"])
        names, truth = np.unique(part["lang"].to_numpy(object), return_inverse=True)
        whole = next(tb.slices(pa.array(part["text"]), 1 << 40))
        words, features = word_features(whole.data, whole.offsets)
        field = train(features, words.first, truth, list(names))
        return pd.DataFrame({"weights": [field.weights.tobytes()], "moves": [field.moves.tobytes()], "names": [list(names)]})

    trained = (sample.withColumn("model", F.lit(1)).groupBy("model")
               .applyInPandas(learn, "weights binary, moves binary, names array<string>").first())
    if trained is None:
        return None
    n = len(trained["names"])
    return Field(np.frombuffer(trained["weights"], np.float32).reshape(-1, n), np.frombuffer(trained["moves"], np.float32).reshape(n, n), trained["names"])


def label(field: Field, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Language number (-1: none), score and spans of each text of a slice."""
    words, features = word_features(data, offsets)
    found = probabilities(word_scores(field.weights, features), field.moves, words.first)
    sums = np.concatenate([np.zeros((1, found.shape[1])), np.cumsum(found, 0)])
    mean = (sums[words.first[1:]] - sums[words.first[:-1]]) / np.maximum(words.counts, 1)[:, None]
    best = found.argmax(1)
    begins = np.ones(len(best), bool)
    begins[1:] = best[1:] != best[:-1]
    begins[words.first[:-1][words.counts > 0]] = True
    head = np.flatnonzero(begins)
    tail = np.append(head[1:], len(best))[: len(head)] - 1
    text = words.docs[head]
    spans = pa.StructArray.from_arrays(
        [pa.array(words.starts[head] - offsets[text], pa.int64()), pa.array(words.ends[tail] - offsets[text], pa.int64()),
         pa.array(field.names, pa.string()).take(pa.array(best[head]))], names=["start", "end", "lang"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(head, words.first), pa.int32()), spans)
    return np.where(words.counts > 0, mean.argmax(1), -1), mean.max(1), lists


def with_languages(docs: DataFrame, field: Field | None, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with ``lang_pred``, its ``score`` from 0 to 1, and ``spans``.

    A span has the first and the end byte of its words in the UTF-8 text, and their language.
    """
    text = F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("_text")
    source = docs.select(*[F.col(c).alias(f"_c{i}") for i, c in enumerate(keep)], text)
    back = [F.col(f"_c{i}").alias(c) for i, c in enumerate(keep)]
    spans = "array<struct<start: long, end: long, lang: string>>"
    if field is None:
        return source.select(*back, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.array().cast(spans).alias("spans"))
    shared = docs.sparkSession.sparkContext.broadcast(tuple(field))

    def run(batches):
        model = Field(*shared.value)
        known = pa.array([*model.names, UNDETERMINED])
        for batch in batches:
            for s in tb.slices(batch.column(batch.num_columns - 1), SLICE_BYTES):
                best, score, found = label(model, s.data, s.offsets)
                yield pa.RecordBatch.from_arrays([*[c.slice(s.first, s.rows) for c in batch.columns[:-1]], known.take(pa.array(best % len(known))),
                                                  pa.array(score), found], names=names)

    names = [*[f"_c{i}" for i in range(len(keep))], "lang_pred", "score", "spans"]
    fields = [f"_c{i} {source.schema[i].dataType.simpleString()}" for i in range(len(keep))]
    return source.mapInArrow(run, ", ".join([*fields, f"lang_pred string, score double, spans {spans}"])).select(*back, "lang_pred", "score", "spans")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicts the language of every document; a fifth of the documents is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labelled = with_languages(docs, fit(docs.where(~held_out)), ["doc_id"])
    return labelled.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
