"""Document quality from overlapping rules of thumb, without a single labelled document.

Seven heuristics vote good, poor or nothing on every document.  Expectation
maximisation estimates how often each is right from how they agree; it needs
only the counts of the vote patterns, at most three to the power of seven.  The
resulting probabilities train a linear scorer on hashed byte triples, which then
judges all documents by their whole text.

Defined results: texts under three bytes, empty or null, have no triples and
get their vote pattern's probability as score; an empty table gives an empty
result.  Rows with equal ids are judged each by their own text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidframe.llm import textbytes as tb
from bidframe.llm.quality_rules import with_counts
from bidframe.sources.tables import read_table

#: SQL for a poor and for a good vote over the quality counts.
VOTES = {
    "short": ("n_words < 30", "n_words >= 80"),
    "symbols": ("n_symbols > 0.08 * word_chars", "n_symbols <= 0.01 * word_chars"),
    "phrases": ("n_repeat_words > 0.4 * n_words", "n_repeat_words <= 0.1 * n_words"),
    "lines": ("n_dup_lines > 0.3 * n_lines", "n_dup_lines <= 0.05 * n_lines"),
    "capitals": ("n_capitals > 0.3 * word_chars", "n_capitals <= 0.08 * word_chars"),
    "exclamations": ("n_exclamations > 0.2 * n_words", "n_exclamations <= 0.02 * n_words"),
    "word_length": ("word_chars < 2 * n_words or word_chars > 15 * n_words", "word_chars between 3 * n_words and 10 * n_words"),
}
CELLS = 1 << 16
TRAINING_DOCUMENTS = 6000
PASSES = 300


def vote_pattern() -> Column:
    """Votes as one number in base three: 0 none, 1 poor, 2 good."""
    total = F.lit(0)
    for poor, good in VOTES.values():
        total = total * 3 + F.when(F.expr(poor), 1).when(F.expr(good), 2).otherwise(0)
    return total


def good_by_pattern(counts: dict[int, int], steps: int = 200) -> dict[int, float]:
    """For each vote pattern the probability of a good document, with every heuristic's accuracy fitted to the counts."""
    if not counts:
        return {}
    votes = np.array([[p // 3**k % 3 for k in reversed(range(len(VOTES)))] for p in counts])
    n = np.array(list(counts.values()), float)
    good = (1 + (votes == 2).sum(1)) / (2 + (votes > 0).sum(1))  # starts from the majority
    for _ in range(steps):
        weight = np.stack([n * (1 - good), n * good])
        chances = np.stack([[(weight * (votes[:, k] == v)).sum(1) + 1 for v in range(3)] for k in range(len(VOTES))])
        chances /= chances.sum(1, keepdims=True)
        logs = np.log(weight.sum(1) + 1)[:, None] + sum(np.log(chances[k][votes[:, k]]).T for k in range(len(VOTES)))
        good = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return dict(zip(counts, good.tolist(), strict=True))


def _triples(s: tb.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hash cell of the three bytes from each position, and which positions stay inside their document."""
    n = max(0, len(s.data) - 2)
    d = s.data.astype(np.uint32)
    cells = ((d[:n] * 65599 + d[1 : n + 1]) * 65599 + d[2 : n + 2]) * np.uint32(2654435761) >> np.uint32(16)
    inside = np.ones(len(s.data), bool)
    ends = s.offsets[1:]
    for k in (1, 2):
        inside[np.maximum(ends - k, s.offsets[:-1])[ends > s.offsets[:-1]]] = False
    return cells, inside[:n]


def train(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Logistic weights over the share of each cell in a text; the last weight is the bias."""
    texts = [np.unique(t, return_counts=True) for t in texts]
    cells = np.concatenate([c for c, _ in texts])
    shares = np.concatenate([np.sqrt(n / n.sum()) for _, n in texts])
    rows = np.repeat(np.arange(len(texts)), [len(c) for c, _ in texts])
    weights, squares = np.zeros(CELLS + 1), np.full(CELLS + 1, 1e-6)
    for _ in range(PASSES):
        margin = np.bincount(rows, shares * weights[cells], len(texts)) + weights[-1]
        error = (1 / (1 + np.exp(-margin)) - good) / len(texts)
        gradient = np.append(np.bincount(cells, shares * error[rows], CELLS), error.sum()) + 1e-6 * weights
        squares += gradient**2
        weights -= 0.3 * gradient / np.sqrt(squares)
    return weights


def score_quality(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``votes_good`` (from the heuristics), ``score`` (from the text) and ``kept``."""
    spark = docs.sparkSession
    voted = with_counts(docs, keep=["doc_id", "text"]).select("doc_id", "text", vote_pattern().alias("pattern"))
    seen = {r["pattern"]: r["count"] for r in voted.groupBy("pattern").count().collect()}
    known = good_by_pattern(seen)
    chance = np.zeros(3 ** len(VOTES))
    chance[list(known)] = list(known.values())
    shared = spark.sparkContext.broadcast(chance)

    share = min(1.0, 2 * TRAINING_DOCUMENTS / max(1, sum(seen.values())))
    sample = (voted.where(F.pmod(F.xxhash64("doc_id", F.lit("weak")), F.lit(1 << 20)) < int(share * (1 << 20)))
              .orderBy(F.xxhash64("doc_id")).limit(TRAINING_DOCUMENTS).select("text", "pattern").withColumn("model", F.lit(1)))

    def cells_of(texts: pa.Array) -> list[np.ndarray]:
        found = []
        for s in tb.slices(texts):
            cells, inside = _triples(s)
            found += [cells[a:b][inside[a:b]] for a, b in zip(s.offsets[:-1], s.offsets[1:], strict=True)]
        return found

    def hashed(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array([c.astype("<u2").tobytes() for c in cells_of(b.column(0))], pa.binary()),
                                              b.column(1), b.column(2)], names=["cells", "pattern", "model"])

    def learn(part: pd.DataFrame) -> pd.DataFrame:
        part = part[part["cells"].map(len) > 0].sort_values("cells")
        if part.empty:
            return pd.DataFrame({"weights": [np.zeros(CELLS + 1).tobytes()]})
        texts = [np.frombuffer(c, "<u2").astype(np.int64) for c in part["cells"]]
        return pd.DataFrame({"weights": [train(texts, shared.value[part["pattern"]]).tobytes()]})

    trained = sample.mapInArrow(hashed, "cells binary, pattern int, model int").groupBy("model").applyInPandas(learn, "weights binary").first()
    weights = spark.sparkContext.broadcast(np.frombuffer(trained[0]) if trained else np.zeros(CELLS + 1))

    def score(batches):
        w = weights.value
        for b in batches:
            votes, scores = shared.value[b.column(2).to_numpy()], []
            for cells in cells_of(b.column(1)):
                if len(cells):
                    n = np.bincount(cells, minlength=CELLS)
                    used = np.flatnonzero(n)
                    scores.append(1 / (1 + np.exp(-(np.sqrt(n[used] / len(cells)) @ w[used] + w[-1]))))
                else:
                    scores.append(votes[len(scores)])
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(votes), pa.array(scores, pa.float64())], names=["doc_id", "votes_good", "score"])

    return voted.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, votes_good double, score double").withColumn(
        "kept", F.col("score") >= 0.5)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents from weak labels."""
    return score_quality(read_table(spark, data_dir, "documents"))
