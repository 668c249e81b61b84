import random

import numpy as np
import pyarrow as pa

from bidframe.llm import textbytes as tb
from bidframe.llm import toxicity


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = toxicity.document_toxicity(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    right = [r for r in found if r["predicted"] == r["toxic"]]
    assert len(right) >= 0.95 * len(found)


def test_scores_of_odd_texts_and_tables(spark):
    rng = random.Random(3)  # texts made up for the test; "grumblewort" stands in for an insult
    rows = [(i, " ".join(f"w{rng.randrange(900)}" for _ in range(60)) + (" you GRUMBLEWORT!" if i % 4 == 0 else ""), None, 1.5)
            for i in range(900)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    odd = [(1000, None, "x", 0.0), (1001, "", "x", 0.0), (1002, "a", None, 0.0), (1003, "grumblewort", "x", 0.0), (None, "w1 " * 50000, "x", 0.0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double").repartition(4)
    kept = {r["doc_id"] for r in toxicity.keep_civil(docs, labels).select("doc_id").collect()}
    civil = {i for i in range(900) if i % 4} | {1000, 1001, 1002, None}
    assert kept <= civil and len(civil - kept) <= 0.01 * len(civil)
    assert toxicity.keep_civil(docs, labels.limit(0)).count() == 905
    assert toxicity.keep_civil(docs.limit(0), labels).columns == docs.columns


def test_a_document_scores_alike_in_any_slice():
    texts = ["one two", "", "three four five", "x" * 50, "!!"]
    rng = np.random.default_rng(1)
    net = toxicity._start([np.zeros((3, 4), np.int32)], np.ones(1), rng)
    together = next(tb.slices(pa.array(texts)))
    alone = [toxicity.scores(net, *toxicity.word_rows(s.data, s.offsets))[0] for t in texts for s in tb.slices(pa.array([t]))]
    assert np.allclose(toxicity.scores(net, *toxicity.word_rows(together.data, together.offsets)), alone)
