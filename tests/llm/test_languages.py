from itertools import product

import numpy as np

from bidframe.llm import languages
from bidframe.sources.tables import read_table


def test_probabilities_match_a_sum_over_all_labellings():
    rng = np.random.default_rng(4)
    first = np.array([0, 4, 4, 5, 8])
    scores, moves = rng.normal(size=(8, 3)).astype(np.float32), rng.normal(size=(3, 3)).astype(np.float32)
    pairs = np.zeros((3, 3))
    found = languages.probabilities(scores, moves, first, pairs)
    expected, steps = np.zeros((8, 3)), np.zeros((3, 3))
    for a, b in zip(first[:-1], first[1:]):
        labellings = np.array(list(product(range(3), repeat=b - a)), int)
        weight = np.exp([sum(scores[a + t, y] for t, y in enumerate(ys)) + sum(moves[p, q] for p, q in zip(ys, ys[1:])) for ys in labellings])
        for w, ys in zip(weight / weight.sum(), labellings):
            expected[np.arange(a, b), ys] += w
            np.add.at(steps, (ys[:-1], ys[1:]), w)
    assert np.allclose(found, expected, atol=1e-5) and np.allclose(pairs, steps, atol=1e-5)


def test_held_out_accuracy(spark, sf001):
    truth = read_table(spark, sf001, "documents").select("doc_id", "lang")
    found = languages.document_languages(spark, sf001).join(truth, "doc_id").where("held_out").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.98 * len(found) > 100


def test_switches_and_odd_texts(spark):
    words = {"xx": ["zotu", "kazu", "uzok", "tuzza"], "yy": ["meli", "nelim", "ilém", "lemni"]}  # languages made up for the test
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice(words[c], 30)), c) for i in range(200) for c in ["xx" if i % 2 else "yy"]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    field = languages.fit(docs)
    switched = "Zotu KAZU, uzok tuzza zotu kazu. Meli ilém nelim lemni meli nelim"
    texts = [switched, None, "", "12 — 😀!", "zotu", "語", "meli " * 60_000]
    odd = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int").coalesce(1)
    found = {r["doc_id"]: r for r in languages.with_languages(odd, field, ["doc_id"]).collect()}
    cut = switched.index("Meli")
    assert [tuple(s) for s in found[0]["spans"]] == [(0, cut - 2, "xx"), (cut, len(switched.encode()), "yy")]
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 4, 6)] == ["und", "und", "und", "xx", "yy"] and found[5]["lang_pred"] in words
    assert found[1]["score"] == 0 and found[1]["spans"] == [] and 0.9 < found[6]["score"] <= 1
    assert languages.fit(docs.limit(0)) is None
    assert {r["lang_pred"] for r in languages.with_languages(odd, None, ["doc_id"]).collect()} == {"und"}
