from bidframe.llm import weak_labels


def test_scores_agree_with_held_out_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = weak_labels.document_scores(spark, sf001).join(labels, "doc_id").collect()
    good = [r["kept"] for r in rows if r["quality"] == 1]
    poor = [r["kept"] for r in rows if r["quality"] == 0]
    assert sum(good) >= 0.95 * len(good) and sum(poor) <= 0.65 * len(poor)


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, "a"), (None, "ab c " * 9000), (3, "%% " * 500)], "doc_id long, text string")
    assert all(0 <= r["score"] <= 1 for r in weak_labels.score_quality(docs).collect())
    assert weak_labels.score_quality(docs).count() == 5 and weak_labels.score_quality(docs.limit(0)).count() == 0


def test_accuracies_are_recovered_from_agreement():
    base = [sum(v * 3**k for k, v in enumerate(reversed(votes))) for votes in ([2] * 7, [1] * 7, [2] * 6 + [1])]
    found = weak_labels.good_by_pattern({base[0]: 700, base[1]: 200, base[2]: 100})
    assert found[base[0]] > 0.95 and found[base[1]] < 0.05 and found[base[2]] > 0.9
