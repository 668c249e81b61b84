import math
import random

from bidframe.llm import metric_search


def brute(rows, query_ids, k):
    whole = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            x = [math.floor(64 * c) for c in v]
            whole[i] = min(whole.get(i, x), x)
    out = []
    for q in query_ids & whole.keys():
        scores = sorted((-sum(a * b for a, b in zip(whole[q], x)), i) for i, x in whole.items() if i != q)
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def found(spark, rows, query_ids, k=20):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as part", "'a' as x").repartition(3)
    return sorted(tuple(r) for r in metric_search.top_inner_products(df, df.where(df.vec_id.isin(*query_ids)), k).collect())


def test_results_equal_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(metric_search, "VECTORS_PER_PART", 400)
    monkeypatch.setattr(metric_search, "QUERIES_PER_BLOCK", 20)
    rng = random.Random(4)
    centres = [[rng.gauss(0, 0.5) for _ in range(6)] for _ in range(9)]
    rows = [(i, [c + rng.gauss(0, 0.1) for c in rng.choice(centres)]) for i in range(1500)]
    rows += [(2000 + i, centres[0]) for i in range(400)] + [(3000, None), (3001, [None, 1.0]), (3002, [math.nan]), (3003, []), (3004, [math.inf, 0.0]),
                                                            (3005, [5.0]), (5, [0.0] * 6), (None, [1.0]), (3006, [-9.0] * 7)]
    queries = {*range(0, 1500, 40), 2000, 3000, 3001, 3003, 3005, 3006, 5}
    assert found(spark, rows, queries) == brute(rows, queries, 20)


def test_small_tables(spark):
    assert found(spark, [], {1}) == []
    rows = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (2, [0.5, 0.5])]
    assert found(spark, rows, {1, 2}) == brute(rows, {1, 2}, 20)
