import numpy as np
from pyspark.sql import functions as F

from bidframe.operators.ranking import best_unseen
from bidframe.plans import ratings


def test_best_unseen_matches_a_full_product(spark):
    rng = np.random.default_rng(6)
    users, items = rng.integers(-1, 2, (70, 3)), rng.integers(-1, 2, (90, 3))  # small whole numbers give many ties
    seen = {(u, i) for u in range(70) for i in range(90) if rng.random() < 0.2} | {(5, i) for i in range(86)} | {(6, i) for i in range(90)}
    tables = [spark.createDataFrame([(k, [float(x) for x in v]) for k, v in enumerate(rows)], "id int, features array<float>") for rows in (users, items)]
    pairs = spark.createDataFrame([(u, i) for u, i in seen] * 2, "user int, item int")
    expected = set()
    for u in range(70):
        order = sorted((-float(users[u] @ items[i]), i) for i in range(90) if (u, i) not in seen)[:10]
        expected |= {(u, k + 1, i, -s) for k, (s, i) in enumerate(order)}
    for sizes in ((4096, 8192), (20, 7)):
        assert {tuple(r) for r in best_unseen(*tables, pairs, 10, *sizes).collect()} == expected


def test_recommended_items(spark, sf001):
    feed = ratings.parse_ratings(spark, sf001)
    found = ratings.recommend_items(spark, sf001).cache()
    assert found.join(feed, ["user_id", "item_id"]).isEmpty()
    assert found.select("user_id", "item_id").distinct().count() == found.count()
    items = feed.select("item_id").distinct().count()
    rated = feed.groupBy("user_id").agg(F.count_distinct("item_id").alias("rated"))
    served = rated.join(found.groupBy("user_id").agg(F.max("rank").alias("n"), F.count("*").alias("rows")), "user_id", "left")
    assert served.where((F.col("rows") != F.col("n")) | (F.coalesce("n", F.lit(0)) != F.least(F.lit(10), items - F.col("rated")))).isEmpty()
    means = feed.groupBy("item_id").agg(F.avg("rating").alias("mean"))
    assert found.join(means, "item_id").agg(F.avg("mean")).first()[0] > feed.agg(F.avg("rating")).first()[0]
