"""Global ordering operators against brute force, under different partitionings."""

import random

import pytest
from pyspark.sql import functions as F

from bidframe.operators import ordering as O


@pytest.mark.parametrize("split", [O.keyed_split, O.numbered_split])
def test_splits_depend_on_the_row_alone(spark, split):
    parts = [("train", 0.8), ("validation", 0.1), ("test", 0.1)]

    def result(n):
        df = spark.range(n).withColumnRenamed("id", "line_id").repartition(5)
        return {r["line_id"]: r["part"] for r in split(df, "line_id", "s", parts).collect()}

    few, many = result(1003), result(20000)
    assert few == {i: many[i] for i in range(1003)}
    for part, fraction in parts:
        assert abs(sum(p == part for p in many.values()) / 20000 - fraction) < 0.01
        if split is O.numbered_split:
            assert abs(sum(p == part for p in few.values()) / 1003 - fraction) < 0.004


def test_running_sums_by_group(spark):
    rnd = random.Random(3)
    data = [(rnd.randint(0, 3), float(rnd.randint(0, 20)), float(rnd.randint(1, 5))) for _ in range(300)]
    data = list({(g, k): (g, k, v) for g, k, v in data}.values())
    df = spark.createDataFrame(data, "g int, k double, v double")
    out = O.running_sums(df, ["k"], ["v"], group_by=["g"], inclusive=False, prefix="below_").collect()
    for r in out:
        expect = sum(v for g, k, v in data if g == r["g"] and k < r["k"])
        assert r["below_v"] == pytest.approx(expect)


def test_head_split_and_balance(spark):
    df = spark.createDataFrame([(i, float(i % 3 == 0)) for i in range(100)], "line_id long, label double")
    hs = {r["line_id"]: r["part"] for r in O.head_split(df, ["line_id"], 0.2).collect()}
    assert [i for i, p in hs.items() if p == "test"] == list(range(20)) or sorted(
        i for i, p in hs.items() if p == "test") == list(range(20))
    bal = O.balance_classes(df, "label", "line_id").collect()
    pos = [r for r in bal if r["label"] == 1.0]
    neg = [r for r in bal if r["label"] == 0.0]
    assert len(pos) == 34 and len(neg) == 34 and len({r["line_id"] for r in bal}) == 68
    again = {r["line_id"] for r in O.balance_classes(df.repartition(4), "label", "line_id").collect()}
    assert again == {r["line_id"] for r in bal}
