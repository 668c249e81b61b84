import random
import re

from bidframe.llm import near_duplicates as nd
from bidframe.llm.components import connected


def grams(text, width):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def brute(rows, width, percent):
    sets = [grams(t, width) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (d, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), d), d)
    return sorted((d, len(sets[i]), least[find(i)]) for i, (d, _) in enumerate(rows))


def result(spark, rows, width, percent):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as set_id", "1 as gram").repartition(5)
    return sorted(tuple(r) for r in nd.near_duplicate_groups(docs, width, percent).collect())


def test_groups_match_comparing_all_pairs(spark):
    rng = random.Random(5)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one  TWO"), (905, "two one")]
    for family in range(30):  # texts made up for the test: families of edited copies, some of them close to the limit
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice((6, 40, 90, 200)))]
        for _ in range(rng.choice((1, 2, 8))):
            edited = list(base)
            for _ in range(rng.randrange(6)):
                edited[rng.randrange(len(edited))] = f"v{rng.randrange(50)}"
            rows.append((len(rows), " ".join(edited)))
    rng.shuffle(rows)
    for width, percent in ((4, 85), (5, 80)):
        assert result(spark, rows, width, percent) == brute(rows, width, percent)


def test_empty_table_and_repeated_ids(spark):
    assert result(spark, [], 4, 85) == []
    rows = [(3, "a b c d e f"), (3, "a b c d e f"), (4, "a b c d e f"), (None, "a b c d e f"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = nd.keep_one_per_group(docs).collect()
    assert sorted((r["doc_id"] or -1) for r in kept) == [-1, 3, 5]


def test_one_id_for_different_texts_loses_none(spark):
    one, two, three = "a b c d e f", "g h i j k l", "m n o p q r"
    rows = [(1, one), (2, one), (2, two), (2, "G h i j k l"), (2, two), (2, three), (3, three), (4, None), (4, " ")]
    kept = nd.keep_one_per_group(spark.createDataFrame(rows, "doc_id int, text string"))
    assert kept.columns == ["doc_id", "text"]
    found = sorted((d, (t or "").lower().strip()) for d, t in kept.collect())
    assert found == [(1, one), (2, two), (2, three), (4, ""), (4, "")]


def test_components_of_a_long_chain(spark):
    links = spark.range(700).selectExpr("id * 7 % 701 as a", "(id + 1) * 7 % 701 as b")
    found = connected(links).collect()
    assert {r["root"] for r in found} == {0} and sorted(r["node"] for r in found) == list(range(701))


def test_groups_of_a_real_corpus(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 500")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in nd.near_duplicate_groups(docs, 4, 85).collect()) == brute(rows, 4, 85)
