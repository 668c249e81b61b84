import random
from collections import Counter

from bidframe.llm import spelling


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(occurrences, length, least, times):
    n = {w: c for w, c in Counter(w for w in occurrences if w is not None).items() if c >= least and len(w) >= length}
    beside = {w: [v for v in n if near(w, v)] for w in n}
    form = {}
    for w, found in beside.items():
        best = min(found, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= times * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(beside[w]), n[form[w]] if form[w] else None))
    return rows


def test_forms_match_a_comparison_of_all_words(spark, monkeypatch):
    rng = random.Random(5)
    words = ["".join(rng.choice("abé") for _ in range(rng.randrange(1, 8))) for _ in range(400)]
    occurrences = [w for w in words for _ in range(int(rng.paretovariate(0.6)) % 50)] + [None, "", "x" * 3000, "x" * 3001, "x" * 3001]
    table = spark.createDataFrame([(w,) for w in occurrences], "word string").repartition(3)
    for bucket_words in (50, 20_000):
        monkeypatch.setattr(spelling, "BUCKET_WORDS", bucket_words)
        for length, least in ((1, 1), (5, 3)):
            found = [tuple(r) for r in spelling.word_forms(table, length, least).collect()]
            assert len(found) == len(set(found)) and set(found) == expected(occurrences, length, least, 2)


def test_words_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "The ÉTÉ's x2y"), (2, None), (3, ""), (4, "—")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.words_of(docs).collect()] == [(1, w) for w in ("the", "ÉtÉ", "s", "x", "y")]
    assert spelling.word_forms(spelling.words_of(docs.limit(0))).count() == 0
