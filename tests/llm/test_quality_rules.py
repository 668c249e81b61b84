import re
from collections import Counter

import pytest
from tests.llm.exact import binomial_cdf

from bidframe.llm import quality_rules as qr

WORD = re.compile("[^\x20\x09-\x0d]+")


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(grams)
    hit = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


# Texts made up for the test.
ODD = [None, "", " \n\t ", "a", "a b c a b c a b c", "x\nx\n\nx\r\nx", "é ü ß z   日本 語", "#|<a>& *$%\n#|<a>& *$%", "a b\nc d\na b\n" * 60,
       "the end", "end\n", "\nstart", "one two three four " * 40 + "five", "\x0b\x0cq\x0b", "end"]


def test_counts_match_a_plain_reading(spark, sf001):
    odd = spark.createDataFrame([(i, t, "en", 1) for i, t in enumerate(ODD)], "doc_id long, text string, lang string, n_words int")
    real = spark.read.parquet(f"{sf001}/documents.parquet")
    for docs in (odd, odd.limit(0), real.where("doc_id < 400")):
        texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
        for r in qr.with_counts(docs, keep=["doc_id"]).collect():
            assert tuple(r)[1:6] == brute(texts[r["doc_id"]]), texts[r["doc_id"]]


@pytest.mark.parametrize("k,n,limit,error", [(0, 100, 0.05, 0.01), (0, 90, 0.05, 0.01), (3, 1000, 0.01, 0.01), (2, 1000, 0.01, 0.003), (9, 10, 0.5, 0.5)])
def test_exact_binomial_bound(k, n, limit, error):
    assert qr.surely_below(k, n, limit, error) == (binomial_cdf(k, n, limit) <= error and k < limit * n)


def test_rules_keep_good_documents_and_catch_noise(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    noisy = " ".join(f"word{i}%%%" for i in range(80))
    rows = [(i, noisy if i % 10 == 0 else clean, "en" if i % 2 else None) for i in range(12000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(8)
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(12000)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in qr.keep_good(docs, labels).select("doc_id").collect()}
    assert kept == {i for i in range(12000) if i % 10}
    few = labels.where("doc_id < 50")
    assert qr.keep_good(docs, few).count() == 12000  # too few labels: no cut-off can be guaranteed
    assert qr.keep_good(docs, labels.limit(0)).columns == docs.columns


def test_rules_share_one_limit(spark):
    """A few hundred good documents suffice for all rules together; rates that good documents have as well reject nothing."""
    clean, noisy, shouting = (" ".join(f"{w}{i}" for i in range(80)) for w in ("word", "word%%", "WORD"))
    rows = [(i, (noisy, shouting, clean)[min(i % 20, 2)] if i % 7 else "Word " + clean, "en") for i in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 20 > 1 or i % 7 == 0)) for i in range(700)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in qr.keep_good(docs, labels).select("doc_id").collect()}
    assert kept == {i for i in range(700) if i % 20 > 1 or i % 7 == 0}
