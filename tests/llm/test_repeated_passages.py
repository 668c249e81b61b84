import hashlib
import random

import numpy as np

from bidframe.llm import repeated_passages as rp
from bidframe.llm import textbytes
from bidframe.llm.suffix_order import suffix_order


def brute(rows):
    first = {}
    for doc, text in rows:
        raw = (text or "").encode()
        for i in range(len(raw) - 49 if doc is not None else 0):
            first[raw[i:i + 50]] = min(doc, first.get(raw[i:i + 50], doc))
    out = []
    for doc, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 49 if doc is not None else 0):
            if first[raw[i:i + 50]] < doc:
                gone[i:i + 50] = b"\1" * 50
        spans = sum(g and (not i or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc if doc is not None else -1, len(raw), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(raw, gone) if not g)).hexdigest()))
    return sorted(out)


def found(docs):
    rows = rp.without_repeats(docs, ["doc_id"]).collect()
    return sorted((r[0] if r[0] is not None else -1, r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) for r in rows)


def test_little_beside_a_shared_passage_is_sorted():
    """At most one byte is kept on each side of what two stretches share."""
    rng = np.random.default_rng(4)  # bytes made up for the test
    for at in range(20, 26):
        shared, *ends = (rng.integers(97, 123, n, dtype=np.uint8).tobytes() for n in (60, 9, 9, 9, 9))
        stretches = [ends[0] + shared + ends[1], ends[2] + shared + ends[3]]
        anchor = textbytes.span_hashes(np.frombuffer(shared, np.uint8), np.array([at]), np.array([at + rp.ANCHOR])) >> np.uint64(24)
        first, end = rp._may_share(stretches, [int(anchor[0])] * 2)
        assert (first >= 8).all() and (first <= 9).all() and (end >= 69).all() and (end <= 70).all()


def test_suffix_order():
    rng = random.Random(1)
    for _ in range(500):
        text = [rng.randrange(1, rng.choice((2, 3, 20))) for _ in range(rng.randrange(60))] + [0]
        assert suffix_order(np.array(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_removal_matches_comparing_all_runs(spark):
    rng = random.Random(8)  # texts made up for the test: pieces of a few passages, joined at random
    base = ["".join(rng.choice("abcdé \n") for _ in range(400)) for _ in range(6)] + ["ab" * 200, "x" * 300]
    rows = [(900, None), (901, ""), (902, "x" * 49), (903, "x" * 50), (None, base[0]), (904, base[0]), (904, base[1]), (904, base[0])]
    for i in range(250):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            b, a = rng.choice(base), rng.randrange(350)
            parts.append(b[a:a + rng.choice((30, 48, 49, 50, 51, 80, 200))] + rng.choice(("", "-", str(i))))
        rows.append((i, "".join(parts)))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as anchor", "2 as text_key").repartition(6)
    assert found(docs) == brute(rows)
    assert found(docs.limit(0)) == []
    cut = rp.with_texts_cut(docs)
    assert cut.columns == docs.columns and cut.where("text is not null").count() == len(rows)


def test_common_footer_is_sorted_in_bounded_blocks(spark, monkeypatch):
    rng = random.Random(5)  # texts made up for the test: one footer after different text
    footer = "".join(rng.choice("abcdefgh ") for _ in range(90))
    rows = [(i, "".join(rng.choice("xyz") for _ in range(60)) + footer + str(i)) for i in range(600)]
    rows += [(i, "z" * 40 + (footer + "".join(rng.choice("xy") for _ in range(9))) * 5) for i in (700, 701)]
    rng.shuffle(rows)
    monkeypatch.setattr(rp, "PART_ENTRIES", 40)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    blocks = rp._shared_entries(docs.selectExpr("*", "xxhash64(text) as text_key")).where("not copied").groupBy("anchor", "part").count()
    assert blocks.where("part > 0").count() > 10
    assert blocks.agg({"count": "max"}).first()[0] < 80
    assert found(docs) == brute(rows)


def test_real_corpus(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 400")
    assert found(docs) == brute([tuple(r) for r in docs.select("doc_id", "text").collect()])


def test_only_what_could_be_shared_is_sorted():
    rng = random.Random(3)  # stretches made up for the test: one anchor between different text
    def text(n):
        return bytes(rng.choice(b"abcdefgh") for _ in range(n))

    anchor, near, far = text(16), text(24), text(10)
    name = int(rp.tb.span_hashes(np.frombuffer(anchor, np.uint8), np.array([0]), np.array([16]))[0] >> np.uint64(24))
    # 24 equal bytes after the anchor make 40, too few for a run; ten more before it make 50
    stretches = [b"1" * 20 + anchor + near + b"1" * 9, b"2" * 20 + anchor + near + b"2" * 9,
                 b"3" * 9 + far + anchor + near + b"3" * 9, b"4" * 9 + far + anchor + near + b"4" * 9]
    first, end = rp._may_share(stretches, [name] * 4)
    assert (end - first)[:2].tolist() == [0, 0]
    for s, a, b in list(zip(stretches, first, end))[2:]:
        assert far + anchor + near in s[a:b] and b - a < 50 + 2 * rp.STEP
