import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from bidframe.llm import packing
from bidframe.llm.tokens import WordEncoder, tokenizer_path

# Texts made up for the test.
ODD = ["", " ", "a", "a b", " a  b   c ", "a\n b", "a \nb", "a\n\n  b\t c \n", "end \n", "end\n ", "x's y'll 'd", "ÀÉ  é日本 語　x\xa0 y", "a<|endoftext|> b",
       "1 23  456", "!!!  ??", "\n\n\n", "tab\t\tx  ", "Σας ΟΔΟΣ", "é ́x"]


# Places where texts are cut before they are encoded, and some that only look like them; made up for the test.
BORDERS = ["a×. b÷! é? É.'s a.'s x,'ll", "a.  b \xa0c", "e.\u0301 e\n\u0301x", "\0", "a\0b", "İa ǅ. \x85b", "one.\nTwo,\n\n three"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cuts_leave_the_ids_as_they_are(name):
    rng = random.Random(7)
    texts = BORDERS + ["".join(rng.choice("a b\n\t '1.Éé×,$\xa0\u3000日s\0|<\x85") for _ in range(30)) for _ in range(5000)]
    plain = Tokenizer.from_file(tokenizer_path(name))
    for text, found in zip(texts, WordEncoder(tokenizer_path(name)).encode(texts), strict=True):
        assert np.frombuffer(found, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_a_word_is_encoded_once_whatever_follows_it():
    encoder = WordEncoder(tokenizer_path("byte_bpe_50k.json"))
    encoder.encode(["a word. a word, a word! a word\na word"])
    assert sorted(w for w in encoder.known if "word" in w) == [" word"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_encoding_each_text_at_once(name, spark, sf001):
    texts = ODD + [r[0] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").limit(150).collect()]
    rng = random.Random(1)
    texts += ["".join(rng.choice("a b\n\t '1.É") for _ in range(30)) for _ in range(2000)]
    plain = Tokenizer.from_file(tokenizer_path(name))
    for text, found in zip(texts, WordEncoder(tokenizer_path(name)).encode(texts), strict=True):
        assert np.frombuffer(found, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text[:80])


def test_pieces_are_whole_and_sequences_gapless(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(5000, None), (5001, ""), (None, "a b"), (5001, "x")], "doc_id long, text string"))
    rows = packing.pack_documents(docs).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        documents[r["doc_id"]].append(r)
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 1024
    assert len(documents) == 1003
    total = sum(r["length"] for r in rows)
    assert len(sequences) <= 1.02 * total / 1024 + 1
    encoder = WordEncoder(tokenizer_path("byte_bpe_50k.json"))
    for r in docs.where("doc_id < 200").collect():
        ids = encoder.encode([r["text"]])[0] + (2).to_bytes(4, "little")
        parts = sorted(documents[r["doc_id"]], key=lambda p: p["piece"])
        assert sum(p["length"] for p in parts) == len(ids) // 4 and all(p["length"] == 1024 for p in parts[1:])
        assert [p["ids_crc32"] for p in parts] == [zlib.crc32(ids[4 * p["start"]:4 * (p["start"] + p["length"])]) for p in parts]


def test_rounds_join_what_single_tasks_left(spark, monkeypatch):
    monkeypatch.setattr(packing, "ITEMS_PER_TASK", 40)
    rng = random.Random(2)
    items = [(i, rng.choice((30, 400, 500, 600))) for i in range(1000)]
    placed = packing.pack(spark.createDataFrame(items, "item_id long, length int")).collect()
    used = defaultdict(int)
    for r in placed:
        used[r["sequence_id"]] += dict(items)[r["item_id"]]
    assert len(placed) == 1000 and max(used.values()) <= 1024
    assert len(used) <= 1.1 * len(packing.best_fit(sorted((n for _, n in items), reverse=True), 1024)[2])
    assert packing.pack(spark.createDataFrame([], "item_id long, length int")).count() == 0
