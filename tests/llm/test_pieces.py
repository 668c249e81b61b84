import random
import zlib

import numpy as np
import pytest
import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from bidframe.llm import pieces
from bidframe.llm.tokens import tokenizer_path


def test_ids_equal_the_library_and_decode_back(spark, sf001):
    path = tokenizer_path("piece_bpe_32k.model")
    plain, coder = sentencepiece.SentencePieceProcessor(model_file=path), pieces.PieceCoder(path)
    rng = random.Random(6)  # texts made up for the test
    texts = [None, "", " ", "a", "  a   b ", "x\ny\n", "日本語 \U0001f600 é", "▁a", "<s> </s> <0x0A>", "1 234", "a" * 70]
    texts += [r[0] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").limit(200).collect()]
    texts += ["".join(rng.choice("aeinrst h\n.É") for _ in range(60)) for _ in range(1500)]
    for text, found in zip(texts, coder.encode(texts), strict=True):
        ids = np.frombuffer(found, "<u4")
        assert ids.tolist() == plain.encode(text or ""), repr(text)[:90]
        assert coder.decode(ids) == plain.decode(ids.tolist())


def test_new_words_take_few_lookups():
    """Only pieces that a prefix can end with are tried, not every end of it."""
    coder = pieces.PieceCoder(tokenizer_path("piece_bpe_32k.model"))

    class Counted(dict):
        asked = 0

        def __contains__(self, key):
            Counted.asked += 1
            return super().__contains__(key)

    rng = random.Random(5)  # words made up for the test
    texts = [" ".join("".join(rng.choice("aeinrst") for _ in range(12)) for _ in range(2000)) for _ in range(2)]
    coder.encode(texts[:1])
    coder.ids = Counted(coder.ids)
    coder.encode(texts[1:])
    assert Counted.asked < 12 * 2000


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (1, "a b"), (None, "é")], "doc_id long, text string")
    rows = {(r["doc_id"], r["text_crc32"]) for r in pieces.encode_documents(docs).collect()}
    assert rows == {(1, 0), (1, zlib.crc32(b"a b")), (None, zlib.crc32("é".encode()))}
    assert pieces.encode_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("kept_bytes", [False, True])
def test_scored_pieces_equal_the_library(tmp_path, kept_bytes):
    """A model with made-up scores: the best sum of scores decides."""
    rng = random.Random(8)
    words = sorted({"".join(rng.choice("▁abcd") if not k else rng.choice("abcd") for k in range(rng.randint(1, 5))) for _ in range(150)} | set("▁abc"))
    model = ModelProto.FromString(sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model")).serialized_model_proto())
    del model.pieces[:]
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback, model.trainer_spec.vocab_size = TrainerSpec.UNIGRAM, kept_bytes, 0
    for piece, score, kind in [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), *[(f"<0x{b:02X}>", 0, 6) for b in range(256 * kept_bytes)],
                               *[(w, -rng.randrange(1, 4000) / 256, 1) for w in words]]:
        model.pieces.add(piece=piece, score=score, type=kind)
    path = tmp_path / "scored.model"
    path.write_bytes(model.SerializeToString())
    plain, coder = sentencepiece.SentencePieceProcessor(model_file=str(path)), pieces.PieceCoder(str(path))
    texts = ["", "xyz", "ab xx dcb é", *["".join(rng.choice("aabbccd x") for _ in range(30)) for _ in range(800)]]
    assert [np.frombuffer(i, "<u4").tolist() for i in coder.encode(texts)] == plain.encode(texts)


def test_memory_is_bounded_by_size(monkeypatch):
    """Texts without spaces are one long word each."""
    from bidframe.llm import tokens
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 1 << 20)
    encoder = tokens.WordEncoder(tokenizer_path("byte_bpe_50k.json"))
    for i in range(20):
        encoder.encode([chr(0x4E00 + 200 * i + k) * 300 for k in range(200)])
        assert sum(len(w) + len(v) for w, v in encoder.known.items()) < 3 << 20
