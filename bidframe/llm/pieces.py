"""Encoding and decoding with a SentencePiece model, sharing the work between words that begin alike.

A normalised text falls into words, each marked by the space symbol before it,
and no piece crosses from one word into the next.  The distinct words of a
batch are sorted, which lays them out as a trie in depth-first order.  A forward
pass keeps, for each prefix of the current word, the last piece of the prefix's
best segmentation; the next word starts from their common prefix.  Which pieces a
prefix ends with follows from its last character and the longest end of the
prefix before it that some piece starts with.

If the model gives pieces scores, the best segmentation has the highest sum, and
the sums of all prefixes are kept too.  If it ranks merges, it is the one in
which every two neighbouring pieces stay apart when the merges are applied to
them alone; a prefix has exactly one such last piece.  The ids equal those of the
SentencePiece library.  Other kinds of model raise an error.

Defined results: null and empty texts have no pieces; characters the model does
not know become byte pieces, or the unknown id if it has none; rows with equal ids are encoded each by itself.
"""

from __future__ import annotations

import math
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from bidframe.llm.tokens import tokenizer_path, weight_of
from bidframe.sources.tables import read_table

SPACE = "▁"
MEMORY_BYTES = 1 << 27
UNKNOWN_PENALTY = 10.0  # an unknown character scores that much less than the least piece
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceCoder:
    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        kind = ModelProto.FromString(self.model.serialized_model_proto()).trainer_spec.model_type
        if kind not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM):
            raise ValueError("only models that rank merges or score pieces are supported")
        self.scored = kind == TrainerSpec.UNIGRAM
        every = range(self.model.get_piece_size())
        self.text = [self.model.id_to_piece(i) for i in every]
        self.ids = {self.text[i]: i for i in every if not (self.model.is_control(i) or self.model.is_byte(i) or self.model.is_unknown(i))}
        self.scores = {t: self.model.get_score(i) for t, i in self.ids.items()}
        self.bytes = {i: int(self.text[i][3:5], 16) for i in every if self.model.is_byte(i)}
        self.byte_ids = {b: i for i, b in self.bytes.items()}
        self.starts = {t[:k] for t in self.ids for k in range(len(t) + 1)}
        self.coded = {t: np.array([i], "<u4").tobytes() for t, i in self.ids.items()}
        self.shown = [chr(self.bytes[i]) if self.bytes.get(i, 128) < 128 else t for i, t in enumerate(self.text)]
        self.partial = np.array([self.bytes.get(i, 0) >= 128 for i in every])  # bytes that are only part of a character
        self._forget()
        self.unknown = min(self.scores.values()) - UNKNOWN_PENALTY

    def _forget(self) -> None:
        self.known: dict[str, bytes] = {}
        self.ends: dict[str, tuple[str, tuple[str, ...]]] = {}
        self.merges: dict[str, list[tuple[float, str, str]]] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.used = 0

    def _ending(self, text: str) -> tuple[str, tuple[str, ...]]:
        """The longest end of ``text`` that a piece starts with, and all pieces at its end, the longest first."""
        end = text
        while end not in self.starts:
            end = end[1:]
        found = self.ends[text] = end, tuple(end[k:] for k in range(len(end)) if end[k:] in self.ids)
        return found

    def _merged(self, piece: str) -> list[tuple[float, str, str]]:
        """Before each merge of the piece's characters and after the last: the next merge's rank, the first and the last part.

        Empty if the merges don't arrive at the piece itself.
        """
        steps = self.merges.get(piece)
        if steps is None:
            steps, parts = [], list(piece)
            while True:
                ranked = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
                rank, i = min(ranked, default=(math.inf, 0))
                steps.append((rank, parts[0], parts[-1]))
                if not ranked:
                    break
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.merges[piece] = steps = steps if len(parts) == 1 else []
        return steps

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces gives just these two again.

        Each piece's own merges keep their order; the two are joined if a merge across comes before the next of both.
        """
        before, after = self._merged(left), self._merged(right)
        if not before or not after:
            return False
        i = j = 0
        while True:
            (one, _, last), (two, first, _) = before[i], after[j]
            score = self.scores.get(last + first)
            across = math.inf if score is None else -score
            if one <= across and one <= two:  # of equal ranks, the leftmost merge is first
                if one == math.inf:
                    return True
                i += 1
            elif across <= two:
                return False
            else:
                j += 1

    def _learn(self, words: set[str]) -> None:
        last: list[str] = [""]  # last[i]: the final piece of the first i characters
        best: list[float] = [0.0]  # best[i]: the score of the best pieces for them, if pieces have scores
        opened: list[str] = [""]  # opened[i]: their longest end that a piece starts with
        ends, apart, coded = self.ends, self.apart, self.coded
        before = ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], best[shared + 1 :], opened[shared + 1 :]
            state = opened[shared]
            for end in range(shared + 1, len(word) + 1):
                choice = word[end - 1]
                state += choice
                state, pieces = ends.get(state) or self._ending(state)
                opened.append(state)
                if self.scored:
                    choice, score = self._best_last(choice, pieces, best)
                    last.append(choice)
                    best.append(score)
                    continue
                for piece in pieces:
                    start = end - len(piece)
                    if start:
                        pair = (last[start], piece)
                        fits = apart.get(pair)
                        if fits is None:
                            fits = apart[pair] = self._stay_apart(*pair)
                    else:
                        fits = self._merged(piece)
                    if fits:
                        choice = piece
                        break
                last.append(choice)
            found, end = [], len(word)
            while end:
                piece = last[end]
                found.append(coded.get(piece) or self._unknown(piece, found))
                end -= len(piece)
            found.reverse()
            self.known[word] = ids = b"".join(found)
            self.used += weight_of(word, ids)
            before = word

    def _unknown(self, character: str, after: list[bytes]) -> bytes:
        """The ids of a character that no piece has; ``after`` holds those of what follows it, the nearest last."""
        if self.byte_ids:
            return np.array([self.byte_ids[b] for b in character.encode()], "<u4").tobytes()
        unknown = np.array([self.model.unk_id()], "<u4").tobytes()
        return b"" if after and after[-1] in (b"", unknown) else unknown  # neighbours count as one

    def _best_last(self, character: str, pieces: tuple[str, ...], best: list[float]) -> tuple[str, float]:
        """The last of the best pieces up to a character, and the score of all; the longest among equals."""
        choice, most = character, best[-1] + self.unknown if character not in self.ids else -math.inf
        for piece in pieces:
            if (score := best[-len(piece)] + self.scores[piece]) > most:
                choice, most = piece, score
        return choice, most

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids as little-endian unsigned 32-bit bytes."""
        if self.used + 200 * (len(self.apart) + len(self.ends)) + 1000 * len(self.merges) > MEMORY_BYTES:
            self._forget()
        cuts = [_WORDS.findall(self.model.normalize(t)) if t else [] for t in texts]
        self._learn({w for cut in cuts for w in cut if w not in self.known})
        return [b"".join(map(self.known.__getitem__, cut)) for cut in cuts]

    def decode(self, ids: np.ndarray) -> str:
        """The normalised text, without the space the model puts in front."""
        if not self.partial[ids].any():
            return "".join(map(self.shown.__getitem__, ids.tolist())).replace(SPACE, " ").removeprefix(" ")
        out, raw = [], bytearray()
        for i in ids.tolist():
            if i in self.bytes:
                raw.append(self.bytes[i])
                continue
            if raw:
                out.append(raw.decode("utf-8", "replace"))
                raw.clear()
            out.append(self.text[i])
        out.append(raw.decode("utf-8", "replace"))
        return "".join(out).replace(SPACE, " ").removeprefix(" ")


@lru_cache(maxsize=1)
def piece_coder(path: str) -> PieceCoder:
    return PieceCoder(path)


def encode_documents(docs: DataFrame, model: str = "piece_bpe_32k.model", folder: str | None = None) -> DataFrame:
    """Per document ``doc_id``, ``n_tokens``, ``ids_crc32`` (of the ids as 32-bit integers) and the ``text_crc32`` of the decoded text."""

    def encode(batches):
        coder = piece_coder(tokenizer_path(model, folder))
        for b in batches:
            for lo in range(0, b.num_rows, 500):
                part = b.slice(lo, 500)
                ids = coder.encode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array([zlib.crc32(i) for i in ids], pa.int64()),
                    pa.array([zlib.crc32(coder.decode(np.frombuffer(i, "<u4")).encode()) for i in ids], pa.int64())],
                    names=["doc_id", "n_tokens", "ids_crc32", "text_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, n_tokens long, ids_crc32 long, text_crc32 long")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes all documents and decodes them again."""
    return encode_documents(read_table(spark, data_dir, "documents"))
