"""Token ids of whole texts from a tokenizer file, with every distinct word encoded once per worker.

Both supported kinds of tokenizer split a text before merging pieces.  Texts are
therefore cut at places where every such split has a boundary, whatever stands
around them, and a memory of bounded size maps each part to its ids:

* before a space that a visible character follows,
* before a line's end after a visible character, and after it if the next line starts with one,
* between a letter and one of ``.,;:!?$``.

Cutting and looking up run on arrays over many texts at once.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

MEMORY_BYTES = 1 << 27
BATCH_CHARACTERS = 1 << 22


def weight_of(word: str, ids: bytes) -> int:
    """About the bytes that a remembered word takes."""
    return 200 + 4 * len(word) + len(ids)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """``name`` in ``folder``, which defaults to the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _marks(*characters: int) -> np.ndarray:
    return np.isin(np.arange(256), characters)


_VISIBLE = _marks(*range(0x21, 0x7F), 0xC3)  # 0xC3 leads the letters from À to ÿ
_LETTER = _marks(*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_CLOSING = _marks(*b".,;:!?$")
_ACCENTED = _marks(*(set(range(0x80, 0xC0)) - {0x97, 0xB7}))  # after 0xC3; the two left out are × and ÷


def _cuts(data: np.ndarray) -> np.ndarray:
    """Marks the bytes at which a part starts; ``data`` starts and ends with a zero byte."""
    accented = np.zeros(len(data), bool)
    accented[1:] = _ACCENTED[data[1:]] & (data[:-1] == 0xC3)
    seen, letter = _VISIBLE[data], _LETTER[data] | accented
    cut = np.zeros(len(data), bool)
    cut[1:-1] = ((data[1:-1] == 32) & seen[2:]) | (_CLOSING[data[1:-1]] & letter[:-2])
    line = 1 + np.flatnonzero((data[1:-1] == 10) & ((seen & (data != 0xC3)) | accented)[:-2])
    cut[line] = True
    cut[line[seen[line + 1]] + 1] = True
    return cut


class WordEncoder:
    """Ids as little-endian unsigned 32-bit bytes; the same as encoding each text in one call without special tokens added."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.opening, self.closing = np.zeros((2, max(vocabulary.values()) + 1), bool)
        for token, i in vocabulary.items():
            self.opening[i], self.closing[i] = token.startswith("Ġ"), token.endswith("</w>")
        self.known: dict[str, bytes] = {}
        self.used = 0

    def _ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ids = [e.ids for e in found]
        return np.fromiter(chain.from_iterable(ids), "<u4"), np.fromiter(map(len, ids), np.int64, len(ids))

    def _ids_of_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of a space and letters, which take less time together: their ids tell where each one ends."""
        lines = ["".join(words[k : k + 500]) for k in range(0, len(words), 500)]
        ids, _ = self._ids(lines)
        ends = np.flatnonzero(self.closing[ids]) + 1 if self.closing.any() else np.append(np.flatnonzero(self.opening[ids])[1:], len(ids))
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else self._ids(words)

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if w[0] == " " and w[1:].isalpha()]
        others = [w for w in words if w[0] != " " or not w[1:].isalpha()]
        for part, encode in ((plain, self._ids_of_plain), (others, self._ids)):
            if not part:
                continue
            ids, sizes = encode(part)
            raw, ends = ids.tobytes(), (4 * np.cumsum(sizes)).tolist()
            self.known.update(zip(part, map(raw.__getitem__, map(slice, [0, *ends], ends)), strict=True))
            self.used += sum(weight_of(w, self.known[w]) for w in part)

    def _encode(self, texts: list[str]) -> list[bytes]:
        if self.used > MEMORY_BYTES:
            self.known, self.used = {}, 0
        raw = [t.encode() for t in texts]
        data = np.frombuffer(b"\0" + b"\0".join(raw) + b"\0", np.uint8)
        between = np.cumsum([0, *(len(r) + 1 for r in raw)])
        cut = _cuts(data)
        cut[between], cut[between[:-1] + 1] = True, True
        starts = np.flatnonzero(cut)
        buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
        parts = pa.Array.from_buffers(pa.large_string(), len(starts), buffers).dictionary_encode()
        words = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in words if w not in self.known]
        if new:
            self._learn(new)
        found = [self.known[w] for w in words]
        lengths, which = np.fromiter(map(len, found), np.int64, len(found)) // 4, parts.indices.to_numpy()
        sizes = lengths[which]
        borders = np.searchsorted(starts, between)
        sizes[borders] = 0
        ends = np.cumsum(sizes)
        places = np.repeat((np.cumsum(lengths) - lengths)[which] - ends + sizes, sizes) + np.arange(ends[-1])
        ids, at = np.frombuffer(b"".join(found), "<u4")[places], ends[borders].tolist()
        return [ids[a:b].tobytes() for a, b in pairwise(at)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        out: list[bytes] = []
        waiting, size = [], 0
        for text in texts:
            waiting.append(text or "")
            size += len(waiting[-1])
            if size >= BATCH_CHARACTERS:
                out += self._encode(waiting)
                waiting, size = [], 0
        return out + self._encode(waiting) if waiting else out


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process and file, kept between tasks."""
    return WordEncoder(path)
