"""Groups spelling variants: finds, for every word, the far more frequent word that is one letter away.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  That letter lies in the first or in the second half of a word, so
the near word has the other half unchanged, at its beginning or at its end.
The search matches this half exactly and goes on across the other half,
allowing one error.  It runs on the ranks of all sorted word suffixes: letters
are put before a suffix one at a time, and each step turns the interval of
ranks that start with the present string into that of the longer one.  Words
are indexed in both directions, since one search reads on to the right and the
other to the left.

Spark deals the vocabulary over buckets by (direction, length, half), so a
word meets all words that can have its half.  A bucket holds about
``BUCKET_WORDS`` words whatever the size of the vocabulary; only different
words count, so a frequent word weighs no more than a rare one.

Defined results: null words are left out; a word without near words, or whose
near words are not frequent enough, has no form and is its own root; an empty
table gives an empty one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidframe.session import cut_lineage

LEAST_LENGTH, LEAST_COUNT, TIMES_MORE = 5, 3, 2
BUCKET_WORDS = 20_000
SEARCHED_AT_ONCE = 20_000
WORD = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class SuffixRanks(NamedTuple):
    """``before[i, c]`` counts the suffixes of rank below i that follow letter c; those that start with c begin at ``first[c]``.

    Letter 0 ends every word.  Going on with it gives the range of words that equal the string.
    """

    first: np.ndarray
    before: np.ndarray

    def step(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.first[letter] + self.before[low, letter], self.first[letter] + self.before[high, letter]


def flat(words: list[str], alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words as letter numbers, each followed by a 0, and where each word starts."""
    points = np.frombuffer(("\0".join(words) + "\0").encode("utf-32-le"), np.uint32)
    letters = np.searchsorted(alphabet, points)
    return letters, np.concatenate([[0], np.flatnonzero(letters == 0)[:-1] + 1])


def suffix_ranks(letters: np.ndarray, size: int) -> SuffixRanks:
    """Indexes sorted different words, given as ``flat`` returns them.

    Suffixes end with their word.  Equal ones keep the order of their words,
    which a letter put before them does not change.
    """
    n = len(letters)
    ends = np.flatnonzero(letters == 0)
    left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(n)
    rank, width = letters.astype(np.int64), 1
    while width <= left.max():
        after = np.where(left >= width, rank[np.minimum(np.arange(n) + width, n - 1)], 0)
        rank = np.unique(rank * (n + size) + after, return_inverse=True)[1]
        width *= 2
    order = np.argsort(rank, kind="stable")
    before = np.zeros((n + 1, size), np.int32)
    before[np.arange(1, n + 1), letters[order - 1]] = 1
    np.cumsum(before, axis=0, out=before)
    return SuffixRanks(np.concatenate([[0], np.cumsum(np.bincount(letters, minlength=size))[:-1]]), before)


def with_one_error(index: SuffixRanks, letters: np.ndarray, starts: np.ndarray, exact: np.ndarray,
                   words: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (pattern, indexed word) that differ by one letter after the first ``exact`` ones of the pattern.

    The index holds the words read backwards.  An inserted or deleted letter
    beside an equal one is taken as the last of them, so no pair is found twice.
    """
    right, wrong = np.arange(len(starts)), np.zeros(0, np.int64)
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), words)
    at, wrong_low, wrong_high = wrong, wrong, wrong
    pairs, place = [], 0
    while len(right) or len(wrong):
        own = letters[starts[right] + place]
        free = np.flatnonzero(exact[right] <= place)
        follows = index.before[high[free]] > index.before[low[free]]
        follows[:, 0] = False
        of, letter = np.nonzero(follows & (np.arange(follows.shape[1]) != own[free, None]))
        of = free[of]
        new_low, new_high = index.step(letter, low[of], high[of])
        swap = own[of] > 0
        drop = free[own[free] > 0]
        drop = drop[letters[starts[right[drop]] + place + 1] != own[drop]]
        wrong = np.concatenate([wrong, right[of], right[of[swap]], right[drop]])
        at = np.concatenate([at, np.full(len(of), place), np.full(swap.sum() + len(drop), place + 1)])
        wrong_low = np.concatenate([wrong_low, new_low, new_low[swap], low[drop]])
        wrong_high = np.concatenate([wrong_high, new_high, new_high[swap], high[drop]])

        letter = letters[starts[wrong] + at]
        wrong_low, wrong_high = index.step(letter, wrong_low, wrong_high)
        some = wrong_high > wrong_low
        whole = some & (letter == 0)
        pairs.append((wrong[whole], wrong_low[whole]))
        some &= letter > 0
        wrong, at, wrong_low, wrong_high = wrong[some], at[some] + 1, wrong_low[some], wrong_high[some]

        low, high = index.step(own, low, high)
        some = (own > 0) & (high > low)
        right, low, high = right[some], low[some], high[some]
        place += 1
    return np.concatenate([p for p, _ in pairs]), np.concatenate([w for _, w in pairs])


def near_in_bucket(rows: pa.Table) -> pa.Table:
    """Near words of a bucket's ``asks`` words; odd buckets match the end of a word exactly, even ones its beginning."""
    backwards = rows["bucket"][0].as_py() % 2
    turned = sorted((w if backwards else w[::-1], w, n, a) for w, n, a in
                    zip(rows["word"].to_pylist(), rows["n"].to_pylist(), rows["asks"].to_pylist(), strict=True))
    words = np.array([r[1] for r in turned], object)
    counts = np.array([r[2] for r in turned])
    asking = np.array([r[3] for r in turned])
    alphabet = np.unique(np.frombuffer(("\0" + "".join(words)).encode("utf-32-le"), np.uint32))
    index = suffix_ranks(flat([r[0] for r in turned], alphabet)[0], len(alphabet))
    letters, starts = flat([r[0][::-1] for r in turned], alphabet)
    lengths = np.diff(starts, append=len(letters)) - 1
    exact = lengths - lengths // 2 if backwards else lengths // 2
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    asked = np.flatnonzero(asking)
    for k in range(0, len(asked), SEARCHED_AT_ONCE):
        part = asked[k : k + SEARCHED_AT_ONCE]
        pattern, word = with_one_error(index, letters, starts[part], exact[part], len(words))
        found.append((part[pattern], word))
    word, near = (np.concatenate(side) for side in zip(*found, strict=True))
    return pa.table({"word": pa.array(words[word], pa.string()), "near": pa.array(words[near], pa.string()),
                     "near_n": pa.array(counts[near], pa.int64()), "by_end": pa.array(np.full(len(word), bool(backwards)))})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All ordered pairs ``word``, ``near`` (with ``near_n``) of a checkpointed table of different words and their ``n``."""
    buckets = vocabulary.count() * 6 // BUCKET_WORDS + 1
    length = F.char_length("word")

    def bucket(side: int, length: Column) -> Column:
        part = F.right("word", length - F.floor(length / 2)) if side else F.left("word", F.floor(length / 2))
        return F.pmod(F.xxhash64(length, part), F.lit(buckets)) * 2 + side

    sides = [vocabulary.select("word", "n", bucket(side, length).alias("home"), F.explode(F.array_distinct(F.array(
        *[bucket(side, length + more) for more in (-1, 0, 1)]))).alias("bucket")) for side in (0, 1)]
    dealt = sides[0].unionByName(sides[1]).select("bucket", "word", "n", (F.col("bucket") == F.col("home")).alias("asks"))
    pairs = dealt.groupBy("bucket").applyInArrow(near_in_bucket, "word string, near string, near_n long, by_end boolean")
    found_by_both = F.col("by_end") & F.startswith("near", F.left("word", F.floor(length / 2)))
    return pairs.where(~found_by_both).drop("by_end")


def word_forms(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
               times_more: int = TIMES_MORE) -> DataFrame:
    """Gives each different ``word`` its occurrences ``n``, near words ``n_near``, ``form``, its ``form_n`` and its ``root``.

    The form is the near word that occurs most often, the least in code-point
    order among equals, if it occurs ``times_more`` times as often as the word.
    The root is where the forms of forms end.  ``words`` has one row per
    occurrence; shorter and rarer words take no part.
    """
    vocabulary = cut_lineage(words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
                             .where(F.col("n") >= least_count))
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    enough = -F.col("best.less") >= times_more * F.col("n")
    forms = cut_lineage(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.near")).alias("form"),
        F.when(enough, -F.col("best.less")).alias("form_n")))
    return forms.join(roots(forms.where("form is not null").select("word", F.col("form").alias("root"))), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def roots(steps: DataFrame) -> DataFrame:
    """Follows ``word`` to ``root`` until no root leads on; each pass doubles the steps taken."""
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        steps = cut_lineage(steps.join(onward, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")))
        if steps.where("_moved").isEmpty():
            return steps.drop("_moved")
        steps = steps.drop("_moved")


def words_of(docs: DataFrame) -> DataFrame:
    """One row ``doc_id``, ``word`` per run of Latin letters in ``text``, with A to Z in lower case."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(WORD), F.lit(0))).alias("word"))
