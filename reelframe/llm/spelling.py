"""Groups of spelling variants: words one letter apart, found with FM-indexes.

If two words differ by one inserted, deleted or replaced letter, they agree in
the last half or in the first half of either.  So a word is sent to where words
with its last half are, and spelt backwards to where words with its first half
are.  An index of the suffixes there matches the half exactly from its end and
extends it letter by letter, allowing one error.  Together the two spellings
search both ways.

An index holds the ranks of all suffixes of its words, each closed by a
delimiter, and the letter before each suffix.  A pattern is an interval of
ranks, and putting a letter before it takes two look-ups.  All searches of an
index advance together, as arrays.

Halves that very many words share are split: each word lies in one part, and
searches visit all parts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.session import checkpoint_root

#: Words in an index, about.
INDEX_WORDS = 20_000


def _letters(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)


def _spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``sizes`` the numbers below it: (which size, number)."""
    which = np.repeat(np.arange(len(sizes)), sizes)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class WordIndex:
    """FM-index of distinct words, given in ascending order."""

    def __init__(self, words: list[str], alphabet: np.ndarray):
        sizes = np.array([len(w) for w in words]) + 1
        self.n_words, self.n_letters = len(words), len(alphabet)
        n = int(sizes.sum())
        ends = np.cumsum(sizes) - 1
        text = np.zeros(n, np.int64)  # 0 is the delimiter after each word
        inside = np.ones(n, bool)
        inside[ends] = False
        text[inside] = np.searchsorted(alphabet, _letters(words)) + 1

        # Ranks of suffixes by prefix doubling.  Delimiters rank by their word, so
        # that no comparison goes past one.
        rank = text + self.n_words
        rank[ends] = np.arange(self.n_words)
        reach = 1
        while True:
            after = np.concatenate([rank[reach:], np.zeros(min(reach, n), np.int64)])
            distinct, rank = np.unique(rank * (n + self.n_words + self.n_letters + 1) + after, return_inverse=True)
            if len(distinct) == n:
                break
            reach *= 2
        suffixes = np.argsort(rank)
        self.before = text[suffixes - 1]
        self.rows = n
        order = np.argsort(self.before, kind="stable")
        self.places = self.before[order] * n + order
        word_of = np.repeat(np.arange(self.n_words), sizes)
        #: The word that starts at each suffix with a delimiter before it.
        self.whole = word_of[suffixes[self.before == 0]]

    def extend(self, letters: np.ndarray | int, rows: np.ndarray) -> np.ndarray:
        """Where the bounds ``rows`` of an interval move when a letter is put before it."""
        return np.searchsorted(self.places, letters * self.rows + rows)


@dataclass
class _Searches:
    """Searches under way: number of the word, its letters left, and the interval."""

    word: np.ndarray
    left: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, rows: np.ndarray) -> _Searches:
        return _Searches(self.word[rows], self.left[rows], self.low[rows], self.high[rows])

    def with_letters(self, index: WordIndex, letters: np.ndarray, used: int) -> _Searches:
        moved = _Searches(self.word, self.left - used, index.extend(letters, self.low), index.extend(letters, self.high))
        return moved.take(moved.low < moved.high)


def _joined(parts: list[_Searches]) -> _Searches:
    return _Searches(*(np.concatenate([getattr(p, name) for p in parts]) for name in ("word", "left", "low", "high")))


def _any_letter(index: WordIndex, now: _Searches) -> tuple[np.ndarray, np.ndarray]:
    """(row, letter) for each letter that can be put before each search."""
    size = now.high - now.low
    few, many = np.flatnonzero(size <= index.n_letters), np.flatnonzero(size > index.n_letters)
    row, place = _spread(size[few])
    near = few[row] * (index.n_letters + 1) + index.before[now.low[few][row] + place]
    every = (many[:, None] * (index.n_letters + 1) + np.arange(1, index.n_letters + 1)).ravel()
    row, letter = np.divmod(np.unique(np.concatenate([near, every])), index.n_letters + 1)
    return row[letter > 0], letter[letter > 0]


def one_letter_apart(words: list[str], asked: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(number in ``asked``, number in ``words``) of words that share the last half
    of the one asked for, half its letters rounded down, and differ from it by one
    letter before that.  ``words`` are distinct and ascending."""
    alphabet = np.unique(_letters([*words, *asked]))
    index = WordIndex(words, alphabet)
    letters = np.searchsorted(alphabet, _letters(asked)) + 1
    sizes = np.array([len(w) for w in asked])
    starts = np.cumsum(sizes) - sizes

    exact = _Searches(np.arange(len(asked)), sizes, np.zeros(len(asked), np.int64), np.full(len(asked), index.n_words))
    erred = exact.take(np.array([], int))
    found = []
    while len(exact.word) or len(erred.word):
        done = erred.left == 0
        ready = erred.take(done)
        first, last = index.extend(0, ready.low), index.extend(0, ready.high)
        row, place = _spread(last - first)
        found.append((ready.word[row], index.whole[first[row] + place]))
        erred = erred.take(~done)
        erred = erred.with_letters(index, letters[starts[erred.word] + erred.left - 1], 1)

        split = exact.take(sizes[exact.word] - exact.left >= sizes[exact.word] // 2)
        row, letter = _any_letter(index, split)
        added = split.take(row).with_letters(index, letter, 0)
        own = np.where(split.left > 0, letters[np.minimum(starts[split.word] + split.left - 1, len(letters) - 1)], -1)
        other = (own[row] != letter) & (own[row] > 0)
        replaced = split.take(row[other]).with_letters(index, letter[other], 1)
        dropped = split.take(split.left > 0)
        dropped.left = dropped.left - 1
        erred = _joined([erred, added, replaced, dropped])

        exact = exact.take(exact.left > 0)
        exact = exact.with_letters(index, letters[starts[exact.word] + exact.left - 1], 1)
    asked_for, near = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.array([], int),) * 2
    pairs = np.unique(asked_for * len(words) + near)
    return pairs // max(len(words), 1), pairs % max(len(words), 1)


def _search(table: pa.Table) -> pa.Table:
    """Near words within one bucket of rows (backwards, asks, word, n)."""
    found: dict[str, list] = {"word": [], "near": [], "near_n": []}
    rows = table.select(["backwards", "asks", "word", "n"]).to_pylist()
    for backwards in (False, True):
        mine = [r for r in rows if r["backwards"] == backwards]
        counts = {r["word"]: r["n"] for r in mine if not r["asks"]}
        words, asked = sorted(counts), [r["word"] for r in mine if r["asks"]]
        if not words or not asked:
            continue
        turn = -1 if backwards else 1
        for a, b in zip(*(x.tolist() for x in one_letter_apart(words, asked)), strict=True):
            found["word"].append(asked[a][::turn])
            found["near"].append(words[b][::turn])
            found["near_n"].append(counts[words[b]])
    return pa.table({"word": pa.array(found["word"], pa.string()), "near": pa.array(found["near"], pa.string()), "near_n": pa.array(found["near_n"], pa.int64())})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n): each pair of different words of ``vocabulary`` (word, n)
    that differ by one inserted, deleted or replaced code point, both ways round.

    Words are distinct, not NULL and not empty.  The shorter they are, the more of them
    share a half; this is meant for words of some letters."""
    both = vocabulary.select("n", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"), "word").withColumn(
        "word", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word"))
    )
    size = F.char_length("word")

    # A word is near only to words that are at most one letter shorter or longer.
    halves = F.array_distinct(F.array(*(F.floor((size + i) / 2) for i in (-1, 0, 1))))
    texts = both.withColumn("half", F.explode(halves)).withColumn("half", F.right("word", "half"))
    asks = both.withColumn("half", F.right(F.col("word"), F.floor(size / 2)))

    # Few halves are this common: their number is below that of words / INDEX_WORDS.
    common = texts.groupBy("backwards", "half").agg(F.ceil(F.count(F.lit(1)) / INDEX_WORDS).cast("int").alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    texts = texts.join(F.broadcast(common), ["backwards", "half"], "left").withColumn("part", F.pmod(F.xxhash64("word"), parts).cast("int"))
    asks = asks.join(F.broadcast(common), ["backwards", "half"], "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    buckets = 1 + 4 * vocabulary.count() // INDEX_WORDS
    routed = texts.withColumn("asks", F.lit(False)).unionByName(asks.withColumn("asks", F.lit(True))).select(
        F.pmod(F.xxhash64("backwards", "half", "part"), F.lit(buckets)).alias("bucket"), "backwards", "asks", "word", "n"
    )
    found = routed.groupBy("bucket").applyInArrow(_search, "word string, near string, near_n bigint")
    return found.repartition("word").distinct()


def spelling_roots(forms: DataFrame) -> DataFrame:
    """(word, root) for each row of ``forms`` (word, form), whose forms lead to no
    cycle: the last word reached by going from word to form."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        # Each pass doubles the steps taken.
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()


def spelling_variants(vocabulary: DataFrame, times: int = 2) -> DataFrame:
    """One row per word of ``vocabulary`` (word, n): (word, n, n_near, form, form_n, root).

    A word's ``form`` is the commonest word one letter away, the first in
    code-point order among equally common ones, if it is at least ``times`` as
    common as the word (``times`` above 1); else NULL.  ``root`` is where the forms
    lead, the word itself if it has none.  ``n_near`` counts all words one letter
    away."""
    checkpoint_root(vocabulary.sparkSession)
    vocabulary = vocabulary.select("word", "n").checkpoint()
    best = near_words(vocabulary).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best")
    )
    strong = F.col("best.order") * -1 >= times * F.col("n")
    found = vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(strong, F.col("best.form")).alias("form"), F.when(strong, -F.col("best.order")).alias("form_n"),
    ).checkpoint()
    return found.join(spelling_roots(found.where("form IS NOT NULL")), "word", "left").withColumn("root", F.coalesce("root", "word"))
