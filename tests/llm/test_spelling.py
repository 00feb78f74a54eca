"""Spelling variants against edit distances of all pairs."""

from __future__ import annotations

import random

import pytest

from reelframe.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def words_of(letters: str, n: int, longest: int, seed: int) -> list[str]:
    chance = random.Random(seed)
    return sorted({"".join(chance.choices(letters, k=chance.randint(5, longest))) for _ in range(n)})


@pytest.mark.parametrize(("letters", "longest"), [("ab", 9), ("abcdé\U0001d4d0", 7), ("xyzß", 12)])
def test_both_ways_of_the_index_find_every_pair(letters, longest):
    words = words_of(letters, 300, longest, seed=longest)
    expected = {(a, b) for a in words for b in words if one_apart(a, b)}
    found = set()
    for turn in (1, -1):
        spelt = sorted(w[::turn] for w in words)
        for a, b in zip(*spelling.one_letter_apart(spelt, spelt), strict=True):
            found.add((spelt[a][::turn], spelt[b][::turn]))
    assert found == expected


@pytest.mark.parametrize("index_words", [20_000, 40])
def test_variants_equal_those_of_all_pairs(spark, monkeypatch, index_words):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)  # small indexes split the common halves
    chance = random.Random(5)
    counts = {w: chance.choice([3, 4, 6, 8, 20, 50]) for w in [*words_of("abc", 250, 8, seed=3), "w" * 3000, "w" * 2999]}
    found = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()}
    assert found.keys() == counts.keys()
    forms = {}
    for word, n in counts.items():
        near = [w for w in counts if one_apart(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        assert (found[word].n_near, found[word].form, found[word].form_n) == (len(near), forms[word], counts.get(forms[word]))
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n bigint")).count() == 0
