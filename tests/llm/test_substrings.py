"""Repeated passages against a plain dictionary of windows."""

import random
from collections import Counter

import pytest

from reelframe.llm import substrings


def expected(rows, window):
    """Kept text by (id, text), from the definition."""
    docs = sorted({(i, t or "") for i, t in rows}, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    first, kept = {}, {}
    for n, (_, text) in enumerate(docs):
        words = text.split()
        for at in range(len(words) - window + 1):
            first.setdefault(tuple(words[at:at + window]), (n, at))
    for n, (i, text) in enumerate(docs):
        words = text.split()
        gone = {at + k for at in range(len(words) - window + 1) if first[tuple(words[at:at + window])] != (n, at) for k in range(window)}
        kept[i, text] = " ".join(w for at, w in enumerate(words) if at not in gone), len(words), len(gone)
    return kept


@pytest.mark.parametrize("window", [3, 5, 20])
def test_matches_definition(spark, window):
    rnd = random.Random(window)
    vocabulary = ["a", "bb", "ccc", "Überlänge", "averyveryverylongword", "x" * 40, "e."]
    passages = [" ".join(rnd.choices(vocabulary, k=rnd.randrange(1, 40))) for _ in range(12)]
    rows = [(i, rnd.choice([" ", "\n", " \t "]).join(rnd.choices(passages, k=rnd.randrange(0, 5)))) for i in range(60)]
    rows += [(60, rows[5][1]), rows[7], (61, None), (62, ""), (None, rows[9][1]), (63, "spam " * 300)]
    docs = spark.createDataFrame([(i, t, "k") for i, t in rows], "doc_id long, text string, kept_text string").repartition(5)
    got = substrings.without_repeats(docs, window).select("doc.doc_id", "doc.kept_text", substrings.F.col("kept_text").alias("new"), "n_words", "n_removed").collect()
    want = expected(rows, window)
    found = sorted((r.doc_id or -1, r.new, r.n_words, r.n_removed) for r in got)
    assert found == sorted((i or -1, *want[i, t or ""]) for i, t in rows)
    assert {r.kept_text for r in got} == {"k"}


def test_one_hash_for_all_words_is_noticed(spark, monkeypatch):
    """Different windows with equal hashes are told apart by their text."""
    plain = substrings.Words._hashes
    monkeypatch.setattr(substrings.Words, "_hashes", lambda self, seed: plain(self, seed) * (seed > 0))
    strings = [b"a b c", b"d e f", b"a b c"]
    places = substrings.np.array([(1, 0, 0, 3), (2, 0, 0, 3), (3, 0, 4, 3)], substrings._PLACE)
    assert substrings.repeated_windows(places, strings, 3).tolist() == [(3, 0, 4, 3)]


def test_a_common_line_does_not_choose_the_bucket(spark):
    """Windows around a shared line spread over buckets; those inside it stay together."""
    line = " ".join(f"line{i}" for i in range(8))
    rows = [(i, " ".join([f"a{i}-{j}" for j in range(15)] + [line] + [f"b{i}-{j}" for j in range(15)])) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    common = substrings.common_runs(substrings._ordered(docs, "doc_id", "text"), 5, 8)
    assert len(common) == 4
    texts = [text.encode() for _, text in rows]

    def fullest(common):
        words = Counter()
        for bucket, _, _, size, _ in substrings.super_kmers(texts, 20, 997, common):
            words[bucket] += size
        return max(words.values()) / sum(words.values())

    assert fullest(common) < 0.02 < 0.1 < fullest(common[:0])


def test_empty_table(spark):
    assert substrings.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
