"""Groups of near copies against all pairs of full sets."""

import random

import pytest

from reelframe.llm.near_dedup import near_duplicates, shingles


def expected(rows, size):
    sets = [shingles(t or "", size) for _, t in rows]
    group = list(range(len(rows)))

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if rows[i][0] == rows[j][0] or both and 100 * both >= 80 * len(sets[i] | sets[j]):
                group[find(i)] = find(j)
    low = {}
    for i, (doc, _) in enumerate(rows):
        low[find(i)] = min(low.get(find(i), doc), doc)
    return sorted((doc, len(sets[i]), low[find(i)]) for i, (doc, _) in enumerate(rows))


@pytest.mark.parametrize("size", [2, 5])
def test_matches_all_pairs(spark, size):
    rnd = random.Random(size)
    vocabulary = [f"w{i}" for i in range(400)] + ["Été", "THE", "the"]
    texts = [" ".join(rnd.choices(vocabulary, k=rnd.choice([1, 2, 4, 60, 120]))) for _ in range(12)]
    rows = []
    for i in range(150):
        words = rnd.choice(texts).split()
        for _ in range(rnd.randrange(0, 1 + len(words) // 12)):
            words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
        rows.append((1000 - i, rnd.choice([" ", "\n"]).join(words)))
    rows += [(5, None), (4, ""), (3, " \n"), (2, "ONE word"), (1, "one WORD"), rows[3]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component_id int").repartition(4)
    got = near_duplicates(docs, size).collect()
    assert sorted(tuple(r) for r in got) == expected(rows, size)


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (7, "A b c"), (None, "x y"), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(docs, 2).collect())
    assert got == [(0, 0), (0, 0), (0, 7), (7, 7)]
    assert near_duplicates(docs.limit(0), 2).count() == 0


def test_ids_used_twice(spark):
    chance = random.Random(8)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [chance.choices(vocabulary, k=50) for _ in range(45)]
    rows = []
    for i in range(160):
        words = list(chance.choice(texts))
        for _ in range(chance.randrange(4)):
            words[chance.randrange(len(words))] = chance.choice(vocabulary)
        rows.append((i // 2 * 7 % 80, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in near_duplicates(docs, 2).collect()) == expected(rows, 2)
    named = near_duplicates(docs.selectExpr("concat('n', 1000 + doc_id) AS doc_id", "text"), 2).collect()
    assert sorted((int(r[0][1:]) - 1000, r[1], int(r[2][1:]) - 1000) for r in named) == expected(rows, 2)
