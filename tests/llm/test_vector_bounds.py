"""Approximated vectors bound their scores, also beyond the last cell."""

from __future__ import annotations

import numpy as np

from reelframe.llm.vector_search import approximated, best_in_block


def test_best_scores_with_outliers_equal_those_of_all_vectors():
    chance = np.random.default_rng(2)
    vectors = chance.integers(-900, 900, (300, 6))
    vectors[::40] *= 3000  # far beyond the cells
    queries = chance.integers(-900, 900, (9, 6))
    ids = chance.permutation(300)
    found = list(best_in_block(np.arange(9), queries, ids, vectors, *approximated(vectors), 4))
    for query in range(9):
        scores = sorted((-int(vectors[i] @ queries[query]), int(ids[i])) for i in range(300) if ids[i] != query)[:4]
        assert [(n, s) for q, n, s in found if q == query] == [(n, -s) for s, n in scores]


def test_only_close_vectors_are_read():
    vectors = np.arange(4000).reshape(1000, 4)
    cells, away = approximated(vectors)
    hidden = vectors.copy()
    hidden[:900] = 10**9  # would win if they were read
    found = list(best_in_block(np.array([-1]), np.ones((1, 4), int), np.arange(1000), hidden, cells, away, 3))
    assert [n for _, n, _ in found] == [999, 998, 997]
