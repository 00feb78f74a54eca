"""Clustering with stored pivot distances against plain rounds over all centroids."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from reelframe.llm.centroids import cluster_vectors


def plain(rows: list[tuple[int, list[int]]], k: int, rounds: int):
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r))
    centroids = [r[1] for r in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in rows:
            members.setdefault(nearest(v)[1], []).append(v)
        for i, vs in members.items():
            centroids[i] = [sum(x) // len(vs) for x in zip(*vs, strict=True)]
    return sorted((name, nearest(v)[1], nearest(v)[0], centroids[nearest(v)[1]]) for name, v in rows)


def test_clusters_equal_those_of_plain_rounds(spark):
    chance = random.Random(1)
    rows = [(i, [chance.randint(-9, 9) + 30 * (i % 5) for _ in range(4)]) for i in range(400)]
    rows += [(1000 + i, [7, 7, 7, 7]) for i in range(200)] + [rows[3]] * 2  # many equal vectors, a repeated row
    found = cluster_vectors(spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>"), k=7, rounds=3, n_pivots=3)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, 7, 3)


def test_unusable_and_few_vectors(spark):
    rows = [(1, [1, 2]), (2, None), (None, [1, 1]), (3, [None, 1]), (4, [5, 1 << 40]), (5, [9, 9])]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    assert sorted((r.vec_id, r.distance) for r in cluster_vectors(table).collect()) == [(1, 0), (5, 0)]
    assert cluster_vectors(table.where("vec_id = 2")).count() == 0


def test_pivots_differ():
    from reelframe.llm.centroids import far_apart

    points = np.array([[0, 0], [1, 0], [100, 0], [0, 90]])
    assert far_apart(points, 3).tolist() == [[0, 0], [100, 0], [0, 90]]
