"""Ranks that spread over links, compared with a dense solution."""

import numpy as np
import pytest

from reelframe.llm.url_filter import propagate


@pytest.mark.parametrize("seed", [1, 2])
def test_ranks_are_within_the_stated_error(spark, seed):
    # A made-up graph; hosts 20 to 24 have no links of their own.
    rng = np.random.default_rng(seed)
    n, damping, error = 25, 0.85, 1e-3
    weights = rng.integers(1, 9, (n, n)) * (rng.random((n, n)) < 0.15)
    np.fill_diagonal(weights, 0)
    weights[20:] = 0
    starts = {"trust": rng.integers(0, 5, n), "distrust": rng.integers(0, 2, n) * 1000}
    edges = [(k, str(i), str(j), int(weights[i, j])) for k in starts for i, j in zip(*np.nonzero(weights), strict=True)]
    seeds = [(k, str(i), int(x)) for k, row in starts.items() for i, x in enumerate(row)]
    found = propagate(
        spark.createDataFrame(edges, "kind string, src string, dst string, weight long"),
        spark.createDataFrame(seeds, "kind string, host string, seed long"), damping, error,
    ).collect()

    shares = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    for kind, start in starts.items():
        exact = np.linalg.solve(np.eye(n) - damping * shares.T, (1 - damping) * start)
        rank, arrived = np.zeros(n), np.zeros(n)
        for r in found:
            if r.kind == kind:
                rank[int(r.host)], arrived[int(r.host)] = r.rank, r.arrived
        assert np.abs(exact - rank).sum() <= error * start.sum()
        assert np.allclose(rank - arrived, (1 - damping) * start)


def test_no_seeds_or_no_links(spark):
    edges = spark.createDataFrame([("trust", "a", "b", 1)], "kind string, src string, dst string, weight long")
    seeds = spark.createDataFrame([("trust", "a", 10)], "kind string, host string, seed long")
    assert propagate(edges, seeds.limit(0)).count() == 0
    assert [(r.host, round(r.rank, 6), r.arrived) for r in propagate(edges.limit(0), seeds).collect()] == [("a", 1.5, 0.0)]
