"""Components of long chains and mixed shapes, against a union-find."""

import random

from reelframe.operators.graph import connected_components, smallest_reachable


def test_long_chain_is_one_component(spark):
    chain = [(i, i + 1) for i in range(400)]
    random.Random(3).shuffle(chain)
    got = smallest_reachable(spark.createDataFrame(chain, "src long, dst long")).collect()
    assert len(got) == 401 and {r.component for r in got} == {0}


def test_random_graph_matches_union_find(spark):
    rnd = random.Random(5)
    pairs = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(200)] + [(7, 7), (None, 3), (4, None)]
    parent = {n: n for p in pairs if None not in p for n in p}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        if a is not None and b is not None:
            a, b = sorted((find(a), find(b)))
            parent[b] = a
    got = {r.node: r.component for r in smallest_reachable(spark.createDataFrame(pairs, "src long, dst long")).collect()}
    assert got == {n: find(n) for n in parent}


def test_chain_of_shared_keys(spark):
    rows = [(f"k{i}", f"n{j:04}") for i in range(300) for j in (i, i + 1)]
    got = connected_components(spark.createDataFrame(rows, "k string, name string"), "k", "name").collect()
    assert len(got) == 301 and {r.component for r in got} == {"n0000"}


def test_no_edges(spark):
    assert smallest_reachable(spark.createDataFrame([], "src long, dst long")).count() == 0
