"""Similar items against all pairs, and influence against a dense solution."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from reelframe.operators.influence import node_influence
from reelframe.operators.neighbours import Part
from reelframe.operators.similar import _best_by_tags, most_similar


@pytest.mark.parametrize(("frequent", "most_combined"), [(200, 10), (4, 10), (4, 3), (0, 10)])
def test_similar_items_equal_those_of_all_pairs(spark, frequent, most_combined):
    chance = random.Random(4)
    items = {}
    for i in range(90):
        members = set(chance.sample([f"m{j}" for j in range(40)], chance.randint(0, 3)))
        members |= {"everywhere"} if i % 3 == 0 else {"often"} if i % 7 == 0 else set()
        items[f"i{i:03}"] = (members, set(chance.sample("abcdef", chance.choice([0, 1, 2, 3, 6]))))
    expected = set()
    for a, (members, tags) in items.items():
        others = [(-len(members & m), -len(tags & t), b) for b, (m, t) in items.items() if b != a and members & m]
        expected |= {(a, rank, b, -m, -t) for rank, (m, t, b) in enumerate(sorted(others)[:5], start=1)}
    tables = [spark.createDataFrame([(i, x) for i, parts in items.items() for x in parts[n]], f"item string, {name} string") for n, name in enumerate(["member", "tag"])]
    assert {tuple(r) for r in most_similar(*tables, frequent=frequent, most_combined=most_combined).collect()} == expected


@pytest.mark.parametrize("damping", [0.85, 0.5])
def test_influence_equals_a_dense_solution(spark, damping):
    chance = random.Random(6)
    edges = {(a, b): chance.randint(1, 9) for a in range(40) for b in range(a + 1, 40) if b % 10 == 0 or chance.random() < 0.03}
    edges[100, 101] = 3  # a pair of its own
    names = sorted({x for pair in edges for x in pair})
    weights = np.zeros((len(names), len(names)))
    for (a, b), w in edges.items():
        i, j = names.index(a), names.index(b)
        weights[i, j] = weights[j, i] = w
    exact = np.linalg.solve(np.eye(len(names)) - damping * weights / weights.sum(axis=0), np.full(len(names), (1 - damping) / len(names)))
    table = spark.createDataFrame([(a, b, w) for (a, b), w in edges.items()], "src int, dst int, weight long")
    found = {r.node: r.influence for r in node_influence(table, damping).collect()}
    assert [found[n] for n in names] == pytest.approx(exact.tolist(), rel=1e-4)
    assert node_influence(table.limit(0)).count() == 0


def test_items_of_one_member_are_ranked_without_pairing_them():
    # 20,000 items of one member have 200 million pairs; every other one has a tag.
    n = 20_000
    lists = [[0, 65] if i % 2 else [0] for i in range(n)]
    found = _best_by_tags(2, pa.table({"key": [7] * n, "item": list(range(n)), "lists": pa.array(lists, pa.list_(pa.int64()))}))
    assert found.num_rows == 2 * n
    assert found.slice(2 * 100, 4).to_pylist() == [
        {"item": 100, "other": 0, "n_tags": 0}, {"item": 100, "other": 1, "n_tags": 0},
        {"item": 101, "other": 1, "n_tags": 1}, {"item": 101, "other": 3, "n_tags": 1},
    ]


def test_a_node_tells_each_part_once():
    near = [[j for j in range(60) if j != i] for i in range(0, 60, 3)]
    lists = pa.table({"node": list(range(0, 60, 3)), "parts": [3] * 20, "near": near, "weight": [[1.0] * 59] * 20})
    told = Part(lists).tell(x=np.arange(20.0)).to_pylist()
    assert len(told) == 20 * 3 and sum(r["home"] for r in told) == 20
    assert {(r["node"], r["x"]) for r in told if r["part"] == 2} == {(3 * i, float(i)) for i in range(20)}
