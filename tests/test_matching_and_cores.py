"""Near titles, last events, core levels and month ranges against plain versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from reelframe.operators import graph
from reelframe.operators.asof import with_last_event
from reelframe.operators.graph import core_levels
from reelframe.operators.near_text import near_texts
from reelframe.plans.catalog import distinct_actors_by_month_range
from reelframe.plans.jobs import catalog_delivery_audit
from reelframe.sources.tables import TITLE_COLUMNS
from tests import oracle
from tests.test_refresh_and_master import at, change, drop, title
from tests.tables import write_tables


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("n", [2, 3, 5])
def test_near_texts_equal_those_of_all_pairs(spark, n):
    chance = random.Random(n)
    stems = ["".join(chance.choices("abé ", k=chance.randint(0, 24))) for _ in range(12)]

    def misspelt() -> str:
        text = list(chance.choice(stems))
        for _ in range(chance.randint(0, 6)):
            at = chance.randint(0, len(text))
            text[at:at + chance.randint(0, 1)] = chance.choice(["", "a", "b", "\U0001d4d0"])
        return "".join(text)

    left, right = ([(chance.choice("xy"), misspelt()) for _ in range(90)] for _ in range(2))
    expected = {(g, a, b, distance(a, b)) for g, a in left for h, b in right if g == h and distance(a, b) * n <= max(len(a), len(b))}
    tables = [spark.createDataFrame([*rows, ("x", None), (None, "a")], "g string, text string") for rows in (left, right)]
    assert {tuple(r) for r in near_texts(*tables, "g", n).collect()} == expected


def test_tables_of_pieces_are_never_broadcast(spark, capsys):
    texts = spark.createDataFrame([("x", "a short title"), ("x", "a shorter title")], "g string, text string")
    near_texts(texts, texts, "g").explain()
    plan = capsys.readouterr().out
    assert any("SortMergeJoin" in line and "piece" in line for line in plan.splitlines())


def test_last_events_equal_a_plain_search(spark):
    chance = random.Random(3)
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

    def moments(n: int) -> list[tuple]:
        return [(i, chance.choice("aaaabc"), start + dt.timedelta(hours=chance.randint(0, 200))) for i in range(n)]

    events, asked = moments(150), moments(150)
    expected = {i: max(((t, e) for e, k, t in events if k == key and t <= when), default=(None, None))[1] for i, key, when in asked}
    tables = [spark.createDataFrame(rows, schema) for rows, schema in [(asked, "i int, k string, at timestamp"), (events + events[:9], "e int, k string, t timestamp")]]
    assert {r.i: r.e for r in with_last_event(*tables, "k", "at", "e", "t").collect()} == expected


def test_core_levels_equal_those_of_peeling(spark):
    chance = random.Random(9)
    edges = {(a, b) for a in range(60) for b in range(a + 1, 60) if chance.random() < (0.5 if b < 14 else 0.05) or a == 0}
    near = {n: {a + b - n for a, b in edges if n in (a, b)} for n in range(60)}
    expected, level = {}, 0
    while near:
        node = min(near, key=lambda n: len(near[n]))
        level = max(level, len(near[node]))
        expected[node] = level
        for other in near.pop(node):
            near[other].discard(node)
    table = spark.createDataFrame(list(edges), "src int, dst int")
    assert {r.node: r.core for r in core_levels(table).collect()} == expected
    assert core_levels(table.limit(0)).count() == 0


def test_core_levels_of_a_long_chain_take_few_passes(spark, monkeypatch):
    passes, plain = [], graph.told_next
    monkeypatch.setattr(graph, "told_next", lambda *a: passes.append(1) or plain(*a))
    chain = spark.range(400).selectExpr("id AS src", "id + 1 AS dst")
    assert {r.core for r in core_levels(chain).collect()} == {1}
    assert len(passes) <= 3


def test_month_ranges_are_close_to_exact_counts(spark, sf001, tmp_path):
    found = {(r.first_month, r.last_month): r.approx_actors for r in distinct_actors_by_month_range(spark, sf001, str(tmp_path / "out")).collect()}
    exact = oracle.duck(sf001).execute("""
        WITH t AS (SELECT CAST(date_trunc('month', try_strptime(trim(date_added), '%B %d, %Y')) AS DATE) AS m, "cast" FROM titles WHERE type IN ('Movie', 'TV Show')),
        months AS (SELECT DISTINCT m FROM t WHERE m IS NOT NULL), a AS (SELECT DISTINCT m, unnest(string_split("cast", ', ')) AS actor FROM t)
        SELECT x.m, y.m, count(DISTINCT actor) FROM months x JOIN months y ON x.m <= y.m LEFT JOIN a ON a.m BETWEEN x.m AND y.m GROUP BY 1, 2""").fetchall()
    assert found.keys() == {(a, b) for a, b, _ in exact}
    assert all(abs(found[a, b] - n) <= 0.05 * n for a, b, n in exact)


def test_delivered_records_are_compared_with_the_catalog_of_their_time(spark, tmp_path):
    # Made-up titles, and files delivered at 5 and 9 o'clock.
    data = write_tables(spark, str(tmp_path), {
        "titles": [title("a", "x"), title("a", "y"), title("b", "x")],
        "title_changes": [change(1, "b", at(5), "z"), change(2, "b", at(8), None), change(3, "c", at(7), "late"), change(3, "c", at(7), "late")],
        "catalog_files": [
            drop(1, "one", at(5), "a,Movie,y", "a,Movie,w", "b,Movie,z", "c,Movie,late", ",Movie,nobody"),
            drop(2, "two", at(9), "b,Movie,z", "c,Movie,late", "c,TV Show,late"), drop(3, "one", at(9), "a,Movie,y", "a,Movie,w", "b,Movie,z", "c,Movie,late", ",Movie,nobody"),
        ],
    })
    assert len(TITLE_COLUMNS) == 12
    found = {(r.path[6:9], r.record_no): (r.show_id, r.change_id, r.status) for r in catalog_delivery_audit(spark, data).collect()}
    assert found == {
        ("one", 1): ("a", None, "same"), ("one", 2): ("a", None, "changed"), ("one", 3): ("b", 1, "same"), ("one", 4): ("c", None, "new"),
        ("two", 1): ("b", 2, "deleted"), ("two", 2): ("c", 3, "same"), ("two", 3): ("c", 3, "changed"),
    }
