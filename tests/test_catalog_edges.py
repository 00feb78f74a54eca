"""Hand-worked catalog cases: repeated names, NULLs, padded dates, junk types."""

import datetime as dt

import pytest

from reelframe.plans import catalog, changes, performers
from tests.tables import write_tables

# Made-up catalog rows for the test; s9 repeats s2 exactly.
TITLES = [
    ("s1", "Movie", "Alpha", "Dir A", "Ann, Bob, Cy", "France, Spain", "September 25, 2019", "2018", "R", "90 min", "Dramas, Comedies", "d"),
    ("s2", "Movie", "Beta", "Dir A", "Ann, Bob", "France", "January 1, 2020", "2018", "R", "120 min", "Dramas", "d"),
    ("s3", "TV Show", "Gamma", None, "Ann, Ann, Cy", "Japan", "March 3, 2020", "2020", "R", "2 Seasons", "Anime", "d"),
    ("s4", "TV Show", "Delta", None, None, None, " August 4, 2021", "2020", "R", "1 Season", "Anime", "d"),
    ("s5", "Movie", "Epsilon", None, "Dee", "Spain", None, "1999", "R", None, None, "d"),
    ("s6", "Junk", None, None, "Eve", "Italy", "not a date", "Drama", "R", "min", "Dramas", "d"),
    ("s7", "Movie", "Zeta", None, "Bob", "Peru, Chile", "May 9, 2021", "2021", "R", "75 min", "Comedies", "d"),
    ("s8", "Movie", "Eta", None, None, "Spain", "June 2, 2021", "2021", "R", "100 min", "Dramas", "d"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("edge")), {"titles": TITLES})


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_normalize_types(spark, folder):
    n = {r.show_id: r for r in catalog.catalog_normalize(spark, folder).collect()}
    assert n["s4"].date_added == dt.date(2021, 8, 4)
    assert n["s6"].date_added is None and n["s6"].duration_min is None
    assert n["s1"].listed_in == ["Dramas", "Comedies"] and n["s1"].duration_min == 90
    assert n["s3"].duration_season == 2 and n["s3"].duration_min is None


def test_top_countries(spark, folder):
    assert rows(catalog.top_countries_by_type(spark, folder)) == [
        ("Movie", "Chile", 1, 3), ("Movie", "France", 2, 2), ("Movie", "Peru", 1, 3),
        ("Movie", "Spain", 3, 1), ("TV Show", "Japan", 1, 1),
    ]


def test_actor_stats(spark, folder):
    assert rows(catalog.actor_stats(spark, folder)) == [
        ("Ann", 3, 2, 2, 3), ("Bob", 3, 3, 0, 2), ("Cy", 2, 1, 1, 3), ("Dee", 1, 1, 0, None),
    ]


def test_actor_pairs_multiply_repeats(spark, folder):
    assert rows(catalog.actor_pairs(spark, folder)) == [("Ann", "Bob", 2), ("Ann", "Cy", 3), ("Bob", "Cy", 1)]


def test_yearly_trend_and_average(spark, folder):
    got = rows(catalog.yearly_additions_trend(spark, folder))
    assert [(y, n) for y, n, _ in got] == [(2019, 1), (2020, 2), (2021, 3)]
    assert [round(t, 9) for _, _, t in got] == [1.0, 2.0, 3.0]
    assert catalog.avg_releases_per_year(spark, folder).collect()[0][0] == 2.0


def test_collaboration_edges_count_distinct_titles(spark, folder):
    assert rows(performers.actor_collaboration_edges(spark, folder)) == [
        ("Ann", "Bob", 2), ("Ann", "Cy", 2), ("Bob", "Cy", 1),
    ]
    comps = dict(rows(performers.actor_collaboration_components(spark, folder)))
    assert comps == {"Ann": "Ann", "Bob": "Ann", "Cy": "Ann", "Dee": "Dee", "Eve": "Eve"}


def test_upsert_current_keeps_distinct_snapshot_records(spark, tmp_path):
    # Made-up snapshot and changes: s1 changed twice (a late older change
    # arrives last), s2 deleted, s3 unchanged with a repeated row.
    titles = [TITLES[0], TITLES[1], TITLES[2], TITLES[2]]
    ts = dt.datetime
    cat = ("Movie", "New", None, None, None, None, None, None, None, None, None)
    feed = [
        (1, "s1", "upsert", ts(2026, 1, 2), ts(2026, 1, 2, 0, 1), *cat),
        (2, "s1", "upsert", ts(2026, 1, 1), ts(2026, 1, 5), "Movie", "Old", *cat[2:]),
        (3, "s2", "delete", ts(2026, 1, 3), ts(2026, 1, 3), *([None] * 11)),
        (3, "s2", "delete", ts(2026, 1, 3), ts(2026, 1, 3), *([None] * 11)),
    ]
    folder = write_tables(spark, str(tmp_path), {"titles": titles, "title_changes": feed})
    got = {r.show_id: r.title for r in changes.catalog_upsert_current(spark, folder).collect()}
    assert got == {"s1": "New", "s3": "Gamma"}
    late = rows(changes.out_of_order_changes(spark, folder))
    assert late == [(2, "s1", ts(2026, 1, 1), ts(2026, 1, 5), 1)]
    early = changes.catalog_snapshot_as_of(spark, folder, as_of="2026-01-02 00:00:30")
    assert [r.show_id for r in early.collect()] == []


def test_current_catalog_rewrites_in_place(spark, sf0001, tmp_path):
    out = str(tmp_path / "cur")
    first = sorted(tuple(r) for r in changes.catalog_upsert_current(spark, sf0001, output_dir=out).collect())
    again = sorted(tuple(r) for r in changes.catalog_upsert_current(spark, sf0001, output_dir=out).collect())
    assert first == again and len(first) > 0


def test_history_written_as_keyed_table(spark, sf0001, tmp_path):
    out = str(tmp_path / "hist")
    written = sorted(tuple(r) for r in changes.catalog_change_history(spark, sf0001, output_dir=out).collect())
    lazy = sorted(tuple(r) for r in changes.catalog_change_history(spark, sf0001).collect())
    assert written == lazy


def test_snapshot_as_of_mid_feed_matches_sql(spark, sf001):
    from tests import oracle

    cutoff = "2026-03-15 12:00:00"
    sql = f"""
    WITH c AS (SELECT DISTINCT * FROM title_changes WHERE ingested_at <= TIMESTAMPTZ '{cutoff}+00'),
    w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY changed_at DESC, change_id DESC)
                         AS rn FROM c) WHERE rn = 1)
    SELECT show_id, changed_at, type, title, director, "cast", country, date_added, release_year, rating,
           duration, listed_in, description FROM w WHERE op = 'upsert'
    """
    got = changes.catalog_snapshot_as_of(spark, sf001, as_of=cutoff)
    oracle.assert_same(got, oracle.duck(sf001), sql)
