"""Catalog refresh from several sources, film master and keyed tables, worked by hand."""

from __future__ import annotations

import datetime as dt
import os

from reelframe.plans.changes import catalog_size_by_day, catalog_upsert_current
from reelframe.plans.jobs import catalog_refresh_run, film_catalog_publish
from reelframe.plans.movies import film_master_publish
from reelframe.sources.tables import CATALOG_COLUMNS, TITLE_COLUMNS, read_keyed_table, write_keyed_table
from tests import oracle
from tests.tables import write_tables

REST = len(CATALOG_COLUMNS) - 2


def at(hour: int, day: int = 1) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


def title(show: str, name: str | None, kind: str = "Movie") -> tuple:
    return show, kind, name, *[None] * REST


def change(number: int, show: str, when: dt.datetime, name: str | None, kind: str | None = "Movie") -> tuple:
    op = "upsert" if name else "delete"
    return number, show, op, when, when, kind if name else None, name, *[None] * REST


def drop(number: int, name: str, when: dt.datetime, *records: str) -> tuple:
    lines = [",".join(TITLE_COLUMNS), *(r + "," * REST for r in records)]
    return number, "titles", f"drops/{name}.csv", when, "\n".join(lines)


def names(rows) -> set:
    return {(r.show_id, r.title) for r in rows.collect()}


def test_refresh_takes_the_latest_update_of_each_show(spark, tmp_path):
    # Made-up titles: each name says where it comes from.
    tables = {
        "titles": [title("a", "snapshot"), title("b", "snapshot"), title("c", "snapshot"), title("c", "other"), title("c", "other"), title("e", "snapshot")],
        "title_changes": [
            change(1, "a", at(5), "change"), change(1, "a", at(5), "change"), change(2, "b", at(7), None),
            change(3, "d", at(4), "early"), change(4, "f", at(6), "lower"), change(5, "f", at(6), "higher"),
        ],
        "catalog_files": [
            drop(1, "one", at(5), "a,Movie,file", "b,Movie,file", "d,Movie,file", ",Movie,nobody", "A,Movie,capital"),
            drop(2, "two", at(6), "e,Movie,first", "e,Movie,second"), drop(3, "three", at(6), "e,Movie,third"),
            drop(4, "one", at(9), "a,Movie,file", "b,Movie,file", "d,Movie,file", ",Movie,nobody", "A,Movie,capital"),
            (5, "titles", "drops/bad.csv", at(8), ",".join(TITLE_COLUMNS) + "\na,Movie"),
        ],
    }
    data = write_tables(spark, str(tmp_path / "data"), tables)
    out = str(tmp_path / "out")
    expected = {("a", "change"), ("c", "snapshot"), ("c", "other"), ("d", "file"), ("e", "third"), ("f", "higher"), ("A", "capital")}
    assert names(catalog_refresh_run(spark, data, out)) == expected
    assert spark.read.parquet(f"{out}/without_show_id").count() == 1 and spark.read.parquet(f"{out}/drops/quarantine").count() == 1

    def stored() -> dict:
        return {os.path.join(f, n): os.stat(os.path.join(f, n)).st_mtime_ns for f, _, ns in os.walk(f"{out}/current") for n in ns if n.startswith("part")}

    before = stored()
    assert names(catalog_refresh_run(spark, data, out)) == expected and stored() == before


def test_refresh_without_files_is_the_merged_feed(spark, sf0001, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    for name in ("titles", "title_changes"):
        (data / f"{name}.parquet").symlink_to(os.path.join(sf0001, f"{name}.parquet"))
    write_tables(spark, str(data), {"catalog_files": []})
    assert oracle.rows_of_spark(catalog_refresh_run(spark, str(data))) == oracle.rows_of_spark(catalog_upsert_current(spark, sf0001))


def test_files_of_a_keyed_table_follow_its_size_not_its_tasks(spark, tmp_path):
    rows = spark.range(0, 5000, 1, 20).selectExpr("id", "id % 7 AS value")
    write_keyed_table(rows, str(tmp_path / "table"), "id", buckets=8)
    assert len(list((tmp_path / "table").glob("bucket=*/*.parquet"))) == 8
    assert sorted(map(tuple, read_keyed_table(spark, str(tmp_path / "table")).collect())) == [(i, i % 7) for i in range(5000)]


def test_emptied_bucket_leaves_no_row_for_any_reader(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    write_tables(spark, data, {"titles": [title("a", "x"), title("b", "y")], "title_changes": []})
    assert names(catalog_upsert_current(spark, data, out)) == {("a", "x"), ("b", "y")}
    write_tables(spark, data, {"title_changes": [change(1, "a", at(1), None)]})
    assert names(catalog_upsert_current(spark, data, out)) == {("b", "y")}
    assert names(spark.read.parquet(f"{out}/current")) == {("b", "y")}


def test_size_by_day_counts_moves_and_quiet_days(spark, tmp_path):
    data = write_tables(spark, str(tmp_path), {
        "titles": [title("a", "x"), title("a", "x", "TV Show"), title("b", "y"), title("c", "z", "junk")],
        "title_changes": [
            change(1, "a", at(3), "x", "TV Show"), change(2, "b", at(1), None), change(3, "b", at(2), "y"), change(4, "d", at(23), "new"),
            change(5, "d", at(0, 4), None), change(6, "c", at(5, 4), "z"), change(6, "c", at(5, 4), "z"),
        ],
    })
    found = {(r.day.day, r.type): (r.n_titles, r.n_entered, r.n_left) for r in catalog_size_by_day(spark, data).collect()}
    assert found == {
        (1, "Movie"): (2, 1, 1), (1, "TV Show"): (1, 0, 0), (2, "Movie"): (2, 0, 0), (2, "TV Show"): (1, 0, 0),
        (3, "Movie"): (2, 0, 0), (3, "TV Show"): (1, 0, 0), (4, "Movie"): (2, 1, 1), (4, "TV Show"): (1, 0, 0),
    }
    write_tables(spark, data, {"title_changes": []})
    assert catalog_size_by_day(spark, data).count() == 0


def test_film_master_sets_aside_contradictory_ids(spark, tmp_path):
    genres = "[{'id': 1, 'name': 'Drama'}]"
    data = write_tables(spark, str(tmp_path / "data"), {"movies": [
        (1, "One", "2001-02-03", genres), (1, "One", "2001-02-03", genres), (2, "Two", "unknown", None), (2, "Two", "unknown", None),
        (3, "Three", None, None), (3, "three", None, None), (4, "Four", None, None), (4, "Four", "", None), (None, "Nobody", None, None),
    ]})
    out = str(tmp_path / "out")
    found = film_master_publish(spark, data, out)
    assert {(r.id, r.original_title, r.year, r.genres and r.genres[0].name) for r in found.collect()} == {(1, "One", 2001, "Drama"), (2, "Two", None, None)}
    assert found.count() == spark.read.parquet(f"{out}/master").count() == 2
    assert sorted(str(r.id) for r in spark.read.parquet(f"{out}/quarantine").collect()) == ["3", "3", "4", "4", "None"]


def test_films_get_their_one_clear_match(spark, tmp_path):
    def film(show: str, name: str | None, year: str | None, kind: str = "Movie") -> tuple:
        row = dict.fromkeys(TITLE_COLUMNS) | {"show_id": show, "type": kind, "title": name, "release_year": year}
        return tuple(row.values())

    data = write_tables(spark, str(tmp_path / "data"), {
        "titles": [film("a", " One ", "2001"), film("a", " One ", "2001"), film("b", "ONE", "2001"), film("c", "Two", "2002"), film("d", "Three", "2003"),
                   film("e", None, "2001"), film("f", "One", "2001", "TV Show"), film("g", "One", "2001")],
        "title_changes": [change(1, "g", at(1), None)],
        "movies": [(1, "one", "2001-05-06", "[]"), (1, "one", "2001-05-06", "[]"), (2, "Two", "2002", None), (3, "two ", "2002-01-01", None),
                   (4, "Three", "2003", None), (4, "three", "2003", None), (None, "Three", "2003", None)],
    })
    out = str(tmp_path / "out")
    found = film_catalog_publish(spark, data, out)
    assert sorted((r.show_id, r.n_matches, r.movie_id, str(r.release_date), r.genres) for r in found.collect()) == [
        ("a", 1, 1, "2001-05-06", []), ("b", 1, 1, "2001-05-06", []), ("c", 2, None, "None", None), ("d", 0, None, "None", None), ("e", 0, None, "None", None),
    ]
    assert [spark.read.parquet(f"{out}/{n}").count() for n in ("without_match", "matched", "with_several_matches")] == [2, 2, 1]
