"""People directory, summary cube and served history on small tables worked by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from reelframe.plans.catalog import catalog_summary_cube
from reelframe.plans.changes import catalog_served_history, served_history
from reelframe.plans.performers import people_directory_publish
from reelframe.sources.tables import CATALOG_COLUMNS, CHANGES_SCHEMA, TITLE_COLUMNS
from tests.tables import write_tables


def title(show: str, **given: str) -> tuple:
    return tuple((dict.fromkeys(TITLE_COLUMNS) | {"show_id": show} | given).values())


def change(number: int, show: str, changed: int, arrived: int, op: str = "upsert") -> tuple:
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    text = f"version {number}" if op == "upsert" else None
    return number, show, op, start + dt.timedelta(minutes=changed), start + dt.timedelta(minutes=arrived), *[text] * len(CATALOG_COLUMNS)


def test_people_are_joined_across_spellings_and_credits(spark, tmp_path):
    # Made-up names.
    rows = [
        title("a", cast="Ana Lund, ana  lund, Bo", director="ANA LUND", release_year="2001"),
        title("b", cast="ana  lund, , Bo ", director=None, release_year="1999"),
        title("b", cast="ana  lund, , Bo ", director=None, release_year="1999"),
        title("c", cast=None, director="Bo, Jr", release_year="20011"),
        title("d", cast=" ", director="Éva", release_year="TV-MA"), title("e", cast="Eva", director="éva"),
    ]
    data, out = write_tables(spark, str(tmp_path / "data"), {"titles": rows}), str(tmp_path / "out")
    found = {r.person: tuple(r)[1:] for r in people_directory_publish(spark, data, out).collect()}
    assert found == {
        "ana lund": ("ana  lund", 3, 2, 1, 2, 1999, 2001), "bo": ("Bo", 2, 2, 0, 2, 1999, 2001),
        "bo, jr": ("Bo, Jr", 1, 0, 1, 1, None, None), "éva": ("Éva", 2, 0, 2, 2, None, None), "eva": ("Eva", 1, 1, 0, 1, None, None),
    }
    write_tables(spark, data, {"titles": []})
    assert people_directory_publish(spark, data, out).count() == 0


def test_cube_needs_one_record_with_all_values(spark, tmp_path):
    data = write_tables(spark, str(tmp_path), {"titles": [
        title("a", type="Movie", country="X, Y, X", listed_in="D", release_year="1999"),
        title("a", type="Movie", country="X, Y, X", listed_in="D", release_year="1999"),
        # Two records of one show: Z never goes with D.
        title("b", type="Movie", country="X", listed_in="D"), title("b", type="Movie", country="Z", listed_in="", release_year="1990"),
        title("c", type="TV Show"), title("d", type="movie", country="X"),
    ]})
    found = {tuple(r)[:4]: r.n_titles for r in catalog_summary_cube(spark, data).collect()}
    assert found[None, None, None, None] == 3 and found["Movie", None, None, None] == 2 and found["TV Show", None, None, None] == 1
    assert found[None, "X", "D", None] == 2 and found["Movie", "Y", "D", 1990] == 1 and found[None, None, None, 1990] == 2
    assert found[None, "Z", "", 1990] == 1 and (None, "Z", "D", None) not in found and ("movie", None, None, None) not in found
    write_tables(spark, data, {"titles": []})
    assert catalog_summary_cube(spark, data).count() == 0


def test_served_history_shows_what_was_visible(spark, tmp_path):
    rows = [
        change(1, "a", 10, 20), change(2, "a", 5, 30), change(3, "a", 15, 200, "delete"), change(3, "a", 15, 200, "delete"),
        # Both arrive at once: only the newer one is ever seen.
        change(4, "a", 40, 300), change(5, "a", 40, 300), change(6, "b", 1, 2),
    ]
    data = write_tables(spark, str(tmp_path / "data"), {"title_changes": rows})
    out = str(tmp_path / "out")
    start = dt.datetime(2026, 1, 1)
    found = {r.change_id: (r.op, (r.visible_from - start).seconds // 60, r.visible_to and (r.visible_to - start).seconds // 60, r.title)
             for r in catalog_served_history(spark, data, out).collect()}
    assert found == {1: ("upsert", 20, 200, "version 1"), 3: ("delete", 200, 300, None), 5: ("upsert", 300, None, "version 5"), 6: ("upsert", 2, None, "version 6")}
    assert spark.read.parquet(f"{out}/served").count() == 4


def test_served_history_at_every_instant(spark):
    made = random.Random(5)
    rows = [change(n, made.choice("aaab"), at := made.randrange(60), at + made.choice([0, 1, 2, 50])) for n in range(120)]
    found = served_history(spark.createDataFrame(rows + rows[:30], CHANGES_SCHEMA), bucket_seconds=600).collect()
    start = dt.datetime(2026, 1, 1)
    for minute, show in itertools.product(range(112), "ab"):
        now = start + dt.timedelta(minutes=minute)
        arrived = [(r[3], r[0]) for r in rows if r[1] == show and r[4].replace(tzinfo=None) <= now]
        seen = [r.change_id for r in found if r.show_id == show and r.visible_from <= now and (r.visible_to is None or now < r.visible_to)]
        assert seen == ([max(arrived)[1]] if arrived else [])
