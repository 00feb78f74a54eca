"""Damaged CSV and genre text, all of it made up for these tests."""

import datetime as dt

from reelframe.functions.genres import parse_genres
from reelframe.plans import changes
from reelframe.sources.csv_drops import split_records
from reelframe.sources.tables import CATALOG_COLUMNS


def test_open_quote_after_doubled_quotes():
    assert list(split_records('a,b\n1,"She said ""hi"" and th')) == [(["a", "b"], False), (["1", 'She said ""hi"" and th'], True)]


def test_carriage_return_in_quotes_and_quoted_empty_line():
    assert list(split_records('a\r\n"x\r"\r\n""\r\n\r\n"y"\r\n')) == [([v], False) for v in ("a", "x\r", "", "y")]


def test_genre_text_must_be_whole_records(spark):
    good = {"[]": [], "[{'id': 1, 'name': \"Kids' TV\"}]": ["Kids' TV"], '[{"id": 1, "name": "A"}, {"id": 2, "name": "B"}]': ["A", "B"]}
    bad = ["[{'id': 'x', 'name': 'Drama'}]", "[{'id': 1}]", "[{'id': 1, 'name': 'A'}] x]", "[{'id': 1, 'name': 5}]", "[{'id': 1, 'na", "[1]"]
    rows = spark.createDataFrame([(t,) for t in [*good, *bad]], "t string")
    got = {r.t: r.names for r in rows.select("t", parse_genres("t")["name"].alias("names")).collect()}
    assert got == good | dict.fromkeys(bad)


def test_second_upsert_sees_deletes_and_new_snapshot(spark, tmp_path):
    def write(titles, feed):
        folder = tmp_path / f"in{len(list(tmp_path.iterdir()))}"
        blank = [None] * (len(CATALOG_COLUMNS) - 2)
        text = ", ".join(f"`{c}` string" for c in CATALOG_COLUMNS)
        spark.createDataFrame([(s, "Movie", t, *blank) for s, t in titles], f"show_id string, {text}").write.parquet(f"{folder}/titles.parquet")
        at = dt.datetime(2026, 1, 1)
        spark.createDataFrame(
            [(i, s, op, at, at, *[None] * len(CATALOG_COLUMNS)) for i, (s, op) in enumerate(feed)],
            f"change_id long, show_id string, op string, changed_at timestamp, ingested_at timestamp, {text}",
        ).write.parquet(f"{folder}/title_changes.parquet")
        return str(folder)

    out = str(tmp_path / "out")
    first = changes.catalog_upsert_current(spark, write([("s1", "One"), ("s2", "Two")], []), output_dir=out)
    assert {(r.show_id, r.title) for r in first.collect()} == {("s1", "One"), ("s2", "Two")}
    second = changes.catalog_upsert_current(spark, write([("s1", "One"), ("s2", "Two new"), ("s3", "Three")], [("s1", "delete")]), output_dir=out)
    assert {(r.show_id, r.title) for r in second.collect()} == {("s2", "Two new"), ("s3", "Three")}
