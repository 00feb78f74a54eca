"""Column recipes on small hand-built rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from reelframe.functions import (
    clean_numeric,
    leading_year,
    list_size,
    parse_genres,
    parse_long_date,
    split_list,
    substring_count,
    unit_quantity,
)


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"s {typ}")


def test_split_keeps_empty_and_untrimmed_pieces(spark):
    df = one_col(spark, ["a, b", ", a", "a, , b", "a,b", None, ""])
    got = [r[0] for r in df.select(split_list("s")).collect()]
    assert got == [["a", "b"], ["", "a"], ["a", "", "b"], ["a,b"], None, [""]]


def test_list_size_counts_empty_string_as_one_piece(spark):
    df = one_col(spark, ["a, b, c", ""])
    assert [r[0] for r in df.select(list_size("s")).collect()] == [3, 1]


def test_unit_quantity_tests_units_independently(spark):
    df = one_col(spark, ["90 min", "2 Seasons", "1 Season", "min", "Seasons", "45min", "n/a", None, "99999999999 min"])
    rows = df.select(unit_quantity("s", "min"), unit_quantity("s", "Season")).collect()
    assert [tuple(r) for r in rows] == [
        (90, None), (None, 2), (None, 1), (None, None), (None, None), (45, None), (None, None), (None, None), (None, None)
    ]


def test_long_date_trims_and_rejects_other_formats(spark):
    df = one_col(spark, ["March 3, 2020", " August 4, 2021", "2020-03-03", "not available", None])
    got = [r[0] for r in df.select(parse_long_date("s")).collect()]
    assert got == [dt.date(2020, 3, 3), dt.date(2021, 8, 4), None, None, None]


def test_leading_year(spark):
    df = one_col(spark, ["1995-10-30", "unknown", " 2003-05-05", "3/4/1999", "2011", None])
    assert [r[0] for r in df.select(leading_year("s")).collect()] == ["1995", "", "", "", "2011", None]


def test_substring_count_is_non_overlapping_double(spark):
    df = one_col(spark, ["[{'name': 'Tournament'}]", "namename", None])
    assert [r[0] for r in df.select(substring_count("s", "name")).collect()] == [2.0, 2.0, None]


def test_clean_numeric(spark):
    df = one_col(spark, ["2019", " 2019", "TV-MA", "", None, "19 min"])
    assert [r[0] for r in df.select(clean_numeric("s")).collect()] == [2019.0, 0.0, 0.0, 0.0, 0.0, 0.0]


def test_genre_parsing_strict_and_swapped(spark):
    # Made-up genre texts, some deliberately cut off or not valid lists.
    texts = [
        "[{'id': 1, 'name': 'Drama'}, {'id': 2, 'name': 'Comedy'}]",
        "[{'id': 5, 'name': \"Kids' Film\"}]",
        "[{'id': 3, 'name': None}]",
        "[{'id': 4, 'na",
        "[]",
        '[{"id": 6, "name": "War"}]',
        "{'id': 1, 'name': 'Drama'}",
        None,
    ]
    df = one_col(spark, texts)
    strict = [r[0] for r in df.select(F.transform(parse_genres("s"), lambda g: g["name"])).collect()]
    swapped = [r[0] for r in df.select(F.transform(parse_genres("s", swap_quotes=True), lambda g: g["name"])).collect()]
    assert strict == [["Drama", "Comedy"], ["Kids' Film"], None, None, [], ["War"], None, None]
    assert swapped == [["Drama", "Comedy"], None, None, None, [], ["War"], None, None]
