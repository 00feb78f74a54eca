"""CSV drops: the tokenizer on odd text, and the Spark ingest compared with
Python's csv module over the delivered files."""

import csv
import datetime as dt
import io
import os

import pyarrow.parquet as pq
import pytest

from reelframe.plans import files
from reelframe.sources.csv_drops import split_records
from reelframe.sources.tables import MOVIE_COLUMNS, TITLE_COLUMNS
from tests.tables import write_tables


def test_split_records_quotes_crlf_blank_and_unclosed():
    # Made-up CSV text for the test; the last record is deliberately left
    # with an unclosed quote.
    body = 'k,v,w\r\n1,"say ""hi"", ok",5\r\n\r\n2,"two\nlines",6\n3,,7\n4,"open,8\n9,9,9'
    got = list(split_records(body))
    assert got == [
        (["k", "v", "w"], False),
        (["1", 'say "hi", ok', "5"], False),
        (["2", "two\nlines", "6"], False),
        (["3", "", "7"], False),
        (["4", "open,8\n9,9,9"], True),
    ]


def _python_csv(body):
    recs, unclosed = [], False
    reader = csv.reader(io.StringIO(body, newline=""), strict=True)
    try:
        for r in reader:
            recs.append(r)
    except csv.Error:
        unclosed = True
    return [r for r in recs if r != []], unclosed


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_ingest_and_rejects_match_python_csv(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    f = pq.read_table(os.path.join(folder, "catalog_files.parquet")).to_pandas().sort_values(["delivered_at", "file_id"])
    seen, valid, rejects = set(), {}, {}
    for r in f.itertuples():
        if (r.path, r.body) in seen:
            continue
        seen.add((r.path, r.body))
        recs, unclosed = _python_csv(r.body)
        header, data = recs[0], recs[1:]
        cols = TITLE_COLUMNS if r.feed == "titles" else MOVIE_COLUMNS
        if not all(c in header for c in cols):
            rejects[(r.path, 0)] = "bad_header"
            continue
        for i, x in enumerate(data, start=1):
            if len(x) != len(header):
                rejects[(r.path, i)] = "field_count"
            elif r.feed == "titles":
                valid[(r.path, i)] = tuple((x[header.index(c)] or None) for c in cols)
        if unclosed:
            rejects[(r.path, len(data) + 1)] = "unclosed_quote"
    got = {(x.path, x.record_no): tuple(x[c] for c in TITLE_COLUMNS) for x in files.catalog_csv_ingest(spark, folder).collect()}
    got_rejects = {(x.path, x.record_no): x.reason for x in files.catalog_file_rejects(spark, folder).collect()}
    assert got == valid
    assert got_rejects == rejects


def test_redelivery_bad_header_and_movie_ids(spark, tmp_path):
    ts = dt.datetime(2026, 1, 1)
    # Made-up file drops for the test: one file delivered twice, a record
    # missing fields and a file whose header lacks expected columns.
    good = "id,original_title,release_date,genres,source_note\n1,A,2000-01-01,[],x\n+2,B,,\"[{'id': 1, 'name': 'Drama'}]\",y\nx3,C,2001,[],z\n4,D\n"
    bad = "id,title\n1,A\n"
    rows = [
        (1, "movies", "drops/m1.csv", ts, good),
        (2, "movies", "drops/m1.csv", ts + dt.timedelta(days=1), good),
        (3, "movies", "drops/m2.csv", ts, bad),
    ]
    folder = write_tables(spark, str(tmp_path), {"catalog_files": rows})
    got = sorted(tuple(r) for r in files.movie_csv_ingest(spark, folder).collect())
    assert got == [
        ("drops/m1.csv", 1, 1, "A", "2000-01-01", "[]"),
        ("drops/m1.csv", 2, 2, "B", None, "[{'id': 1, 'name': 'Drama'}]"),
        ("drops/m1.csv", 3, None, "C", "2001", "[]"),
    ]
    rej = sorted(tuple(r) for r in files.catalog_file_rejects(spark, folder).collect())
    assert rej == [("drops/m1.csv", "movies", 4, "field_count", 2), ("drops/m2.csv", "movies", 0, "bad_header", 2)]
    summary = sorted(tuple(r) for r in files.file_drop_summary(spark, folder).collect())
    assert summary == [
        ("movies", dt.date(2026, 1, 1), 2, 0, 3, 2),
        ("movies", dt.date(2026, 1, 2), 1, 1, 0, 0),
    ]


def test_ingest_rerun_adds_nothing_and_new_files_are_picked_up(spark, sf001, tmp_path):
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(sf001, "catalog_files.parquet"))
    early = table.slice(0, table.num_rows // 2)
    data = tmp_path / "data"
    (data / "catalog_files.parquet").mkdir(parents=True)
    pq.write_table(early, str(data / "catalog_files.parquet" / "a.parquet"))
    out = str(tmp_path / "out")
    first = files.catalog_csv_ingest(spark, str(data), output_dir=out).count()
    assert files.catalog_csv_ingest(spark, str(data), output_dir=out).count() == first
    pq.write_table(table, str(data / "catalog_files.parquet" / "b.parquet"))
    everything = files.catalog_csv_ingest(spark, str(data), output_dir=out)
    assert sorted(tuple(r) for r in everything.collect()) == sorted(
        tuple(r) for r in files.catalog_csv_ingest(spark, sf001).collect()
    )


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_drop_summary_matches_python_csv(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    f = pq.read_table(os.path.join(folder, "catalog_files.parquet")).to_pandas().sort_values(["delivered_at", "file_id"])
    want, seen = {}, set()
    for r in f.itertuples():
        day = r.delivered_at.tz_convert("UTC").date() if r.delivered_at.tzinfo else r.delivered_at.date()
        entry = want.setdefault((r.feed, day), [0, 0, 0, 0])
        entry[0] += 1
        if (r.path, r.body) in seen:
            entry[1] += 1
            continue
        seen.add((r.path, r.body))
        recs, unclosed = _python_csv(r.body)
        header, data = recs[0], recs[1:]
        cols = TITLE_COLUMNS if r.feed == "titles" else MOVIE_COLUMNS
        if not all(c in header for c in cols):
            entry[3] += 1
            continue
        ok = sum(1 for x in data if len(x) == len(header))
        entry[2] += ok
        entry[3] += len(data) - ok + (1 if unclosed else 0)
    got = {(r.feed, r.day): [r.n_files, r.n_redelivered, r.n_records, r.n_rejects]
           for r in files.file_drop_summary(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_first_deliveries_by_join_and_broadcast(spark, broadcast_rows):
    from reelframe.sources.csv_drops import first_deliveries

    # Made-up deliveries; the last two rows are one row stored twice.
    t = [dt.datetime(2026, 1, day) for day in (1, 2, 3)]
    rows = [
        (1, "titles", "a", t[1], "x"), (2, "titles", "a", t[0], "x"), (3, "titles", "a", t[0], "x"),
        (4, "titles", "b", t[2], "x"), (5, "titles", "a", t[2], None), (6, "titles", "a", t[1], None),
        (7, "titles", "c", t[0], ""), (7, "titles", "c", t[0], ""),
    ]
    df = spark.createDataFrame(rows, "file_id long, feed string, path string, delivered_at timestamp, body string")
    marked = first_deliveries(df, broadcast_rows)
    got = sorted((r.file_id, r.redelivered) for r in marked.collect())
    assert got == [(1, True), (2, False), (3, True), (4, False), (5, True), (6, False), (7, False), (7, False)]
