"""End-to-end jobs write what the single queries return."""

import os

from reelframe.plans import catalog, changes, files, jobs, movies
from reelframe.session import list_names, write_text
from tests import oracle


def test_catalog_job_writes_each_analysis(spark, sf0001, tmp_path):
    out = str(tmp_path / "cat")
    normalized = jobs.catalog_analysis_run(spark, sf0001, output_dir=out)
    assert oracle.rows_of_spark(normalized) == oracle.rows_of_spark(catalog.catalog_normalize(spark, sf0001))
    written = spark.read.parquet(os.path.join(out, "actor_stats"))
    assert oracle.rows_of_spark(written) == oracle.rows_of_spark(catalog.actor_stats(spark, sf0001))
    assert set(os.listdir(out)) >= {"top_countries_by_type", "actor_pairs", "yearly_additions_trend",
                                    "avg_releases_per_year", "cluster_contents"}


def test_movie_job_writes_each_analysis(spark, sf0001, tmp_path):
    out = str(tmp_path / "mov")
    years = jobs.movie_analysis_run(spark, sf0001, output_dir=out)
    assert oracle.rows_of_spark(years) == oracle.rows_of_spark(movies.release_year_extract(spark, sf0001))
    written = spark.read.parquet(os.path.join(out, "top_genre_per_decade"))
    assert oracle.rows_of_spark(written) == oracle.rows_of_spark(movies.top_genre_per_decade(spark, sf0001))


def test_incremental_merge_equals_one_shot_and_reruns_cleanly(spark, sf0001, tmp_path):
    out = str(tmp_path / "inc")
    got = jobs.catalog_incremental_merge(spark, sf0001, output_dir=out)
    want = changes.catalog_upsert_current(spark, sf0001)
    assert oracle.rows_of_spark(got) == oracle.rows_of_spark(want)
    days = len(list_names(spark, os.path.join(out, "_done")))
    again = jobs.catalog_incremental_merge(spark, sf0001, output_dir=out)
    assert len(list_names(spark, os.path.join(out, "_done"))) == days
    assert oracle.rows_of_spark(again) == oracle.rows_of_spark(want)


def test_jobs_refuse_folders_they_did_not_create(spark, sf0001, tmp_path):
    import pytest

    foreign = tmp_path / "foreign"
    foreign.mkdir()
    (foreign / "keep.txt").write_text("not ours")
    with pytest.raises(FileExistsError):
        jobs.catalog_analysis_run(spark, sf0001, output_dir=str(foreign))
    assert (foreign / "keep.txt").read_text() == "not ours"


def test_incremental_merge_resumes_with_new_days(spark, sf001, tmp_path):
    import shutil

    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    feed = pq.read_table(os.path.join(sf001, "title_changes.parquet"))
    import datetime as dt

    import pyarrow as pa

    boundary = pa.scalar(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), type=feed["ingested_at"].type)
    cut = pc.less(feed["ingested_at"], boundary)
    data = tmp_path / "data"
    (data / "title_changes.parquet").mkdir(parents=True)
    shutil.copy(os.path.join(sf001, "titles.parquet"), data / "titles.parquet")
    pq.write_table(feed.filter(cut), str(data / "title_changes.parquet" / "early.parquet"))
    out = str(tmp_path / "inc")
    jobs.catalog_incremental_merge(spark, str(data), output_dir=out)
    early_days = set(list_names(spark, os.path.join(out, "_done")))
    pq.write_table(feed.filter(pc.invert(cut)), str(data / "title_changes.parquet" / "late.parquet"))
    got = jobs.catalog_incremental_merge(spark, str(data), output_dir=out)
    assert early_days < set(list_names(spark, os.path.join(out, "_done")))
    assert oracle.rows_of_spark(got) == oracle.rows_of_spark(changes.catalog_upsert_current(spark, sf001))


def test_incremental_merge_continues_with_the_first_unfinished_day(spark, sf0001, tmp_path, monkeypatch):
    import pytest

    out = str(tmp_path / "inc")
    finished = []

    def stop_at_the_fourth_day(session, path, text):
        if len(finished) == 3:
            raise RuntimeError("stopped")
        write_text(session, path, text)
        if "_done" in path:
            finished.append(os.path.basename(path))

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "write_text", stop_at_the_fourth_day)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.catalog_incremental_merge(spark, sf0001, output_dir=out)
    assert finished == sorted(finished, key=lambda name: int(name.split(".")[0]))
    runs = os.listdir(os.path.join(out, "log"))
    got = jobs.catalog_incremental_merge(spark, sf0001, output_dir=out)
    # The days were reduced before the stop, so none is reduced again.
    assert os.listdir(os.path.join(out, "log")) == runs and set(finished) < set(os.listdir(os.path.join(out, "_done")))
    assert oracle.rows_of_spark(got) == oracle.rows_of_spark(changes.catalog_upsert_current(spark, sf0001))


def test_jobs_over_csv_files_equal_those_over_tables_with_the_same_records(spark, sf001, tmp_path):
    titles, films = files.catalog_csv_ingest(spark, sf001), files.movie_csv_ingest(spark, sf001)
    data = str(tmp_path / "data")
    titles.drop("path", "record_no").write.parquet(f"{data}/titles.parquet")
    films.drop("path", "record_no").write.parquet(f"{data}/movies.parquet")
    for over_files, over_tables, written in [
        (jobs.catalog_csv_analysis_run, jobs.catalog_analysis_run, ["top_countries_by_type", "actor_stats", "actor_pairs", "yearly_additions_trend", "avg_releases_per_year", "cluster_contents"]),
        (jobs.movie_csv_analysis_run, jobs.movie_analysis_run, ["genre_frequency", "multi_genre_films", "top_release_years", "top_genre_per_decade", "duplicate_titles"]),
    ]:
        one, other = (str(tmp_path / f.__name__) for f in (over_files, over_tables))
        first = oracle.rows_of_spark(over_files(spark, sf001, output_dir=one))
        assert first == oracle.rows_of_spark(over_tables(spark, data, output_dir=other)) and first
        assert first == oracle.rows_of_spark(over_files(spark, sf001, output_dir=one))
        for name in written:
            assert oracle.rows_of_spark(spark.read.parquet(f"{one}/{name}")) == oracle.rows_of_spark(spark.read.parquet(f"{other}/{name}")), name
        assert spark.read.parquet(f"{one}/drops/quarantine").count() > 0
