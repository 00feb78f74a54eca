"""Streams stopped and restarted over growing input give the batch result,
with no change applied twice."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from reelframe.plans import changes, files
from reelframe.streaming import jobs
from tests import oracle


def _split(src_folder, name, dest_folder, parts):
    """Copy one table as ``parts`` files in a folder named like the table."""
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    target = os.path.join(dest_folder, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(dest_folder, f"_{name}_{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return target, paths


def test_change_upsert_resumes_without_repeats(spark, sf001, tmp_path):
    data = str(tmp_path / "data")
    os.makedirs(data)
    target, parts = _split(sf001, "title_changes", data, 3)
    out = str(tmp_path / "out")
    shutil.move(parts[0], os.path.join(target, "p0.parquet"))
    # The first run compacts its batches into a base; later runs add to it.
    jobs.catalog_change_stream_upsert(spark, data, output_dir=out, compact_after=1)
    for i, p in enumerate(parts[1:], start=1):
        shutil.move(p, os.path.join(target, f"p{i}.parquet"))
    got = jobs.catalog_change_stream_upsert(spark, data, output_dir=out)
    # A rerun with nothing new changes nothing.
    again = jobs.catalog_change_stream_upsert(spark, data, output_dir=out)
    want = changes.catalog_snapshot_as_of(spark, sf001)
    assert oracle.rows_of_spark(got) == oracle.rows_of_spark(want) == oracle.rows_of_spark(again)


def test_triplet_merge_resumes_exactly_once(spark, sf001, tmp_path):
    data = str(tmp_path / "data")
    os.makedirs(data)
    shutil.copy(os.path.join(sf001, "triplets.parquet"), data)
    target, parts = _split(sf001, "triplet_deltas", data, 2)
    out = str(tmp_path / "out")
    shutil.move(parts[0], os.path.join(target, "p0.parquet"))
    jobs.triplet_delta_stream_merge(spark, data, output_dir=out, compact_after=1)
    shutil.move(parts[1], os.path.join(target, "p1.parquet"))
    got = jobs.triplet_delta_stream_merge(spark, data, output_dir=out)
    want = oracle.rows_of_sql(oracle.duck(sf001), jobs.TRIPLET_DELTA_STREAM_MERGE_SQL)
    assert oracle.rows_of_spark(got) == want


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_files_stream_matches_batch(spark, data_root, dataset, tmp_path):
    folder = os.path.join(data_root, dataset)
    got = jobs.catalog_files_stream_ingest(spark, folder, output_dir=str(tmp_path / "out"))
    assert oracle.rows_of_spark(got) == oracle.rows_of_spark(files.catalog_csv_ingest(spark, folder))


def test_top_countries_stream_withdraws_replaced_versions(spark, sf001, tmp_path):
    data = str(tmp_path / "data")
    os.makedirs(data)
    target, parts = _split(sf001, "title_changes", data, 4)
    out = str(tmp_path / "out")
    for i, p in enumerate(parts):
        shutil.move(p, os.path.join(target, f"p{i}.parquet"))
        # One file per micro-batch, so state carries across batches within a run too.
        got = jobs.stream_current_top_countries(spark, data, output_dir=out, max_files_per_trigger=1)
    want = oracle.rows_of_sql(oracle.duck(sf001), jobs.STREAM_CURRENT_TOP_COUNTRIES_SQL)
    assert oracle.rows_of_spark(got) == want
    assert oracle.rows_of_spark(jobs.published_countries(spark, out).read("ranking")) == want


def test_top_countries_stream_publishes_after_a_stop(spark, sf0001, tmp_path, monkeypatch):
    def stop(*args):
        raise RuntimeError("stopped")

    out = str(tmp_path / "out")
    with monkeypatch.context() as patched:
        patched.setattr(jobs, "top_countries", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.stream_current_top_countries(spark, sf0001, output_dir=out)
    # The changes are consumed already; the next call still publishes them.
    got = jobs.stream_current_top_countries(spark, sf0001, output_dir=out)
    want = oracle.rows_of_sql(oracle.duck(sf0001), jobs.STREAM_CURRENT_TOP_COUNTRIES_SQL)
    assert want and oracle.rows_of_spark(got) == want


def test_hourly_counts_and_typed_upserts_across_batches(spark, sf001, tmp_path):
    data = str(tmp_path / "data")
    os.makedirs(data)
    target, parts = _split(sf001, "title_changes", data, 3)
    for i, p in enumerate(parts):
        shutil.move(p, os.path.join(target, f"p{i}.parquet"))
    con = oracle.duck(sf001)
    hourly = jobs.changes_per_hour_stream(spark, data, output_dir=str(tmp_path / "h"), max_files_per_trigger=1)
    assert oracle.rows_of_spark(hourly) == oracle.rows_of_sql(con, jobs.CHANGES_PER_HOUR_STREAM_SQL)
    typed = jobs.change_normalize_stream(spark, data, output_dir=str(tmp_path / "n"), max_files_per_trigger=1)
    assert oracle.rows_of_spark(typed) == oracle.rows_of_sql(con, jobs.CHANGE_NORMALIZE_STREAM_SQL)
