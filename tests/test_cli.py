"""Command line: listing and running a query."""

import os

from reelframe.__main__ import main
from reelframe.registry import all_queries


def test_registry_lists_queries_only():
    names = set(all_queries())
    assert {"top_countries_by_type", "catalog_upsert_current", "triplet_delta_stream_merge"} <= names
    assert not any(n.startswith("load_") for n in names)


def test_cli_writes_a_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "years")
    assert main(["top_release_years", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 5
    assert os.path.isdir(out)


def test_cli_lists_names(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "catalog_normalize" in listed and listed == sorted(listed)
