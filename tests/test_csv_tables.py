"""The analyses give the same rows from CSV tables as from Parquet ones."""

import pytest

from reelframe.plans import catalog, movies
from reelframe.sources.tables import SCHEMAS, read_table


@pytest.fixture(scope="module")
def csv_dir(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("csv"))
    options = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    for name in ("titles", "movies", "triplets"):
        read_table(spark, sf0001, name).select(*spark.createDataFrame([], SCHEMAS[name]).columns).write.options(
            **options
        ).csv(f"{folder}/{name}.csv")
    return folder


@pytest.mark.parametrize(
    "query", [catalog.catalog_normalize, catalog.top_countries_by_type, movies.genre_frequency, movies.duplicate_titles]
)
def test_same_rows_from_csv(spark, sf0001, csv_dir, query):
    want, got = query(spark, sf0001), query(spark, csv_dir)
    assert got.schema.simpleString() == want.schema.simpleString()
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
