"""Ingestion of delivered CSV drops into raw catalog and film records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.sources.csv_drops import (
    drop_summary,
    ingest_drops,
    read_ingested,
    rejected_records,
)
from reelframe.session import claim_output, fresh_work_path
from reelframe.sources.tables import MOVIE_COLUMNS, TITLE_COLUMNS, read_table

EXPECTED = {"titles": list(TITLE_COLUMNS), "movies": list(MOVIE_COLUMNS)}

RAW_TITLES_SCHEMA = "path string, record_no int, " + ", ".join(f"`{c}` string" for c in TITLE_COLUMNS)
RAW_MOVIES_SCHEMA = "path string, record_no int, id bigint, original_title string, release_date string, genres string"


def typed_movie_records(records: DataFrame) -> DataFrame:
    """id read as a 64-bit integer when it is an optional sign and digits."""
    id_text = F.col("id")
    return records.withColumn(
        "id", F.when(id_text.rlike(r"\A[+-]?[0-9]+\z"), id_text.try_cast("bigint"))
    ).select("path", "record_no", *EXPECTED["movies"])


def catalog_csv_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw catalog records parsed from the titles files.

    Only files not processed by an earlier run into ``output_dir`` are read;
    valid records are appended to the raw catalog table, malformed ones to
    quarantine, the files to the processed registry, and the whole raw table is
    returned.  A rerun adds nothing twice.  By default the run gets a new folder."""
    files = read_table(spark, data_dir, "catalog_files")
    out = claim_output(spark, output_dir or fresh_work_path(spark, "titles"))
    ingest_drops(files, "titles", EXPECTED["titles"], out)
    return read_ingested(spark, out, "records", RAW_TITLES_SCHEMA)


def movie_csv_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw film records parsed from the movies files, id typed as a 64-bit
    integer: an ingest run into the raw film table, as for the titles."""
    files = read_table(spark, data_dir, "catalog_files")
    out = claim_output(spark, output_dir or fresh_work_path(spark, "movies"))
    ingest_drops(files, "movies", EXPECTED["movies"], out, shape=typed_movie_records)
    return read_ingested(spark, out, "records", RAW_MOVIES_SCHEMA)


def catalog_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed records of every distinct file, with the reason."""
    return rejected_records(read_table(spark, data_dir, "catalog_files"), EXPECTED)


def file_drop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and delivery day: files, redeliveries, valid and rejected records."""
    return drop_summary(read_table(spark, data_dir, "catalog_files"), EXPECTED)
