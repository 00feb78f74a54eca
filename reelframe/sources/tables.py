"""Readers for the catalog tables, stored as Parquet or CSV, one file or folder
per table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.session import is_directory, path_exists
from reelframe.sources.files import read_csv

CATALOG_COLUMNS = (
    "type", "title", "director", "cast", "country", "date_added",
    "release_year", "rating", "duration", "listed_in", "description",
)
TITLE_COLUMNS = ("show_id", *CATALOG_COLUMNS)
MOVIE_COLUMNS = ("id", "original_title", "release_date", "genres")

TITLES_SCHEMA = ", ".join(f"`{c}` string" for c in TITLE_COLUMNS)
CHANGES_SCHEMA = (
    "change_id bigint, show_id string, op string, changed_at timestamp, ingested_at timestamp, "
    + ", ".join(f"`{c}` string" for c in CATALOG_COLUMNS)
)
MOVIES_SCHEMA = "id bigint, original_title string, release_date string, genres string"
TRIPLETS_SCHEMA = "id bigint, value1 bigint, value2 bigint"
DELTAS_SCHEMA = "id bigint, value1 double, value2 bigint"
FILES_SCHEMA = "file_id bigint, feed string, path string, delivered_at timestamp, body string"

SCHEMAS = {
    "titles": TITLES_SCHEMA,
    "title_changes": CHANGES_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "triplets": TRIPLETS_SCHEMA,
    "triplet_deltas": DELTAS_SCHEMA,
    "catalog_files": FILES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table.  Column pruning and filters reach the scan.

    A folder may hold ``<name>.csv`` (with a header line, doubled quotes inside
    quoted fields) in place of ``<name>.parquet``."""
    exported = f"{data_dir.rstrip('/')}/{name}.csv"
    if name in SCHEMAS and path_exists(spark, exported):
        return read_csv(spark, exported, SCHEMAS[name], multiLine="true", escape='"')
    return spark.read.parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table's Parquet files, with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(data_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    # A table stored as one file: watch its folder for that file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def key_bucket(key: str, buckets: int):
    """Stable bucket of a key column: pmod(xxhash64(key), buckets)."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def write_keyed_table(df: DataFrame, path: str, key: str, buckets: int = 64, emptied: Iterable[int] = ()) -> None:
    """Write ``df`` as a table partitioned by key bucket.

    Partitions are overwritten dynamically: only the buckets present in
    ``df`` are replaced, so rewriting the rows of changed keys leaves every
    other bucket untouched.  Rows are rebalanced by bucket before they are
    written: small buckets share a task and have one file each, a large one is
    split over several tasks.  So the number of files follows the data, not the
    number of tasks.

    ``emptied`` names buckets that lose all their rows; each is overwritten
    with a file without rows."""
    staged = df.withColumn("bucket", key_bucket(key, buckets)).hint("rebalance", F.col("bucket"))
    for bucket in emptied:
        df.sparkSession.createDataFrame([], df.schema).write.mode("overwrite").parquet(f"{path}/bucket={bucket}")
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("bucket")


def changed_buckets(new: DataFrame, old: DataFrame, key: str, buckets: int = 64) -> tuple[list[int], list[int]]:
    """Buckets whose rows differ between two states of a keyed table, and those
    that only the old one fills, found by a count and a hash sum per bucket."""

    def summary(df: DataFrame, name: str) -> DataFrame:
        hashed = F.sum(F.xxhash64(*[F.col(f"`{c}`") for c in sorted(df.columns)]).cast("decimal(38,0)"))
        return df.groupBy(key_bucket(key, buckets).alias("bucket")).agg(F.struct(F.count(F.lit(1)), hashed).alias(name))

    # At most one row per bucket.
    both = summary(new, "new").join(summary(old, "old"), "bucket", "full").where("NOT (new <=> old)").collect()
    return [r.bucket for r in both if r.new], [r.bucket for r in both if not r.new]


def publish_keyed_table(df: DataFrame, path: str, key: str, buckets: int = 64) -> DataFrame:
    """Bring the keyed table at ``path`` to the state ``df`` and read it back.

    Only buckets whose rows differ are written.  The same state again changes
    no file."""
    spark = df.sparkSession
    emptied: list[int] = []
    if path_exists(spark, path):
        df = df.persist()
        changed, emptied = changed_buckets(df, read_keyed_table(spark, path), key, buckets)
        written = df.where(key_bucket(key, buckets).isin(changed))
        if changed or emptied:
            write_keyed_table(written, path, key, buckets, emptied)
        df.unpersist()
    else:
        write_keyed_table(df, path, key, buckets)
    return read_keyed_table(spark, path)
