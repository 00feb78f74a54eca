"""Streaming jobs.

All jobs read their table as an unbounded file stream in any order and use
``trigger(availableNow=True)``: each call processes what has arrived and
stops, and a later call with the same ``output_dir`` continues from the
checkpoint.  ``max_files_per_trigger`` bounds how many new files one
micro-batch takes, which bounds the work and state change per batch.  Without ``output_dir`` a fresh folder under the session's
checkpoint folder is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.functions import floor_to_hour
from reelframe.operators.merge import full_outer_additive, latest_per_key
from reelframe.plans.catalog import content_rows, top_countries, typed_catalog
from reelframe.plans.files import EXPECTED
from reelframe.session import claim_output, fresh_work_path
from reelframe.sources.csv_drops import classify, tokenize
from reelframe.sources.tables import CATALOG_COLUMNS, read_keyed_table, read_stream, read_table, write_keyed_table
from reelframe.streaming.store import BatchLog, VersionedStore


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _out(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return claim_output(spark, output_dir or fresh_work_path(spark, "streams", name))


def _batch_winners(changes: DataFrame) -> DataFrame:
    """Per show, the greatest (changed_at, change_id) change in ``changes``."""
    return latest_per_key(changes, "show_id", ("changed_at", "change_id"), ("op", *CATALOG_COLUMNS))


def change_normalize_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append every distinct upsert, typed like the normalized catalog, to a
    Parquet table; the file sink's log makes the append exactly once."""
    out = _out(spark, output_dir, "change_normalize")
    changes = read_stream(spark, data_dir, "title_changes", max_files_per_trigger)
    upserts = changes.where(F.col("op") == "upsert").dropDuplicates(["change_id"])
    typed = typed_catalog(upserts.select("change_id", "show_id", "changed_at", *CATALOG_COLUMNS))
    _run(typed.writeStream.format("parquet").option("path", f"{out}/table").outputMode("append"), f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/table")


WINNER_LOG_SCHEMA = "show_id string, changed_at timestamp, change_id bigint, op string, " + ", ".join(
    f"`{c}` string" for c in CATALOG_COLUMNS
)


def winner_log(spark: SparkSession, out: str) -> BatchLog:
    """Per-batch show winners; resolving keeps each show's newest change,
    deletes included, so an older late change never wins afterwards."""
    return BatchLog(spark, f"{out}/winners", WINNER_LOG_SCHEMA, _batch_winners)


def catalog_change_stream_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compact_after: int = 20,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Current state per show kept from the streamed change feed.

    Each micro-batch writes only its own per-show winners into the folder of
    its batch id (a replayed batch overwrites the same folder, so nothing is
    applied twice); the current table is the newest logged change per show,
    without shows whose newest change is a delete, written at the end of
    each run as a new table keyed by show_id (earlier runs' tables stay
    readable).  Work
    per batch follows the batch, not the table; after a run with at least
    ``compact_after`` new batches the resolved state is written as a new
    base, so reads stay proportional to the state plus recent batches."""
    out = _out(spark, output_dir, "change_upsert")
    log = winner_log(spark, out)
    changes = read_stream(spark, data_dir, "title_changes", max_files_per_trigger)
    _run(changes.writeStream.outputMode("append").foreachBatch(lambda b, i: log.write(_batch_winners(b), i)),
         f"{out}/_checkpoint")
    log.compact(compact_after)
    current = log.read().where(F.col("op") == "upsert").select("show_id", "changed_at", *CATALOG_COLUMNS)
    snapshot = f"{out}/current/run={uuid.uuid4().hex}"
    write_keyed_table(current, snapshot, "show_id")
    return read_keyed_table(spark, snapshot)


def published_countries(spark: SparkSession, output_dir: str) -> VersionedStore:
    """The rankings that ``stream_current_top_countries`` published there; read
    part ``ranking`` for the newest one."""
    return VersionedStore(spark, f"{output_dir.rstrip('/')}/published", {})


def stream_current_top_countries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n: int = 3,
    compact_after: int = 20,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Top countries per content type over the streamed current state.

    Each micro-batch logs one winning change per show, combined before the
    shuffle, so a show with many changes costs no more than any other.  Every
    call then ranks the countries of the newest logged versions, where replaced
    and deleted ones no longer count, and publishes the ranking as a new version.
    A call after a stop publishes whatever was logged before it."""
    out = _out(spark, output_dir, "top_countries")
    log = BatchLog(
        spark,
        f"{out}/winners",
        "show_id string, changed_at timestamp, change_id bigint, op string, type string, country string",
        lambda changes: latest_per_key(changes, "show_id", ("changed_at", "change_id"), ("op", "type", "country")),
    )
    changes = read_stream(spark, data_dir, "title_changes", max_files_per_trigger)
    _run(changes.writeStream.outputMode("append").foreachBatch(lambda b, i: log.write(log.resolve(b), i)),
         f"{out}/_checkpoint")
    log.compact(compact_after)
    published = published_countries(spark, out)
    version = published.last_committed()
    ranking = top_countries(content_rows(log.read().where("op = 'upsert'")), n)
    published.commit(0 if version is None else version + 1, {"ranking": ranking})
    return published.read("ranking")


def changes_per_hour_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Distinct changes per UTC hour of change time and operation.

    Deduplication keeps every seen change_id in the state store (a
    redelivery may come at any time), and the hourly counts are updated in
    place, so late rows update old windows instead of being dropped."""
    out = _out(spark, output_dir, "changes_per_hour")
    store = VersionedStore(
        spark, f"{out}/state", {"counts": lambda: spark.createDataFrame([], "window_start timestamp, op string, n_changes bigint")}
    )
    changes = read_stream(spark, data_dir, "title_changes", max_files_per_trigger).select(
        "change_id", "op", "changed_at"
    )
    counts = changes.dropDuplicates(["change_id"]).groupBy(
        floor_to_hour("changed_at").alias("window_start"), "op"
    ).agg(F.count(F.lit(1)).alias("n_changes"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        old = store.read("counts").join(batch.select("window_start", "op"), ["window_start", "op"], "left_anti")
        store.commit(batch_id, {"counts": old.unionByName(batch.select("window_start", "op", "n_changes"))})

    _run(counts.writeStream.outputMode("update").foreachBatch(merge), f"{out}/_checkpoint")
    return store.read("counts")


BURST_SCHEMA = "show_id string, burst_start timestamp, burst_end timestamp, n_changes bigint"


def merged_bursts(bursts: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Join bursts (show_id, burst_start, burst_end, n_changes) of a show that lie at
    most ``gap_seconds`` apart.

    Bursts that start in the same stretch of that length belong together anyway and
    are added up first, so what is sorted for a show follows the time it spans, not
    its number of changes."""
    gap = gap_seconds * 1_000_000
    whole = [F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), F.sum("n_changes").alias("n_changes")]
    parts = bursts.groupBy("show_id", F.floor(F.unix_micros("burst_start") / gap).alias("_stretch")).agg(*whole)
    order = Window.partitionBy("show_id").orderBy("burst_start")
    end = F.max("burst_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.unix_micros("burst_start") - F.unix_micros(end) > gap, F.lit(True))
    numbered = parts.withColumn("_apart", apart.cast("int")).withColumn("_burst", F.sum("_apart").over(order))
    return numbered.groupBy("show_id", "_burst").agg(*whole).drop("_burst")


def change_bursts_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gap_seconds: int = 3600,
    compact_after: int = 20,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each show's changes grouped into bursts separated by more than ``gap_seconds``.

    A micro-batch logs the bursts among its own changes; redelivered changes are
    recognised by the deduplication state.  Merging the log gives the same bursts in
    any order of arrival, and a late change that lies between two bursts joins them.
    The result is written at the end of each run as a new table keyed by show_id.
    Calls that continue in one ``output_dir`` must keep the same gap."""
    out = _out(spark, output_dir, "change_bursts")
    log = BatchLog(spark, f"{out}/bursts", BURST_SCHEMA, lambda rows: merged_bursts(rows, gap_seconds))
    changes = read_stream(spark, data_dir, "title_changes", max_files_per_trigger)
    single = changes.select("change_id", "show_id", "changed_at").dropDuplicates(["change_id"]).select(
        "show_id", F.col("changed_at").alias("burst_start"), F.col("changed_at").alias("burst_end"), F.lit(1).cast("bigint").alias("n_changes")
    )
    _run(single.writeStream.outputMode("append").foreachBatch(lambda b, i: log.write(merged_bursts(b, gap_seconds), i)), f"{out}/_checkpoint")
    log.compact(compact_after)
    snapshot = f"{out}/table/run={uuid.uuid4().hex}"
    write_keyed_table(log.read(), snapshot, "show_id")
    return read_keyed_table(spark, snapshot)


def catalog_files_stream_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Titles CSV files ingested as they arrive; redelivered files (same path
    and body) are recognised through the deduplication state and add nothing.
    Valid records go to the raw catalog table, malformed ones to quarantine;
    both are written per micro-batch id, so a replayed batch rewrites the
    same folder instead of appending twice."""
    out = _out(spark, output_dir, "titles_files")
    files = read_stream(spark, data_dir, "catalog_files", max_files_per_trigger).where(F.col("feed") == "titles")
    distinct = files.withColumn("_h", F.sha2(F.col("body"), 256)).dropDuplicates(["path", "_h"]).drop("_h")
    expected = EXPECTED["titles"]

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = classify(tokenize(batch), expected).persist()
        rows.where(F.col("reason").isNull()).select("path", "record_no", *expected).write.mode("overwrite").parquet(
            f"{out}/records/batch={batch_id}"
        )
        rows.where(F.col("reason").isNotNull()).select("path", "feed", "record_no", "reason", "n_fields").write.mode(
            "overwrite"
        ).parquet(f"{out}/quarantine/batch={batch_id}")
        rows.unpersist()

    _run(distinct.writeStream.outputMode("append").foreachBatch(write), f"{out}/_checkpoint")
    schema = "path string, record_no int, " + ", ".join(f"`{c}` string" for c in expected) + ", batch bigint"
    return spark.read.schema(schema).parquet(f"{out}/records").drop("batch")


def _sum_deltas(rows: DataFrame) -> DataFrame:
    """Per id, the sums of value1 and value2 (NULL counting 0)."""
    return rows.groupBy("id").agg(
        F.sum(F.coalesce(F.col("value1"), F.lit(0.0))).alias("value1"),
        F.sum(F.coalesce(F.col("value2"), F.lit(0))).cast("bigint").alias("value2"),
    )


def triplet_delta_stream_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compact_after: int = 20,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streamed deltas added to the stored triplets, exactly once.

    Each micro-batch sums its deltas per id (an id delivered twice adds
    twice; a hot id becomes one row) and writes the sums into the folder of
    its batch id; deltas with a NULL id are set aside the same way.  A
    replayed batch overwrites its own folders, so no delta counts twice.
    The merged table, the starting triplets plus all logged sums, is
    written at the end of each run as a new table keyed by id."""
    out = _out(spark, output_dir, "triplet_merge")
    log = BatchLog(spark, f"{out}/sums", "id bigint, value1 double, value2 bigint", _sum_deltas)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("id").isNull()).write.mode("overwrite").parquet(f"{out}/set_aside/batch={batch_id}")
        log.write(_sum_deltas(batch.where(F.col("id").isNotNull())), batch_id)

    deltas = read_stream(spark, data_dir, "triplet_deltas", max_files_per_trigger)
    _run(deltas.writeStream.outputMode("append").foreachBatch(write), f"{out}/_checkpoint")
    log.compact(compact_after)
    totals_by_id = log.read()
    start = read_table(spark, data_dir, "triplets").select(
        "id", F.col("value1").cast("double").alias("value1"), F.col("value2").cast("bigint").alias("value2")
    )
    totals = full_outer_additive(start, totals_by_id, "id", {"value1": "double", "value2": "bigint"})
    merged = totals.withColumn("ratio", F.try_divide(F.col("value1"), F.col("value2").cast("double")))
    snapshot = f"{out}/merged/run={uuid.uuid4().hex}"
    write_keyed_table(merged, snapshot, "id")
    return read_keyed_table(spark, snapshot)


# ----------------------------------------------------- reference SQL (DuckDB)

_CAT = ", ".join(f'"{c}"' for c in CATALOG_COLUMNS)

CATALOG_CHANGE_STREAM_UPSERT_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM title_changes),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY changed_at DESC, change_id DESC) AS rn
                     FROM c) WHERE rn = 1)
SELECT show_id, changed_at, {_CAT} FROM w WHERE op = 'upsert'
"""

STREAM_CURRENT_TOP_COUNTRIES_SQL = """
WITH c AS (SELECT DISTINCT * FROM title_changes),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY changed_at DESC, change_id DESC) AS rn
                     FROM c) WHERE rn = 1 AND op = 'upsert'),
e AS (SELECT type, unnest(string_split(country, ', ')) AS country FROM w
      WHERE type IN ('Movie', 'TV Show') AND country IS NOT NULL),
g AS (SELECT type, country, count(*) AS nb_titles FROM e GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY type ORDER BY nb_titles DESC) AS INTEGER) AS rank FROM g)
SELECT type, country, nb_titles, rank FROM r WHERE rank <= 3
"""

CHANGES_PER_HOUR_STREAM_SQL = """
WITH c AS (SELECT DISTINCT change_id, op, changed_at FROM title_changes)
SELECT date_trunc('hour', changed_at) AS window_start, op, count(*) AS n_changes FROM c GROUP BY 1, 2
"""

TRIPLET_DELTA_STREAM_MERGE_SQL = """
WITH d AS (SELECT id, sum(coalesce(value1, 0)) AS v1, sum(coalesce(value2, 0)) AS v2
           FROM triplet_deltas WHERE id IS NOT NULL GROUP BY id),
m AS (SELECT coalesce(t.id, d.id) AS id,
             coalesce(CAST(t.value1 AS DOUBLE), 0) + coalesce(d.v1, 0) AS value1,
             CAST(coalesce(t.value2, 0) + coalesce(d.v2, 0) AS BIGINT) AS value2
      FROM triplets t FULL OUTER JOIN d ON t.id = d.id)
SELECT id, value1, value2, CASE WHEN value2 = 0 THEN NULL ELSE value1 / value2 END AS ratio FROM m
"""

CHANGE_NORMALIZE_STREAM_SQL = """
WITH c AS (SELECT DISTINCT * FROM title_changes WHERE op = 'upsert')
SELECT change_id, show_id, changed_at, type, title, director, "cast", country,
       CAST(try_strptime(regexp_replace(date_added, '^\\s+|\\s+$', '', 'g'), '%B %d, %Y') AS DATE) AS date_added,
       release_year, rating, duration, string_split(listed_in, ', ') AS listed_in, description,
       CASE WHEN contains(duration, 'min') THEN TRY_CAST(NULLIF(regexp_extract(duration, '([0-9]+)', 1), '') AS INTEGER) END AS duration_min,
       CASE WHEN contains(duration, 'Season') THEN TRY_CAST(NULLIF(regexp_extract(duration, '([0-9]+)', 1), '') AS INTEGER) END AS duration_season
FROM c
"""

CHANGE_BURSTS_STREAM_SQL = """
WITH c AS (SELECT DISTINCT change_id, show_id, changed_at FROM title_changes),
s AS (SELECT *, CASE WHEN changed_at - lag(changed_at) OVER w <= INTERVAL 1 HOUR THEN 0 ELSE 1 END AS apart
      FROM c WINDOW w AS (PARTITION BY show_id ORDER BY changed_at, change_id)),
b AS (SELECT *, sum(apart) OVER (PARTITION BY show_id ORDER BY changed_at, change_id) AS burst FROM s)
SELECT show_id, min(changed_at) AS burst_start, max(changed_at) AS burst_end, count(*) AS n_changes FROM b GROUP BY show_id, burst
"""
