"""End-to-end jobs that write their results: the catalog job, the film job
their counterparts over delivered CSV files, the refresh of the catalog from all
sources, and the day-by-day merge of the change feed.

Outputs go to ``output_dir`` (default: a fresh folder under the session's
checkpoint folder).  Intermediate tables are written once and read back, so
each analysis starts from stored data instead of recomputing the lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions import epoch_day, trim_space
from reelframe.operators.asof import with_last_event
from reelframe.operators.merge import consistent_records, latest_per_key
from reelframe.plans import catalog as cat
from reelframe.plans import movies as mov
from reelframe.plans.changes import WIN_ORDER, current_catalog, with_winners
from reelframe.plans.clusters import cluster_titles
from reelframe.plans.files import catalog_csv_ingest, movie_csv_ingest
from reelframe.session import claim_output, fresh_work_path, list_names, write_text
from reelframe.sources.csv_drops import ingest_drops, read_ingested
from reelframe.sources.tables import CATALOG_COLUMNS, MOVIE_COLUMNS, TITLE_COLUMNS, publish_keyed_table, read_table


def _out(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return claim_output(spark, output_dir or fresh_work_path(spark, "runs", name))


def write_catalog_analyses(titles: DataFrame, out: str) -> None:
    """Normalize ``titles`` and write the normalized table, the five catalog
    analyses and the clusters, all computed from the written table."""
    spark = titles.sparkSession
    cat.normalize_titles(titles).write.mode("overwrite").parquet(f"{out}/normalized")
    normalized = spark.read.parquet(f"{out}/normalized")
    content = cat.content_rows(normalized)
    results = {
        "top_countries_by_type": cat.top_countries(content),
        "actor_stats": cat.actor_statistics(content),
        "actor_pairs": cat.actor_pair_counts(content),
        "yearly_additions_trend": cat.yearly_trend(content),
        "avg_releases_per_year": cat.average_releases(content),
    }
    for name, df in results.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    clusters, model = cluster_titles(normalized)
    clusters.write.mode("overwrite").parquet(f"{out}/cluster_contents")
    model.save(spark, f"{out}/cluster_model")


def catalog_analysis_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole catalog job over the titles table; returns the normalized rows."""
    write_catalog_analyses(read_table(spark, data_dir, "titles"), _out(spark, output_dir, "catalog"))
    # The same rows as the written table, but not tied to its files, so a
    # later run into the same folder cannot invalidate the result.
    return cat.load_normalized(spark, data_dir)


def catalog_csv_analysis_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole catalog job straight from delivered titles CSV files.

    New files are parsed into the raw table, malformed records go to quarantine,
    and all analyses are written anew over every record delivered so far.  The
    same deliveries again change nothing."""
    out = _out(spark, output_dir, "catalog_csv")
    titles = catalog_csv_ingest(spark, data_dir, f"{out}/drops").select(*TITLE_COLUMNS)
    write_catalog_analyses(titles, out)
    return cat.normalize_titles(titles)


def write_film_analyses(movies: DataFrame, out: str, view_prefix: str = "") -> DataFrame:
    """Expose the films and their years as SQL views, write genre counts,
    multi-genre films, top years, decade leaders and duplicate titles, and
    return the films with their years."""
    spark = movies.sparkSession
    films_view, years_view = f"{view_prefix}movies", f"{view_prefix}movies_with_year"
    movies.createOrReplaceTempView(films_view)
    mov.release_years(movies).createOrReplaceTempView(years_view)
    top_years = spark.sql(
        f"""
        WITH dated AS (SELECT year FROM {years_view} WHERE year <> ''),
             counted AS (SELECT year, count(*) AS nb_films FROM dated GROUP BY year)
        SELECT year, nb_films FROM counted ORDER BY nb_films DESC, year LIMIT 5
        """
    )
    results = {
        "genre_frequency": mov.genre_counts(spark.table(films_view), swap_quotes=True),
        "multi_genre_films": mov.films_with_many_genres(spark.table(films_view)),
        "top_release_years": top_years,
        "top_genre_per_decade": mov.decade_leaders_paired(spark.table(films_view)),
        "duplicate_titles": mov.duplicates_by_title(spark.table(films_view)),
    }
    for name, df in results.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.table(years_view)


def movie_analysis_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, view_prefix: str = ""
) -> DataFrame:
    """The whole film job over the movies table; returns the films with their years."""
    return write_film_analyses(read_table(spark, data_dir, "movies"), _out(spark, output_dir, "movies"), view_prefix)


def movie_csv_analysis_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, view_prefix: str = "delivered_"
) -> DataFrame:
    """The whole film job straight from delivered movies CSV files, as for the titles."""
    out = _out(spark, output_dir, "movies_csv")
    movies = movie_csv_ingest(spark, data_dir, f"{out}/drops").select(*MOVIE_COLUMNS)
    years = write_film_analyses(movies, out, view_prefix)
    years.write.mode("overwrite").parquet(f"{out}/movies_with_year")
    return years


# ------------------------------------------------------------ catalog refresh

_DELIVERED_SCHEMA = "path string, record_no int, file_id bigint, delivered_at timestamp, " + ", ".join(f"`{c}` string" for c in TITLE_COLUMNS)


def latest_updates(changes: DataFrame, records: DataFrame) -> DataFrame:
    """Per show the latest update from either source, with its op and columns.

    Changes count from when they were made, file records from their file's first
    delivery.  At one instant a change beats a file record, then the greater
    change_id or (file_id, record_no) wins.  Repeats of an update alter nothing."""
    order = ("at", "is_change", "number", "record_no")
    made = changes.select(
        "show_id", F.col("changed_at").alias("at"), F.lit(True).alias("is_change"), F.col("change_id").alias("number"),
        F.lit(0).alias("record_no"), "op", *CATALOG_COLUMNS,
    )
    delivered = records.select(
        "show_id", F.col("delivered_at").alias("at"), F.lit(False).alias("is_change"), F.col("file_id").alias("number"),
        "record_no", F.lit("upsert").alias("op"), *CATALOG_COLUMNS,
    )
    return latest_per_key(made.unionByName(delivered), "show_id", order, ("op", *CATALOG_COLUMNS))


def _delivered_records(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Parse new titles files and return all records with a show_id delivered so far,
    with their file's first delivery; the others are written to a table of their own."""
    drops = f"{out}/drops"
    ingest_drops(read_table(spark, data_dir, "catalog_files"), "titles", TITLE_COLUMNS, drops, keep=("file_id", "delivered_at"))
    records = read_ingested(spark, drops, "records", _DELIVERED_SCHEMA)
    records.where("show_id IS NULL").write.mode("overwrite").parquet(f"{out}/without_show_id")
    return records.where("show_id IS NOT NULL")


def catalog_refresh_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Bring the catalog up to date from the snapshot, the titles CSV files and the
    change feed, and return it.

    New files are parsed into the raw records, malformed records go to quarantine
    and those without a show_id to a table of their own.  The catalog is a table
    keyed by show_id of which only buckets with changed rows are written, so the
    same deliveries again change nothing."""
    out = _out(spark, output_dir, "refresh")
    winners = latest_updates(read_table(spark, data_dir, "title_changes"), _delivered_records(spark, data_dir, out))
    current = with_winners(read_table(spark, data_dir, "titles"), winners)
    return publish_keyed_table(current, f"{out}/current", "show_id")


def film_catalog_publish(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The films now in the catalog, with release date and genres where exactly one
    film record has the same title and year.

    Records are counted by title and year before they meet the films, so no film is
    lost or doubled.  Films with one match, with none and with several are written to
    tables of their own."""
    out = _out(spark, output_dir, "film_catalog")
    current = current_catalog(read_table(spark, data_dir, "titles"), read_table(spark, data_dir, "title_changes"))
    films = current.where(F.col("type") == "Movie").select("show_id", "title", "release_year")
    records = consistent_records(read_table(spark, data_dir, "movies").select(*MOVIE_COLUMNS), "id").where("consistent")
    keys = {"match_title": F.lower(trim_space("original_title")), "match_year": F.lpad(F.col("year").cast("string"), 4, "0")}
    matches = (
        mov.typed_films(records.select("id", "record.*")).withColumns(keys).groupBy("match_title", "match_year")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "release_date", "genres")).alias("record"))
    )
    joined = films.join(matches, (F.lower(trim_space("title")) == F.col("match_title")) & (F.col("release_year") == F.col("match_year")), "left")
    record = F.when(F.col("n") == 1, F.col("record"))
    joined.select(
        "show_id", "title", "release_year", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_matches"),
        record["id"].alias("movie_id"), record["release_date"].alias("release_date"), record["genres"].alias("genres"),
    ).withColumn("found", F.least("n_matches", F.lit(2)).cast("int")).write.mode("overwrite").parquet(f"{out}/films")
    written = spark.read.parquet(f"{out}/films")
    for number, name in enumerate(["without_match", "matched", "with_several_matches"]):
        written.where(F.col("found") == number).drop("found").write.mode("overwrite").parquet(f"{out}/{name}")
    return written.drop("found")


def delivery_audit(records: DataFrame, titles: DataFrame, changes: DataFrame) -> DataFrame:
    """(path, record_no, show_id, delivered_at, change_id, status): how each file
    record compares with what the catalog held for its show at delivery."""
    # CSV can't tell an empty field from a missing one.
    texts = F.struct(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CATALOG_COLUMNS])
    asked = records.select("path", "record_no", "show_id", "delivered_at", texts.alias("record"))
    found = with_last_event(asked, changes, "show_id", "delivered_at", "change_id", "changed_at")
    versions = changes.join(found.select("change_id").distinct(), "change_id", "left_semi").select("change_id", "op", texts.alias("version"))
    held = titles.select("show_id", texts.alias("record")).distinct()
    joined = (
        found.join(versions.dropDuplicates(["change_id"]), "change_id", "left")
        .join(held.withColumn("in_titles", F.lit(True)), ["show_id", "record"], "left")
        .join(held.select("show_id", F.lit(True).alias("known")).distinct(), "show_id", "left")
    )
    same = F.when(F.col("change_id").isNotNull(), F.col("record") == F.col("version")).otherwise(F.col("in_titles").isNotNull())
    status = (
        F.when(F.col("op") == "delete", "deleted").when(F.col("change_id").isNull() & F.col("known").isNull(), "new")
        .when(same, "same").otherwise("changed")
    )
    return joined.select("path", "record_no", "show_id", "delivered_at", "change_id", status.alias("status"))


def catalog_delivery_audit(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Compare every delivered catalog record with the catalog at its delivery.

    Files are parsed as in the refresh, with the same tables of malformed records
    and of records without a show_id; the audit is written beside them."""
    out = _out(spark, output_dir, "delivery_audit")
    records = _delivered_records(spark, data_dir, out)
    audit = delivery_audit(records, read_table(spark, data_dir, "titles"), read_table(spark, data_dir, "title_changes"))
    audit.write.mode("overwrite").parquet(f"{out}/audit")
    return spark.read.parquet(f"{out}/audit")


# ------------------------------------------------------- incremental merge

_WINNER_SCHEMA = (
    "show_id string, changed_at timestamp, change_id bigint, op string, "
    + ", ".join(f"`{c}` string" for c in CATALOG_COLUMNS)
)


def state_after(titles: DataFrame, winners: DataFrame) -> DataFrame:
    """The catalog after applying logged day winners to the snapshot: per
    show the newest logged change wins (so a late, older change never
    replaces a newer one applied earlier), a winning delete removes the
    show, and shows never changed keep their distinct snapshot records."""
    return current_catalog(titles, winners)


def catalog_incremental_merge(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the change feed to the snapshot one UTC arrival day at a time.

    One job reduces all unfinished arrival days to a winning change per show and
    day, kept in a log by day.  The days are then finished one by one in ascending
    order, each by a record of its own.  A run that was stopped leaves the days it
    had recorded as they are; the next one continues with the first unfinished day,
    from the log if that was complete.  A rerun changes nothing.

    The current catalog is the snapshot merged with the finished days: per show the
    newest change wins, so a late change older than one already applied never
    replaces it.  It is a table keyed by show_id of which only buckets with changed
    rows are written.  A day is final once it is in the log, so run the job for days
    whose arrivals are complete."""
    out = _out(spark, output_dir, "incremental_merge")
    finished = {int(day): run for day, run in (n.split(".") for n in list_names(spark, f"{out}/_done") if "." in n)}
    changes = read_table(spark, data_dir, "title_changes").withColumn("day", F.unix_date(epoch_day("ingested_at")))
    log = f"{out}/log"

    # Days of complete runs, whether finished or not.
    reduced = {
        int(day.split("=")[1]): run for run in sorted(list_names(spark, f"{out}/_reduced"))
        for day in list_names(spark, f"{log}/run={run}") if day.startswith("day=")
    } | finished
    new = changes.where(~F.col("day").isin(list(reduced)))
    days = [r.day for r in new.select("day").distinct().collect()]
    if days:
        run = uuid.uuid4().hex
        winners = latest_per_key(new, ("day", "show_id"), WIN_ORDER, ("op", *CATALOG_COLUMNS))
        # Few files for a small day, several for a large one.
        winners.hint("rebalance", "day").write.partitionBy("day").parquet(f"{log}/run={run}")
        write_text(spark, f"{out}/_reduced/{run}", "")
        reduced |= dict.fromkeys(days, run)
    for day in sorted(reduced.keys() - finished.keys()):
        write_text(spark, f"{out}/_done/{day}.{reduced[day]}", "")

    if reduced:
        listed = F.concat_ws(".", "day", "run").isin([f"{day}.{run}" for day, run in reduced.items()])
        logged = spark.read.schema(_WINNER_SCHEMA + ", run string, day int").parquet(log).where(listed)
    else:
        logged = spark.createDataFrame([], _WINNER_SCHEMA)
    return publish_keyed_table(state_after(read_table(spark, data_dir, "titles"), logged), f"{out}/current", "show_id")
