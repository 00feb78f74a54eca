"""Change feed analyses: current state, history, as-of snapshots, arrival
disorder and lateness.

A change is identified by change_id; a redelivered change repeats the
whole row.  Per show the winning change is the one with the greatest
(changed_at, change_id); arrival time (ingested_at) decides nothing except
what was known at a given moment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.functions import epoch_day, seconds_between
from reelframe.operators.inversions import newer_arrived_earlier
from reelframe.operators.merge import latest_per_key
from reelframe.operators.ranking import top_k
from reelframe.operators.sequence import new_greatest, with_next_time
from reelframe.plans.catalog import CONTENT_TYPES, content_rows, top_countries
from reelframe.session import claim_output, fresh_work_path
from reelframe.sources.tables import (
    CATALOG_COLUMNS,
    TITLE_COLUMNS,
    publish_keyed_table,
    read_keyed_table,
    read_table,
    write_keyed_table,
)

WIN_ORDER = ("changed_at", "change_id")


def winning_changes(changes: DataFrame) -> DataFrame:
    """Per show, the change with the greatest (changed_at, change_id).

    Copies need no removal: a max is unaffected by repeats."""
    return latest_per_key(changes, "show_id", WIN_ORDER, ("op", *CATALOG_COLUMNS))


def current_catalog(titles: DataFrame, changes: DataFrame) -> DataFrame:
    """Snapshot with the change feed applied: a show's winning upsert
    replaces all its snapshot records, a winning delete removes them, and
    unchanged shows keep their distinct snapshot records."""
    return with_winners(titles, winning_changes(changes))


def with_winners(titles: DataFrame, winners: DataFrame) -> DataFrame:
    """The snapshot with one winning change (op and catalog columns) per changed show applied."""
    upserts = winners.where(F.col("op") == "upsert").select(*TITLE_COLUMNS)
    changed = winners.select("show_id")
    unchanged = titles.select(*TITLE_COLUMNS).join(changed, "show_id", "left_anti").distinct()
    return upserts.unionByName(unchanged)


def state_as_known(changes: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Per show, the winning change among those that had arrived by ``as_of``
    (all changes when None); shows whose winner is a delete are absent."""
    known = changes if as_of is None else changes.where(F.col("ingested_at") <= F.lit(as_of).cast("timestamp"))
    winners = winning_changes(known)
    return winners.where(F.col("op") == "upsert").select("show_id", "changed_at", *CATALOG_COLUMNS)


def change_history(changes: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Version history with validity intervals and a current flag."""
    seq = with_next_time(
        changes, "show_id", "changed_at", "change_id", "valid_to", bucket_seconds, drop_copies=True
    )
    is_last = F.col("valid_to").isNull()
    return seq.select(
        "change_id",
        "show_id",
        "op",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        (is_last & (F.col("op") == "upsert")).alias("is_current"),
        *CATALOG_COLUMNS,
    )


def served_history(changes: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Each change that a reader of the catalog could see, from its arrival until
    a newer change of its show arrived.

    Intervals are found on keys and times alone; the catalog columns join by
    change_id, which no busy show makes uneven."""
    seen = new_greatest(changes, "show_id", "ingested_at", ["changed_at", "change_id"], bucket_seconds)
    spans = with_next_time(seen, "show_id", "ingested_at", "change_id", "visible_to", bucket_seconds)
    details = changes.select("change_id", "op", *CATALOG_COLUMNS)
    return spans.join(details, "change_id").dropDuplicates(["change_id"]).select(
        "change_id", "show_id", "op", F.col("ingested_at").alias("visible_from"), "visible_to", *CATALOG_COLUMNS
    )


def late_arrivals(changes: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Changes that arrived after a newer change of the same show, with the
    number of such newer, earlier-arrived changes.  Counted exactly by
    ``operators.inversions`` without pairing changes, so a show holding a
    large share of the feed costs work in proportion to its arrival rate
    and delays, not to the square of its size."""
    distinct = changes.select("change_id", "show_id", "changed_at", "ingested_at").distinct()
    counts = newer_arrived_earlier(distinct, "show_id", "changed_at", "change_id", "ingested_at", bucket_seconds)
    late = counts.where(F.col("n") > 0)
    return distinct.join(late, "change_id").select(
        "change_id", "show_id", "changed_at", "ingested_at", F.col("n").cast("bigint").alias("n_newer_earlier")
    )


def size_by_day(titles: DataFrame, changes: DataFrame) -> DataFrame:
    """(day, type, n_titles, n_entered, n_left) for every UTC day from the first
    change to the last and both content types.

    A show's last change of a day decides where it is at the day's end; before its
    first change it is in every type its snapshot records carry.  Only moves
    between types are counted, and sums over them give the sizes, so a quiet day or
    a busy show costs nothing extra."""
    types, none = F.array(*map(F.lit, CONTENT_TYPES)), F.array().cast("array<string>")
    snapshot = titles.where(F.col("type").isin(*CONTENT_TYPES)).groupBy("show_id").agg(F.collect_set("type").alias("first"))
    last = latest_per_key(changes.withColumn("day", epoch_day("changed_at")), ("show_id", "day"), WIN_ORDER, ("op", "type"))
    # At most one row a day for each show, also for one with most of the changes.
    ends = last.withColumn("now", F.when(F.col("op") == "upsert", F.array_intersect(types, F.array("type"))).otherwise(none))
    before = F.lag("now").over(Window.partitionBy("show_id").orderBy("day"))
    moves = ends.withColumn("before", before).join(snapshot, "show_id", "left").withColumn("before", F.coalesce("before", "first", none))
    moved = moves.select("day", F.explode(F.concat(
        F.transform(F.array_except("now", "before"), lambda t: F.struct(t.alias("type"), F.lit(1).alias("entered"), F.lit(0).alias("left"))),
        F.transform(F.array_except("before", "now"), lambda t: F.struct(t.alias("type"), F.lit(0).alias("entered"), F.lit(1).alias("left"))),
    )).alias("m")).groupBy("day", "m.type").agg(F.sum("m.entered").alias("n_entered"), F.sum("m.left").alias("n_left"))

    span = changes.agg(F.min("changed_at").alias("low"), F.max("changed_at").alias("high"))
    calendar = span.select(F.explode(F.sequence(epoch_day("low"), epoch_day("high"))).alias("day"), F.explode(types).alias("type"))
    start = snapshot.select(F.explode("first").alias("type")).groupBy("type").agg(F.count(F.lit(1)).alias("n_start"))
    # Two rows a day from here on.
    days = calendar.join(moved, ["day", "type"], "left").join(start, "type", "left").na.fill(0, ["n_entered", "n_left", "n_start"])
    so_far = F.sum(F.col("n_entered") - F.col("n_left")).over(Window.partitionBy("type").orderBy("day"))
    return days.select("day", "type", (F.col("n_start") + so_far).alias("n_titles"), "n_entered", "n_left")


# ------------------------------------------------------------------ queries


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_changes")


def catalog_upsert_current(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, buckets: int = 64
) -> DataFrame:
    """Current catalog: the snapshot with the whole change feed applied.

    The result is written as a table keyed by show_id (hash buckets) and read
    back.  When ``output_dir`` holds the table of an earlier call, only the
    buckets whose rows differ are rewritten (a DataFrame returned by that call
    reads the table as it is then); by default the table gets a new folder."""
    current = current_catalog(read_table(spark, data_dir, "titles"), _changes(spark, data_dir))
    out = claim_output(spark, output_dir or fresh_work_path(spark, "current"))
    return publish_keyed_table(current, f"{out}/current", "show_id", buckets)


def current_top_countries_by_type(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top countries per content type over the current catalog."""
    current = current_catalog(read_table(spark, data_dir, "titles"), _changes(spark, data_dir))
    return top_countries(content_rows(current), n)


def catalog_snapshot_as_of(
    spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None
) -> DataFrame:
    """Catalog state rebuilt from the changes that had arrived by ``as_of``
    (every change when None)."""
    return state_as_known(_changes(spark, data_dir), as_of)


def catalog_change_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, buckets: int = 64
) -> DataFrame:
    """Version history of every show with validity intervals, written as a
    table keyed by change_id (hash buckets) and read back.  Without
    ``output_dir`` the table gets a new folder."""
    history = change_history(_changes(spark, data_dir))
    table = f"{claim_output(spark, output_dir or fresh_work_path(spark, 'history'))}/history"
    write_keyed_table(history, table, "change_id", buckets)
    return read_keyed_table(spark, table)


def catalog_served_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, buckets: int = 64
) -> DataFrame:
    """What the catalog really showed and when, late and superseded changes
    included, as a table keyed by change_id.

    With the ``output_dir`` of an earlier call only buckets with changed rows are
    written again; without one the table gets a new folder."""
    out = claim_output(spark, output_dir or fresh_work_path(spark, "served"))
    return publish_keyed_table(served_history(_changes(spark, data_dir)), f"{out}/served", "change_id", buckets)


def catalog_size_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How large the catalog was at each day's end, with what entered and left."""
    return size_by_day(read_table(spark, data_dir, "titles"), _changes(spark, data_dir))


def out_of_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that arrived after a newer change of the same show."""
    return late_arrivals(_changes(spark, data_dir))


def catalog_change_lateness(spark: SparkSession, data_dir: str, late_after_seconds: float = 3600.0) -> DataFrame:
    """Per UTC day of change: changes, late arrivals and the worst delay."""
    distinct = _changes(spark, data_dir).select("change_id", "changed_at", "ingested_at").distinct()
    delay = seconds_between("changed_at", "ingested_at")
    late = (F.unix_micros("ingested_at") - F.unix_micros("changed_at")) > F.lit(int(late_after_seconds * 1_000_000))
    return distinct.groupBy(epoch_day("changed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count_if(late).alias("n_late"),
        F.max(delay).alias("max_delay_seconds"),
    )


def most_changed_titles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` shows with the most distinct changes."""
    changes = _changes(spark, data_dir).select("show_id", "change_id", "op", "changed_at")
    # Collapsing copies keyed by (show_id, change_id) combines map-side and
    # spreads a hot show over many reducers before the per-show count.
    per_change = changes.groupBy("show_id", "change_id").agg(
        F.max((F.col("op") == "delete").cast("int")).alias("is_delete"), F.max("changed_at").alias("changed_at")
    )
    per_show = per_change.groupBy("show_id").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.sum("is_delete").cast("bigint").alias("n_deletes"),
        F.max("changed_at").alias("last_changed_at"),
    )
    return top_k(per_show, [F.desc("n_changes"), F.asc("show_id")], k)


# ----------------------------------------------------- reference SQL (DuckDB)

_CAT = ", ".join(f'"{c}"' for c in CATALOG_COLUMNS)
_WIN = """
c AS (SELECT DISTINCT * FROM title_changes),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY changed_at DESC, change_id DESC) AS rn
                     FROM c) WHERE rn = 1)"""

CATALOG_UPSERT_CURRENT_SQL = f"""
WITH {_WIN}
SELECT show_id, {_CAT} FROM w WHERE op = 'upsert'
UNION ALL
SELECT DISTINCT show_id, {_CAT} FROM titles WHERE show_id NOT IN (SELECT show_id FROM c)
"""

CURRENT_TOP_COUNTRIES_BY_TYPE_SQL = f"""
WITH {_WIN},
cur AS (SELECT show_id, {_CAT} FROM w WHERE op = 'upsert'
        UNION ALL
        SELECT DISTINCT show_id, {_CAT} FROM titles WHERE show_id NOT IN (SELECT show_id FROM c)),
e AS (SELECT type, unnest(string_split(country, ', ')) AS country FROM cur
      WHERE type IN ('Movie', 'TV Show') AND country IS NOT NULL),
g AS (SELECT type, country, count(*) AS nb_titles FROM e GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY type ORDER BY nb_titles DESC) AS INTEGER) AS rank FROM g)
SELECT type, country, nb_titles, rank FROM r WHERE rank <= 3
"""

CATALOG_SNAPSHOT_AS_OF_SQL = f"""
WITH {_WIN}
SELECT show_id, changed_at, {_CAT} FROM w WHERE op = 'upsert'
"""

CATALOG_CHANGE_HISTORY_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM title_changes),
h AS (SELECT *, lead(changed_at) OVER (PARTITION BY show_id ORDER BY changed_at, change_id) AS valid_to FROM c)
SELECT change_id, show_id, op, changed_at AS valid_from, valid_to,
       (valid_to IS NULL AND op = 'upsert') AS is_current, {_CAT}
FROM h
"""

CATALOG_SERVED_HISTORY_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM title_changes),
v AS (SELECT * FROM c WHERE NOT EXISTS (
        SELECT 1 FROM c n WHERE n.show_id = c.show_id AND n.ingested_at <= c.ingested_at
        AND (n.changed_at > c.changed_at OR (n.changed_at = c.changed_at AND n.change_id > c.change_id))))
SELECT change_id, show_id, op, ingested_at AS visible_from,
       lead(ingested_at) OVER (PARTITION BY show_id ORDER BY ingested_at) AS visible_to, {_CAT}
FROM v
"""

OUT_OF_ORDER_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT change_id, show_id, changed_at, ingested_at FROM title_changes)
SELECT a.change_id, a.show_id, a.changed_at, a.ingested_at, count(*) AS n_newer_earlier
FROM c a JOIN c b ON a.show_id = b.show_id
 AND (b.changed_at > a.changed_at OR (b.changed_at = a.changed_at AND b.change_id > a.change_id))
 AND b.ingested_at < a.ingested_at
GROUP BY 1, 2, 3, 4
"""

CATALOG_CHANGE_LATENESS_SQL = """
WITH c AS (SELECT DISTINCT change_id, changed_at, ingested_at FROM title_changes),
d AS (SELECT CAST(date_trunc('day', changed_at AT TIME ZONE 'UTC') AS DATE) AS day,
             (epoch_us(ingested_at) - epoch_us(changed_at)) AS us FROM c)
SELECT day, count(*) AS n_changes, count(*) FILTER (WHERE us > 3600000000) AS n_late,
       max(us) / 1000000.0 AS max_delay_seconds
FROM d GROUP BY day
"""

CATALOG_SIZE_BY_DAY_SQL = """
WITH c AS (SELECT DISTINCT change_id, show_id, op, type, changed_at,
                  CAST(date_trunc('day', changed_at AT TIME ZONE 'UTC') AS DATE) AS day FROM title_changes),
days AS (SELECT CAST(unnest(generate_series(min(day) - 1, max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c HAVING count(*) > 0),
l AS (SELECT show_id, day, op, type FROM c QUALIFY row_number() OVER (PARTITION BY show_id, day ORDER BY changed_at DESC, change_id DESC) = 1),
shows AS (SELECT show_id FROM titles UNION SELECT show_id FROM c),
grid AS (SELECT g.day, g.show_id, l.op, l.type
         FROM (SELECT * FROM days CROSS JOIN shows) g ASOF LEFT JOIN l ON g.show_id = l.show_id AND g.day >= l.day),
held AS (SELECT day, show_id, type FROM grid WHERE op = 'upsert'
         UNION SELECT g.day, g.show_id, t.type FROM grid g JOIN titles t USING (show_id) WHERE g.op IS NULL),
kinds AS (SELECT unnest(['Movie', 'TV Show']) AS type),
n AS (SELECT d.day, k.type, count(h.show_id) AS n_titles, count(h.show_id) FILTER (WHERE p.show_id IS NULL) AS n_entered
      FROM days d CROSS JOIN kinds k LEFT JOIN held h ON h.day = d.day AND h.type = k.type
      LEFT JOIN held p ON p.day = d.day - 1 AND p.type = h.type AND p.show_id = h.show_id GROUP BY 1, 2)
SELECT n.day, n.type, n.n_titles, n.n_entered, b.n_titles + n.n_entered - n.n_titles AS n_left
FROM n JOIN n b ON b.day = n.day - 1 AND b.type = n.type
"""

MOST_CHANGED_TITLES_SQL = """
WITH c AS (SELECT DISTINCT change_id, show_id, op, changed_at FROM title_changes)
SELECT show_id, count(*) AS n_changes, count(*) FILTER (WHERE op = 'delete') AS n_deletes,
       max(changed_at) AS last_changed_at
FROM c GROUP BY show_id ORDER BY n_changes DESC, show_id LIMIT 10
"""
