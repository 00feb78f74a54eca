"""Data-quality checks over the catalog snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions import parse_long_date, split_list, trim_space, unit_quantity
from reelframe.plans.catalog import CONTENT_TYPES
from reelframe.sources.tables import CATALOG_COLUMNS, TITLE_COLUMNS, read_table

LIST_COLUMNS = ("cast", "country", "listed_in")


def record_copies(titles: DataFrame) -> DataFrame:
    """Distinct records (all twelve columns, NULL equal to NULL) with copy counts."""
    return titles.groupBy(*TITLE_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def quality_counts(titles: DataFrame) -> DataFrame:
    """One row per check: (check, n)."""
    t = titles.select(*TITLE_COLUMNS)
    checks: list[tuple[str, F.Column]] = [("rows", F.count(F.lit(1)))]
    for c in CATALOG_COLUMNS:
        checks.append((f"null_{c}", F.count_if(F.col(c).isNull())))
    valid_type = F.col("type").isin(*CONTENT_TYPES)
    checks += [
        ("type_invalid", F.count_if(F.col("type").isNull() | ~valid_type)),
        ("date_added_unreadable", F.count_if(F.col("date_added").isNotNull() & parse_long_date("date_added").isNull())),
        ("date_added_padded", F.count_if(F.col("date_added") != trim_space("date_added"))),
        ("release_year_invalid", F.count_if(~F.col("release_year").rlike(r"\A[0-9]{4}\z"))),
        (
            "duration_unreadable",
            F.count_if(
                F.col("duration").isNotNull()
                & unit_quantity("duration", "min").isNull()
                & unit_quantity("duration", "Season").isNull()
            ),
        ),
    ]
    for c in LIST_COLUMNS:
        checks.append((f"{c}_empty_piece", F.count_if(F.array_contains(split_list(c), ""))))
    row_checks = t.agg(*[expr.alias(name) for name, expr in checks])

    per_show = record_copies(t).groupBy("show_id").agg(F.count(F.lit(1)).alias("n_records"))
    record_checks = per_show.agg(
        F.coalesce(F.sum("n_records"), F.lit(0)).alias("_distinct"),
        F.count_if(F.col("n_records") >= 2).alias("reused_show_id"),
    )
    both = row_checks.crossJoin(record_checks).withColumn("repeated_rows", F.col("rows") - F.col("_distinct"))
    names = [name for name, _ in checks] + ["repeated_rows", "reused_show_id"]
    pairs = F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("n")) for n in names])
    return both.select(F.explode(pairs).alias("r")).select("r.check", "r.n")


def catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of nulls, unreadable values, padding, empty pieces, repeats and reused ids."""
    return quality_counts(read_table(spark, data_dir, "titles"))


def catalog_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog records occurring more than once, with their copy counts."""
    return record_copies(read_table(spark, data_dir, "titles")).where(F.col("n_copies") >= 2)


def conflicting_show_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show ids carrying two or more different records."""
    copies = record_copies(read_table(spark, data_dir, "titles"))
    per_show = copies.groupBy("show_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("n_copies").cast("bigint").alias("n_rows")
    )
    return per_show.where(F.col("n_records") >= 2)


# ----------------------------------------------------- reference SQL (DuckDB)

_ALL = ", ".join(f'"{c}"' for c in TITLE_COLUMNS)

CATALOG_EXACT_DUPLICATES_SQL = f"SELECT {_ALL}, count(*) AS n_copies FROM titles GROUP BY ALL HAVING count(*) >= 2"

CONFLICTING_SHOW_IDS_SQL = f"""
WITH d AS (SELECT {_ALL}, count(*) AS k FROM titles GROUP BY ALL)
SELECT show_id, count(*) AS n_records, CAST(sum(k) AS BIGINT) AS n_rows FROM d GROUP BY show_id HAVING count(*) >= 2
"""

_NULLS = "\n".join(f"  UNION ALL SELECT 'null_{c}', count(*) FILTER (WHERE \"{c}\" IS NULL) FROM titles" for c in CATALOG_COLUMNS)
_EMPTY = "\n".join(
    f"  UNION ALL SELECT '{c}_empty_piece', count(*) FILTER (WHERE list_contains(string_split(\"{c}\", ', '), '')) FROM titles"
    for c in LIST_COLUMNS
)

CATALOG_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT {_ALL}, count(*) AS k FROM titles GROUP BY ALL),
s AS (SELECT show_id, count(*) AS r FROM d GROUP BY show_id)
SELECT 'rows' AS "check", count(*) AS n FROM titles
{_NULLS}
  UNION ALL SELECT 'type_invalid', count(*) FILTER (WHERE type IS NULL OR type NOT IN ('Movie', 'TV Show')) FROM titles
  UNION ALL SELECT 'date_added_unreadable', count(*) FILTER (WHERE date_added IS NOT NULL AND
      try_strptime(regexp_replace(date_added, '^\\s+|\\s+$', '', 'g'), '%B %d, %Y') IS NULL) FROM titles
  UNION ALL SELECT 'date_added_padded', count(*) FILTER (WHERE date_added <> regexp_replace(date_added, '^\\s+|\\s+$', '', 'g')) FROM titles
  UNION ALL SELECT 'release_year_invalid', count(*) FILTER (WHERE release_year IS NOT NULL AND NOT regexp_full_match(release_year, '[0-9]{{4}}')) FROM titles
  UNION ALL SELECT 'duration_unreadable', count(*) FILTER (WHERE duration IS NOT NULL AND
      (NOT contains(duration, 'min') OR TRY_CAST(NULLIF(regexp_extract(duration, '([0-9]+)', 1), '') AS INTEGER) IS NULL) AND
      (NOT contains(duration, 'Season') OR TRY_CAST(NULLIF(regexp_extract(duration, '([0-9]+)', 1), '') AS INTEGER) IS NULL)) FROM titles
{_EMPTY}
  UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM titles) - (SELECT count(*) FROM d)
  UNION ALL SELECT 'reused_show_id', count(*) FILTER (WHERE r >= 2) FROM s
"""
