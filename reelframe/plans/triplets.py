"""Numeric measure tables: (id, value1, value2) triplets and their deltas.

Whole-table statistics (range, median) stay lazy one-row DataFrames joined
back by broadcast, so nothing returns to the driver and the plan remains
one Spark job graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions import safe_ratio
from reelframe.operators.merge import full_outer_additive
from reelframe.operators.quantiles import exact_quantile
from reelframe.sources.synthetic import random_values_for
from reelframe.sources.tables import read_table


def minmax_scaled(df: DataFrame, col: str = "value1") -> DataFrame:
    """``col`` rescaled to [0, 1] by its global range; NULL when the range is 0."""
    stats = df.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    scaled = F.try_divide((F.col(col) - F.col("_lo")).cast("double"), (F.col("_hi") - F.col("_lo")).cast("double"))
    return df.crossJoin(F.broadcast(stats)).withColumn(col, scaled).drop("_lo", "_hi")


def with_ratio(df: DataFrame) -> DataFrame:
    """Rescale value1, drop rows whose value2 is 0 or NULL, add value1 / value2."""
    scaled = minmax_scaled(df.select("id", "value1", "value2"))
    return scaled.where(F.col("value2") != 0).withColumn("ratio", safe_ratio("value1", "value2"))


def filter_at_quantile(df: DataFrame, p: float) -> DataFrame:
    """Rows whose ratio reaches the ceil(p*n)-th smallest non-NULL ratio."""
    ratios = with_ratio(df)
    threshold = exact_quantile(ratios, "ratio", p).select(F.col("value").alias("_t"))
    kept = ratios.crossJoin(F.broadcast(threshold)).where(F.col("ratio") >= F.col("_t"))
    return kept.select("id", "value1", "value2", "ratio")


def _triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "triplets")


def value_minmax_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """value1 of every triplet rescaled to [0, 1] by the table's range."""
    return minmax_scaled(_triplets(spark, data_dir).select("id", "value1", "value2"))


def ratio_median_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose ratio reaches the exact lower median ratio."""
    return filter_at_quantile(_triplets(spark, data_dir), 0.5)


def ratio_quantile_filter(spark: SparkSession, data_dir: str, p: float = 0.9) -> DataFrame:
    """Rows whose ratio reaches the exact p-quantile (default top decile)."""
    return filter_at_quantile(_triplets(spark, data_dir), p)


def exact_median_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of ratios and their exact lower median."""
    q = exact_quantile(with_ratio(_triplets(spark, data_dir)), "ratio", 0.5)
    return q.select(F.col("n").alias("n_ratios"), F.col("value").alias("median_ratio"))


def approx_median_ratio(spark: SparkSession, data_dir: str, accuracy: int = 100_000) -> DataFrame:
    """Count of ratios and a sketch median with rank error at most n/accuracy."""
    r = with_ratio(_triplets(spark, data_dir))
    return r.agg(
        F.count("ratio").alias("n_ratios"),
        F.percentile_approx("ratio", 0.5, accuracy).alias("median_ratio"),
    )


def additive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deltas added to triplets by id (full outer match) with the ratio recomputed."""
    left = _triplets(spark, data_dir)
    right = read_table(spark, data_dir, "triplet_deltas")
    merged = full_outer_additive(left, right, "id", {"value1": "double", "value2": "bigint"})
    return merged.withColumn("ratio", safe_ratio("value1", "value2"))


def generate_transform_merge(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A seeded random table with one row per triplet id, merged additively
    with the median-filtered triplets: the generate, transform and merge
    chain as one lazy plan."""
    trip = _triplets(spark, data_dir)
    generated = random_values_for(trip.select("id"), seed)
    transformed = filter_at_quantile(trip, 0.5)
    merged = full_outer_additive(generated, transformed, "id", {"value1": "double", "value2": "bigint"})
    return merged.withColumn("ratio", safe_ratio("value1", "value2"))


# ----------------------------------------------------- reference SQL (DuckDB)

_SCALED = """
s AS (SELECT min(value1) AS lo, max(value1) AS hi FROM triplets),
t AS (SELECT id, CASE WHEN hi = lo THEN NULL ELSE CAST(value1 - lo AS DOUBLE) / (hi - lo) END AS value1, value2
      FROM triplets, s)"""

_RATIOS = _SCALED + """,
r AS (SELECT id, value1, value2, value1 / value2 AS ratio FROM t WHERE value2 <> 0),
o AS (SELECT ratio, row_number() OVER (ORDER BY ratio) AS pos, count(*) OVER () AS n FROM r WHERE ratio IS NOT NULL)"""

VALUE_MINMAX_NORMALIZE_SQL = "WITH" + _SCALED + "\nSELECT id, value1, value2 FROM t"

EXACT_MEDIAN_RATIO_SQL = "WITH" + _RATIOS + """
SELECT (SELECT count(*) FROM o) AS n_ratios, (SELECT ratio FROM o WHERE pos = ceil(n * 0.5)) AS median_ratio
"""

RATIO_MEDIAN_FILTER_SQL = "WITH" + _RATIOS + """
SELECT id, value1, value2, ratio FROM r WHERE ratio >= (SELECT ratio FROM o WHERE pos = ceil(n * 0.5))
"""

RATIO_QUANTILE_FILTER_SQL = "WITH" + _RATIOS + """
SELECT id, value1, value2, ratio FROM r WHERE ratio >= (SELECT ratio FROM o WHERE pos = ceil(n * 0.9))
"""

ADDITIVE_MERGE_SQL = """
WITH m AS (
  SELECT coalesce(l.id, r.id) AS id,
         coalesce(CAST(l.value1 AS DOUBLE), 0) + coalesce(r.value1, 0) AS value1,
         CAST(coalesce(l.value2, 0) + coalesce(r.value2, 0) AS BIGINT) AS value2
  FROM triplets l FULL OUTER JOIN triplet_deltas r ON l.id = r.id)
SELECT id, value1, value2, CASE WHEN value2 = 0 THEN NULL ELSE value1 / value2 END AS ratio FROM m
"""

GENERATE_TRANSFORM_MERGE_SQL = "WITH" + _RATIOS + """,
f AS (SELECT id, value1, value2 FROM r WHERE ratio >= (SELECT ratio FROM o WHERE pos = ceil(n * 0.5))),
g AS (SELECT id,
             CAST(concat('0x', substr(md5(concat('42:value1:', CAST(id AS VARCHAR))), 1, 8)) AS BIGINT) % 51 AS value1,
             CAST(concat('0x', substr(md5(concat('42:value2:', CAST(id AS VARCHAR))), 1, 8)) AS BIGINT) % 6 AS value2
      FROM triplets),
m AS (SELECT coalesce(g.id, f.id) AS id,
             coalesce(CAST(g.value1 AS DOUBLE), 0) + coalesce(f.value1, 0) AS value1,
             CAST(coalesce(g.value2, 0) + coalesce(f.value2, 0) AS BIGINT) AS value2
      FROM g FULL OUTER JOIN f ON g.id = f.id)
SELECT id, value1, value2, CASE WHEN value2 = 0 THEN NULL ELSE value1 / value2 END AS ratio FROM m
"""
