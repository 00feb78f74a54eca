"""Exact and approximate order statistics without funnelling the data
through one task.

``exact_quantile`` counts each distinct value once and then narrows the range
that holds the ceil(p*n)-th smallest value: a pass counts the values per
equal-width part of the range, and the part that reaches the wanted rank,
cut to its own smallest and largest value, is the next range.  It ends when a
single value is left, mostly after two to four passes.  Every pass is a
partial aggregate that returns at most ``parts`` + 2 rows, so no task orders
or holds the values.
"""

from __future__ import annotations

from math import isnan

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.functions.numeric import rank_for_fraction


def exact_quantile(df: DataFrame, col: str, p: float, parts: int = 1024) -> DataFrame:
    """One row: ``n`` (non-NULL values) and ``value`` = the ceil(p*n)-th
    smallest of them (lower median for p = 0.5); NULL value when n = 0.  NaN
    counts as the greatest value."""
    x = F.col("x")
    values = df.select(F.col(col).cast("double").alias("x")).where(x.isNotNull())
    counts = values.groupBy("x").agg(F.count(F.lit(1)).alias("k")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        whole = counts.agg(F.coalesce(F.sum("k"), F.lit(0)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"))
        n, rank, lo, hi = whole.select("n", rank_for_fraction(p, F.col("n")), "lo", "hi").first()
        while lo != hi and not isnan(lo):
            # Both ends get parts of their own, so every pass narrows the range.
            part = F.when(x == lo, -1).when(x == hi, parts).otherwise(F.floor((x - lo) / (hi - lo) * parts))
            inside = counts.where(x.between(lo, hi)).groupBy(part.alias("part"))
            for found in sorted(inside.agg(F.sum("k").alias("k"), F.min("x").alias("lo"), F.max("x").alias("hi")).collect()):
                if rank <= found.k:
                    lo, hi = found.lo, found.hi
                    break
                rank -= found.k
        return df.sparkSession.createDataFrame([(n, lo)], "n bigint, value double")
    finally:
        counts.unpersist()


def approx_quantiles(df: DataFrame, col: str, ps: list[float], accuracy: int = 10_000) -> DataFrame:
    """One row per p: (p, value) from a mergeable sketch whose rank error is
    at most n/accuracy.  NULL values when there is no input."""
    arr = df.agg(F.percentile_approx(F.col(col), ps, accuracy).alias("q"))
    rows = F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col("q").alias("v"))
    return arr.select(F.explode(F.when(F.col("q").isNotNull(), rows).otherwise(
        F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"),
                     F.array_repeat(F.lit(None).cast("double"), len(ps)).alias("v")))).alias("z")).select(
        F.col("z.p").alias("p"), F.col("z.v").alias("value")
    )
