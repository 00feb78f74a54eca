"""Ranking operators: global top-k, per-group top ranks, per-group winner."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows of a total order.  Sort and limit stay adjacent so
    Spark plans a per-partition top-k followed by one small merge."""
    return df.orderBy(*order).limit(k)


def top_ranks_per_group(
    df: DataFrame, group_cols: Sequence[str], value_col: str, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows whose dense rank of ``value_col`` (descending) within the group is
    at most ``n``; ties share a rank, so a group may return more than ``n``
    rows.  Feed it pre-aggregated rows: the window then sorts one row per
    distinct value, and Spark pushes a group limit below the window."""
    w = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc())
    return df.withColumn(rank_col, F.dense_rank().over(w)).where(F.col(rank_col) <= n)


def winner_per_group(
    df: DataFrame, group_cols: Sequence[str], count_col: str, tie_col: str
) -> DataFrame:
    """Per group, the row with the highest ``count_col``; ties go to the
    smallest ``tie_col``.  Expressed as an aggregate of a struct, so it
    combines partially before the shuffle and never sorts a whole group."""
    best = F.min(F.struct((-F.col(count_col)).alias("neg"), F.col(tie_col).alias("tie")))
    return (
        df.groupBy(*group_cols)
        .agg(best.alias("_best"))
        .select(*group_cols, F.col("_best.tie").alias(tie_col), (-F.col("_best.neg")).alias(count_col))
    )
