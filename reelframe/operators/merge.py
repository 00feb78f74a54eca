"""Keyed merges: additive merges of measure tables and latest-wins upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def full_outer_additive(
    left: DataFrame, right: DataFrame, key: str, measures: dict[str, str]
) -> DataFrame:
    """Full outer equi-join on ``key`` summing each measure, a missing side or
    NULL counting 0.  NULL keys never match.

    Planned as (right LEFT JOIN left) UNION (left ANTI JOIN distinct right
    keys), which returns exactly the rows of a full outer join but lets
    adaptive execution split a hot key on the right side, which it cannot do
    for a full outer join.  ``measures`` maps column name to output type.
    """
    l = left.select(F.col(key).alias("_k"), *[F.col(m).alias(f"_l_{m}") for m in measures])
    r = right.select(F.col(key).alias("_k"), *[F.col(m).alias(f"_r_{m}") for m in measures])
    matched = r.join(l, "_k", "left")
    right_keys = r.select("_k").where(F.col("_k").isNotNull()).distinct()
    left_only = l.join(right_keys, "_k", "left_anti")
    for m in measures:
        left_only = left_only.withColumn(f"_r_{m}", F.lit(None))
    both = matched.unionByName(left_only)
    out = [F.col("_k").alias(key)]
    for m, typ in measures.items():
        total = F.coalesce(F.col(f"_l_{m}").cast(typ), F.lit(0).cast(typ)) + F.coalesce(
            F.col(f"_r_{m}").cast(typ), F.lit(0).cast(typ)
        )
        out.append(total.cast(typ).alias(m))
    return both.select(*out)


def latest_per_key(
    df: DataFrame, key: str | Sequence[str], order: Sequence[str], payload: Sequence[str]
) -> DataFrame:
    """Per key, the row with the greatest ``order`` tuple, with its payload.

    A max over a struct: it combines partially on the map side, so a key
    holding a large share of the rows still leaves only one row per task
    before the shuffle, and duplicates of a row cost nothing."""
    keys = [key] if isinstance(key, str) else list(key)
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload]))
    return df.groupBy(*keys).agg(best.alias("_w")).select(
        *keys, *[F.col("_w").getField(c).alias(c) for c in (*order, *payload)]
    )


def consistent_records(df: DataFrame, key: str) -> DataFrame:
    """Per non-NULL key (key, record, consistent): whether all its rows are copies of
    each other, NULL equal to NULL, and one of them as a struct of the other columns.

    The smallest and the largest record are equal only if all are.  Both combine on
    the map side, so a key on very many rows costs no more than others."""
    record = F.struct(*[F.col(c) for c in df.columns if c != key])
    ends = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(record).alias("record"), F.max(record).alias("_last"))
    return ends.select(key, "record", F.col("record").eqNullSafe(F.col("_last")).alias("consistent"))
