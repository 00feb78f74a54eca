"""Co-occurrence pairs.

Pairs of one row's list are generated inside the row (no shuffle until the
final count).  Pairs of members sharing a key (members spread over several
rows of the key) come from a self-join of the members pre-aggregated per
key: a hot key costs one row per distinct member, not one per occurrence,
and adaptive execution can split a hot key's join partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pairs_of_sorted(arr: Column, left: str, right: str) -> Column:
    """All (x[i], x[j]) with i < j of a sorted array."""
    n = F.size(arr)

    def make(i):
        first = arr[i]
        return F.transform(
            F.slice(arr, i + 2, F.greatest(n - i - 1, F.lit(0))),
            lambda y: F.struct(first.alias(left), y.alias(right)),
        )

    return F.flatten(F.transform(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), make))


def row_pairs(members: Column, left: str, right: str) -> Column:
    """Unordered pairs of the distinct non-NULL members of one row's array,
    as structs (left < right in code-point order of the strings)."""
    distinct = F.array_sort(F.array_distinct(F.filter(members, lambda x: x.isNotNull())))
    return F.when(F.size(distinct) >= 2, _pairs_of_sorted(distinct, left, right)).otherwise(
        F.array().cast(f"array<struct<{left}:string,{right}:string>>")
    )


def count_row_pairs(df: DataFrame, members: Column, left: str, right: str, count_col: str) -> DataFrame:
    """One row per pair with the number of input rows listing both."""
    return (
        df.select(F.explode(row_pairs(members, left, right)).alias("p"))
        .groupBy(F.col("p").getField(left).alias(left), F.col("p").getField(right).alias(right))
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def count_key_pairs(
    entries: DataFrame, key: str, member: str, left: str, right: str, count_col: str, weighted: bool
) -> DataFrame:
    """Pairs of members sharing a key.

    ``weighted=False``: n = number of distinct keys whose member set holds both.
    ``weighted=True``: n = number of (entry, entry) pairs with equal key, i.e.
    the sum over keys of the product of the two members' multiplicities.
    """
    per_member = entries.where(F.col(key).isNotNull()).groupBy(key, member).agg(F.count(F.lit(1)).alias("w"))
    a = per_member.select(key, F.col(member).alias(left), F.col("w").alias("_wl"))
    b = per_member.select(key, F.col(member).alias(right), F.col("w").alias("_wr"))
    pairs = a.join(b, key).where(F.col(left) < F.col(right))
    value = F.sum(F.col("_wl") * F.col("_wr")) if weighted else F.count(F.lit(1))
    return pairs.groupBy(left, right).agg(value.cast("bigint").alias(count_col))
