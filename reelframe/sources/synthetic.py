"""Seeded random triplets (id, value1 in 0..50, value2 in 0..5).

Each value depends only on the seed, the column name and the id (the
first 32 bits of an MD5 digest), so any partitioning gives the same table
and nothing is generated on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Inclusive value ranges of the generated columns.
VALUE_RANGES = {"value1": (0, 50), "value2": (0, 5)}


def seeded_value(seed: int, column: str, key: Column, lo: int, hi: int) -> Column:
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(column), key.cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (F.lit(lo) + h % F.lit(hi - lo + 1)).cast("bigint")


def random_values_for(keys: DataFrame, seed: int, key: str = "id") -> DataFrame:
    """One generated row per row of ``keys``."""
    k = F.col(key)
    return keys.select(
        k.alias("id"), *[seeded_value(seed, c, k, lo, hi).alias(c) for c, (lo, hi) in VALUE_RANGES.items()]
    )


def random_triplets(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """n rows with unique ids 0..n-1."""
    return random_values_for(spark.range(n), seed)
