"""Per-key sequences ordered by time, without one task per hot key.

A window partitioned by the key alone sends every row of a key to one task,
so a key holding a large share of the rows becomes a straggler.  Here each
key's timeline is cut into fixed time buckets: the window runs per (key,
bucket), and only the first row of each bucket (one row per bucket, found
by a partial aggregate) crosses bucket borders.  Task size is then bounded
by a key's rows per bucket, not by its total rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def time_bucket(ts: str, bucket_seconds: int) -> F.Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def with_next_time(
    df: DataFrame,
    key: str,
    ts: str,
    tie: str,
    out: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    drop_copies: bool = False,
) -> DataFrame:
    """Adds ``out``: the ``ts`` of the next row of the same key in (ts, tie)
    order, NULL for a key's last row.  (key, ts, tie) must be unique, or,
    with ``drop_copies``, rows sharing a ``tie`` value must be identical
    copies: they fall into the same (key, bucket) partition and all but one
    are dropped there, which saves a separate shuffle for deduplication."""
    b = df.withColumn("_bucket", time_bucket(ts, bucket_seconds))
    # Bucket borders only need each bucket's first time; copies do not
    # change a minimum, so this reads the input as it is.
    firsts = b.groupBy(key, "_bucket").agg(F.min(ts).alias("_first_ts"))
    b = b.repartition(key, "_bucket")
    if drop_copies:
        copies = Window.partitionBy(key, "_bucket", tie).orderBy(F.col(tie))
        b = b.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") == 1).drop("_copy")
    inner = Window.partitionBy(key, "_bucket").orderBy(F.col(ts), F.col(tie))
    b = b.withColumn("_next_in_bucket", F.lead(ts).over(inner))
    across = Window.partitionBy(key).orderBy("_bucket")
    firsts = firsts.withColumn("_next_bucket_ts", F.lead("_first_ts").over(across)).select(
        key, "_bucket", "_next_bucket_ts"
    )
    joined = b.join(firsts, [key, "_bucket"], "inner")
    return joined.withColumn(out, F.coalesce(F.col("_next_in_bucket"), F.col("_next_bucket_ts"))).drop(
        "_bucket", "_next_in_bucket", "_next_bucket_ts"
    )


def new_greatest(
    df: DataFrame, key: str, ts: str, version: list[str], bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Distinct (key, ts, *version) of the rows whose ``version`` is greater than
    that of every other row of the key with the same or an earlier ``ts``.

    What earlier buckets reached comes from a table with one row for each key
    and bucket."""
    order = F.struct(*version)
    rows = df.select(key, ts, *version).withColumn("_bucket", time_bucket(ts, bucket_seconds))
    reached = rows.groupBy(key, "_bucket").agg(F.max(order).alias("_reached"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    reached = reached.select(key, "_bucket", F.max("_reached").over(earlier).alias("_before"))
    # The range takes in all rows of the same instant.
    so_far = Window.partitionBy(key, "_bucket").orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("_now", F.max(order).over(so_far)).where(order == F.col("_now")).join(reached, [key, "_bucket"])
    return found.where(F.col("_before").isNull() | (order > F.col("_before"))).select(key, ts, *version).distinct()
