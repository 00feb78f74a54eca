"""The last event before each of many moments, per key.

A window over a key's whole timeline would put a busy key into one task.  So time is
cut into days: within a day events and moments are sorted together, and what a day
inherits comes from a table with one row for each key and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.functions import epoch_day


def with_last_event(moments: DataFrame, events: DataFrame, key: str, at: str, event: str, event_at: str) -> DataFrame:
    """``moments`` with ``event``, the newest of ``events`` (key, event, event_at) of
    the same key that isn't after ``at``, ties to the greatest ``event``; NULL if
    there is none.  Repeated events change nothing."""
    day = "_day"
    known = events.select(key, event, F.col(event_at).alias("_at"), epoch_day(event_at).alias(day)).distinct()
    known = known.join(moments.select(key).distinct(), key, "left_semi")
    rows = moments.select(key, F.col(at).alias("_at"), epoch_day(at).alias(day), F.struct("*").alias("_moment"))
    both = rows.unionByName(known, allowMissingColumns=True)

    last = known.groupBy(key, day).agg(F.max(F.struct("_at", event)).alias("_last"))
    days = both.select(key, day).distinct().join(last, [key, day], "left")
    earlier = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, day, F.last(F.col(f"_last.{event}"), ignorenulls=True).over(earlier).alias("_before"))

    # At one instant events come before moments, the greatest event last.
    order = Window.partitionBy(key, day).orderBy("_at", F.col("_moment").isNotNull(), event)
    found = both.withColumn("_now", F.last(event, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return found.where("_moment IS NOT NULL").join(days, [key, day]).select("_moment.*", F.coalesce("_now", "_before").alias(event))
