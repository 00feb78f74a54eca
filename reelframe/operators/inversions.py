"""Per-key inversion counts between two orders, without pairing rows.

For rows with a key, a version order K (a time plus a tie-breaking id) and
an arrival time I, ``newer_arrived_earlier`` counts for each row c

    n(c) = #{d of the same key : K(d) > K(c) and I(d) < I(c)}.

Arrival time is cut into buckets of width W.  For c arriving in bucket T:

    n(c) = P(T) - kpos(c) + Q(c) + B(c)

* P(T): rows of the key arriving before T (cumulative bucket counts);
* kpos(c): rows with K <= K(c) (cumulative version-bucket counts plus the
  rank inside c's version bucket);
* Q(c): rows with K <= K(c) arriving at or after T.  A row can only count
  for buckets T between the bucket of (its version time - s) and its own
  arrival bucket, where s is the largest amount by which any version time
  exceeds its arrival time (0 for clean data), so each row is copied into
  those buckets only and Q is a running count per (key, bucket);
* B(c): rows arriving in the same bucket before c with a greater K.  Ranked by
  arrival, two rows of a bucket differ in one highest binary digit: the earlier
  has 0 there, the later 1, and all digits above are equal.  So each row joins
  one half of a block per digit, and a running count by falling K over the
  block adds up its earlier, newer rows.

Every window and group is one (key, bucket), so task size follows a key's
arrival rate and its changes' delays, not its total number of rows, and no
pairs of rows are generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucket(micros, width_us: int):
    return F.floor(micros / F.lit(width_us)).cast("long")


def newer_arrived_earlier(
    rows: DataFrame,
    key: str,
    version_ts: str,
    version_id: str,
    arrival_ts: str,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """(version_id, n) for every row; (key, version_ts, version_id) must be unique."""
    width = bucket_seconds * 1_000_000
    base = rows.select(
        F.col(key).alias("key"),
        F.col(version_id).alias("rid"),
        F.unix_micros(version_ts).alias("k_us"),
        F.unix_micros(arrival_ts).alias("i_us"),
    )
    base = base.withColumns({"kb": _bucket(F.col("k_us"), width), "ib": _bucket(F.col("i_us"), width)})
    skew = base.agg(F.greatest(F.max(F.col("k_us") - F.col("i_us")), F.lit(0)).alias("s"))

    # P(T): arrivals of the key before bucket T.
    per_arrival_bucket = base.groupBy("key", "ib").agg(F.count(F.lit(1)).alias("m"))
    before = Window.partitionBy("key").orderBy("ib").rowsBetween(Window.unboundedPreceding, -1)
    p = per_arrival_bucket.withColumn("p", F.coalesce(F.sum("m").over(before), F.lit(0))).select("key", "ib", "p")

    # kpos(c): rows with K <= K(c).
    per_version_bucket = base.groupBy("key", "kb").agg(F.count(F.lit(1)).alias("m"))
    kbefore_w = Window.partitionBy("key").orderBy("kb").rowsBetween(Window.unboundedPreceding, -1)
    kbefore = per_version_bucket.withColumn("kb_before", F.coalesce(F.sum("m").over(kbefore_w), F.lit(0))).select(
        "key", "kb", "kb_before"
    )
    within = Window.partitionBy("key", "kb").orderBy("k_us", "rid")
    kpos = base.withColumn("r", F.row_number().over(within)).join(kbefore, ["key", "kb"]).select(
        "rid", (F.col("kb_before") + F.col("r")).alias("kpos")
    )

    # Q(c): rows with K <= K(c) arriving at or after c's bucket.
    points = base.crossJoin(F.broadcast(skew)).select(
        "key",
        F.explode(F.sequence(_bucket(F.col("k_us") - F.col("s"), width), F.col("ib"))).alias("t"),
        "k_us",
        "rid",
        F.lit(0).alias("kind"),
    )
    queries = base.select("key", F.col("ib").alias("t"), "k_us", "rid", F.lit(1).alias("kind"))
    running = Window.partitionBy("key", "t").orderBy("k_us", "rid", "kind").rowsBetween(Window.unboundedPreceding, 0)
    q = (
        points.unionByName(queries)
        .withColumn("q", F.sum(F.when(F.col("kind") == 0, 1).otherwise(0)).over(running))
        .where(F.col("kind") == 1)
        .select("rid", "q")
    )

    # B(c): inversions among arrivals of the same bucket.
    same = Window.partitionBy("key", "ib")
    ranked = base.withColumn("a", F.dense_rank().over(same.orderBy("i_us")) - 1).withColumn("last", F.max("a").over(same))
    digits = ranked.where(F.col("last") > 0).select(
        "key", "ib", "rid", "k_us", "a", F.explode(F.sequence(F.lit(0), F.length(F.bin("last")) - 1)).alias("digit")
    )
    halves = digits.withColumns(
        {"block": F.expr("shiftright(a, digit + 1)"), "later": F.expr("shiftright(a, digit) & 1")}
    )
    newer = Window.partitionBy("key", "ib", "digit", "block").orderBy(F.desc("k_us"), F.desc("rid"))
    b = (
        halves.withColumn("b", F.sum(1 - F.col("later")).over(newer.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("later") == 1)
        .groupBy("rid")
        .agg(F.sum("b").alias("b"))
    )

    out = (
        base.join(p, ["key", "ib"])
        .join(kpos, "rid")
        .join(q, "rid")
        .join(b, "rid", "left")
        .select("rid", (F.col("p") - F.col("kpos") + F.col("q") + F.coalesce(F.col("b"), F.lit(0))).alias("n"))
    )
    return out.withColumnRenamed("rid", version_id)
