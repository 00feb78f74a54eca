"""Standardised features and Euclidean k-means.

Rows are first grouped to distinct feature points with a row count, so each
pass reads the points, not the rows.  MLlib's weighted k-means does the fit.  A
pass over the points then confirms that the result is a true fixed point: every
row sits at its nearest centre (ties to the lower number) and every centre is the
mean of its rows.  Where a tie or rounding left it open, further passes settle it.
Centres are numbered by their lexicographic order.  Only the k centres (k x d
numbers) reach the driver.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def feature_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: mean_<c> and sd_<c> (sample standard deviation) per column."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"mean_{c}"), F.stddev_samp(c).alias(f"sd_{c}")]
    return df.agg(*aggs)


def standardize(df: DataFrame, cols: Sequence[str], stats: DataFrame, prefix: str = "z_") -> DataFrame:
    """Adds ``prefix + c`` = (c - mean) / sd; 0.0 when sd is 0 or undefined."""
    joined = df.crossJoin(F.broadcast(stats))
    for c in cols:
        sd, mean = F.col(f"sd_{c}"), F.col(f"mean_{c}")
        joined = joined.withColumn(
            prefix + c, F.when(sd.isNotNull() & (sd != 0), (F.col(c) - mean) / sd).otherwise(F.lit(0.0))
        )
    return joined.drop(*[f"mean_{c}" for c in cols], *[f"sd_{c}" for c in cols])


def nearest_centre(cols: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre by squared Euclidean distance; ties go to
    the lower index (struct order compares distance, then index)."""
    options = []
    for i, centre in enumerate(centres):
        dist = sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, centre))
        options.append(F.struct(dist.alias("d"), F.lit(i).alias("i")))
    return F.array_min(F.array(*options)).getField("i").cast("int")


def _distance_to_assigned(cols: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Squared distance of a row to the centre numbered in column ``_c``."""
    expr = None
    for i, centre in enumerate(centres):
        dist = sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, centre))
        expr = F.when(F.col("_c") == i, dist) if expr is None else expr.when(F.col("_c") == i, dist)
    return expr


@dataclass
class ClusterModel:
    """Feature names, standardising statistics and centres (standardised)."""

    features: list[str]
    means: list[float]
    sds: list[float]
    centres: list[list[float]]
    sizes: list[int]

    def assign(self, df: DataFrame, out: str = "cluster") -> DataFrame:
        """Standardise ``df``'s raw features with the stored statistics and
        add the nearest centre's number."""
        z = []
        for c, m, s in zip(self.features, self.means, self.sds):
            z.append(F.when(F.lit(s) != 0, (F.col(c) - F.lit(m)) / F.lit(s)).otherwise(F.lit(0.0)).alias(f"_z_{c}"))
        zcols = [f"_z_{c}" for c in self.features]
        return df.select("*", *z).withColumn(out, nearest_centre(zcols, self.centres)).drop(*zcols)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = []
        for i, (centre, size) in enumerate(zip(self.centres, self.sizes)):
            rows.append((i, *[float(v) for v in centre], int(size), *self.means, *self.sds))
        schema = ", ".join(
            ["cluster int"]
            + [f"c_{c} double" for c in self.features]
            + ["n_rows bigint"]
            + [f"mean_{c} double" for c in self.features]
            + [f"sd_{c} double" for c in self.features]
        )
        return spark.createDataFrame(rows, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Writes the model as one small Parquet table plus its feature list."""
        frame = self.to_frame(spark).coalesce(1)
        frame.write.mode("overwrite").option("reelframe.features", json.dumps(self.features)).parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, features: Sequence[str]) -> "ClusterModel":
        rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["cluster"])
        if not rows:
            raise ValueError(f"no clusters stored at {path}")
        f = list(features)
        return cls(
            features=f,
            means=[float(rows[0][f"mean_{c}"]) for c in f],
            sds=[float(rows[0][f"sd_{c}"]) for c in f],
            centres=[[float(r[f"c_{c}"]) for c in f] for r in rows],
            sizes=[int(r["n_rows"]) for r in rows],
        )


def fit_kmeans(
    df: DataFrame, cols: Sequence[str], k: int = 4, seed: int = 42, max_iterations: int = 300
) -> ClusterModel:
    """Fit k-means on standardised ``cols`` of ``df``.

    MLlib runs until its centres stand still, for ``max_iterations`` at most.  It
    gets the points in a fixed order, so equal rows give equal clusters however they
    are stored.  The passes after it sum coordinates as decimals, which makes them
    exact, and end when the centres come back to where they were."""
    stats_row = feature_stats(df, cols).collect()[0]
    means = [float(stats_row[f"mean_{c}"]) if stats_row[f"mean_{c}"] is not None else 0.0 for c in cols]
    sds = [float(stats_row[f"sd_{c}"]) if stats_row[f"sd_{c}"] is not None else 0.0 for c in cols]
    zcols = [f"_z_{c}" for c in cols]
    z_exprs = [
        (F.when(F.lit(s) != 0, (F.col(c) - F.lit(m)) / F.lit(s)).otherwise(F.lit(0.0))).alias(z)
        for c, m, s, z in zip(cols, means, sds, zcols)
    ]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).repartition(parts, *cols).sortWithinPartitions(*cols).select(*z_exprs, "_n")
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    sums = [F.sum((F.col(z) * F.col("_n")).cast("decimal(38,15)")).cast("double").alias(z) for z in zcols]
    try:
        assembled = VectorAssembler(inputCols=zcols, outputCol="_v").transform(points)
        seeded = KMeans(
            k=k, seed=seed, featuresCol="_v", predictionCol="_p", weightCol="_n", maxIter=max_iterations, tol=1e-9
        ).fit(assembled)
        centres = sorted(list(map(float, c)) for c in seeded.clusterCenters())
        seen = []
        while centres not in seen:
            seen.append(centres)
            label = nearest_centre(zcols, centres)
            moved = [list(c) for c in centres]
            sizes = [0] * len(centres)
            for r in points.groupBy(label.alias("_c")).agg(F.sum("_n").alias("_n"), *sums).collect():
                moved[r["_c"]] = [r[z] / r["_n"] for z in zcols]
                sizes[r["_c"]] = int(r["_n"])
            empty = [i for i, n in enumerate(sizes) if n == 0]
            if empty:
                # Each empty centre moves to the point farthest from its own centre.
                far = (
                    points.withColumn("_c", label)
                    .orderBy(_distance_to_assigned(zcols, centres).desc(), *zcols)
                    .limit(len(empty) + len(centres))
                    .select(*zcols)
                    .collect()
                )
                for i, point in zip(empty, [list(r) for r in far if list(r) not in moved]):
                    moved[i] = point
            last, centres = centres, sorted(moved)
        return ClusterModel(list(cols), means, sds, last, sizes)
    finally:
        points.unpersist()
