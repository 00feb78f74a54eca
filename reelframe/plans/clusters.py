"""Content clustering of the catalog over minutes, release year and cast size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions import clean_numeric, list_size, unit_quantity
from reelframe.operators.clustering import ClusterModel, feature_stats, fit_kmeans, standardize
from reelframe.plans.catalog import load_normalized
from reelframe.session import claim_output, fresh_work_path
from reelframe.sources.tables import read_table

FEATURES = ["duration_min", "release_year", "size_cast"]


def content_features(normalized: DataFrame) -> DataFrame:
    """Raw features: minutes (0 when unreadable), release year (0 unless
    all ASCII digits) and number of cast pieces (0 when NULL)."""
    return normalized.withColumns(
        {
            "duration_min": F.coalesce(F.col("duration_min").cast("double"), F.lit(0.0)),
            "release_year": clean_numeric("release_year"),
            "size_cast": F.when(F.col("cast").isNull(), F.lit(0.0)).otherwise(list_size("cast").cast("double")),
        }
    )


def cluster_titles(normalized: DataFrame, k: int = 4, seed: int = 42) -> tuple[DataFrame, ClusterModel]:
    feats = content_features(normalized).select("show_id", "title", "type", *FEATURES)
    model = fit_kmeans(feats, FEATURES, k=k, seed=seed)
    return model.assign(feats), model


def cluster_contents(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Every title labelled with one of ``k`` k-means clusters (unscaled features)."""
    labelled, _ = cluster_titles(load_normalized(spark, data_dir), k, seed)
    return labelled


def content_feature_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title's features as z-scores over the whole catalog."""
    feats = content_features(load_normalized(spark, data_dir)).select("show_id", "title", *FEATURES)
    z = standardize(feats, FEATURES, feature_stats(feats, FEATURES))
    return z.select("show_id", "title", *[f"z_{c}" for c in FEATURES])


def content_cluster_fit(
    spark: SparkSession, data_dir: str, model_path: str | None = None, k: int = 4, seed: int = 42
) -> DataFrame:
    """Fit the catalog's clusters, save the model, return its centres and statistics."""
    feats = content_features(load_normalized(spark, data_dir)).select(*FEATURES)
    model = fit_kmeans(feats, FEATURES, k=k, seed=seed)
    path = f"{claim_output(spark, model_path or fresh_work_path(spark, 'models', 'content_clusters'))}/model"
    model.save(spark, path)
    return spark.read.parquet(path)


def content_cluster_assign(
    spark: SparkSession, data_dir: str, model: ClusterModel | None = None, model_path: str | None = None
) -> DataFrame:
    """Label each distinct upsert of the change feed with its nearest centre.

    The centres come from ``model``, or a model saved at ``model_path``, or
    else are fitted on the catalog snapshot of the same folder."""
    if model is None:
        if model_path is None:
            feats = content_features(load_normalized(spark, data_dir)).select(*FEATURES)
            model = fit_kmeans(feats, FEATURES)
        else:
            model = ClusterModel.load(spark, f"{model_path.rstrip('/')}/model", FEATURES)
    changes = read_table(spark, data_dir, "title_changes").where(F.col("op") == "upsert").dropDuplicates(["change_id"])
    raw = changes.select("change_id", "show_id", "duration", "release_year", "cast")
    feats = content_features(raw.withColumn("duration_min", unit_quantity("duration", "min")))
    return model.assign(feats).select("change_id", "show_id", "cluster")


# ----------------------------------------------------- reference SQL (DuckDB)

CONTENT_FEATURE_STANDARDIZE_SQL = """
WITH f AS (
  SELECT show_id, title,
         coalesce(CASE WHEN contains(duration, 'min')
                       THEN TRY_CAST(NULLIF(regexp_extract(duration, '([0-9]+)', 1), '') AS INTEGER) END, 0)::DOUBLE AS d,
         CASE WHEN regexp_full_match(release_year, '[0-9]+') THEN CAST(release_year AS DOUBLE) ELSE 0.0 END AS y,
         CASE WHEN "cast" IS NULL THEN 0.0 ELSE len(string_split("cast", ', '))::DOUBLE END AS c
  FROM titles),
s AS (SELECT avg(d) AS md, stddev_samp(d) AS sd, avg(y) AS my, stddev_samp(y) AS sy,
             avg(c) AS mc, stddev_samp(c) AS sc FROM f)
SELECT show_id, title,
       CASE WHEN sd > 0 THEN (d - md) / sd ELSE 0.0 END AS z_duration_min,
       CASE WHEN sy > 0 THEN (y - my) / sy ELSE 0.0 END AS z_release_year,
       CASE WHEN sc > 0 THEN (c - mc) / sc ELSE 0.0 END AS z_size_cast
FROM f, s
"""
