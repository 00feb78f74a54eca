"""CSV files on storage, read with a header and inferred or given types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_csv(spark: SparkSession, path: str, schema: str | None = None, **options: str) -> DataFrame:
    """Read CSV with a header line.  Without ``schema`` the types are
    inferred (an extra pass over the data); give a schema in production.
    Pass ``multiLine="true", escape='"'`` for fields holding doubled quotes
    or line breaks; Spark's defaults split such records wrongly."""
    reader = spark.read.option("header", "true")
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)
