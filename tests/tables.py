"""Write small hand-built tables as Parquet so library queries can read them."""

from __future__ import annotations

import os

from reelframe.sources.tables import SCHEMAS


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, SCHEMAS[name])
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
