"""Exactly-once keyed tables for ``foreachBatch`` sinks.

Each micro-batch writes a complete new version of the table (one or more
named parts) under ``_v/<batch id>`` and then a commit marker under
``_commits``.  A batch whose id is already committed is skipped, so a batch
replayed after a failure is applied once.  Readers see the latest committed
version only.  Versions this store object wrote earlier in the same run
are removed once a newer one is committed; folders from earlier runs are
left in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.session import delete_path, list_names, write_text


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str, initial: dict[str, Callable[[], DataFrame]]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = initial
        self._written: list[int] = []

    def last_committed(self) -> int | None:
        ids = [int(n) for n in list_names(self.spark, f"{self.root}/_commits") if n.isdigit()]
        return max(ids) if ids else None

    def read(self, part: str) -> DataFrame:
        version = self.last_committed()
        if version is None:
            return self.initial[part]()
        return self.spark.read.parquet(f"{self.root}/_v/{version}/{part}")

    def commit(self, batch_id: int, parts: dict[str, DataFrame]) -> bool:
        """Write and commit version ``batch_id``; False if already committed."""
        previous = self.last_committed()
        if previous is not None and batch_id <= previous:
            return False
        for name, df in parts.items():
            df.write.mode("overwrite").parquet(f"{self.root}/_v/{batch_id}/{name}")
        write_text(self.spark, f"{self.root}/_commits/{batch_id}", "")
        for old in [v for v in self._written if v < batch_id]:
            delete_path(self.spark, f"{self.root}/_v/{old}")
        self._written = [v for v in self._written if v >= batch_id] + [batch_id]
        return True


class BatchLog:
    """Per-batch results written into ``batches/batch=<id>`` folders and
    resolved on read, with compaction into ``base/upto=<id>``.

    ``resolve`` folds rows (from a base and later batches) into one row per
    key and must be associative, so resolving a base together with newer
    batches equals resolving everything.  A replayed batch overwrites its
    own folder, so each batch counts once."""

    def __init__(self, spark: SparkSession, root: str, schema: str, resolve: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.resolve = resolve

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/batches/batch={batch_id}")

    def _ids(self, folder: str, prefix: str) -> list[int]:
        names = list_names(self.spark, f"{self.root}/{folder}")
        return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix) and n[len(prefix):].isdigit())

    def _base(self) -> int | None:
        done = [int(n) for n in list_names(self.spark, f"{self.root}/base/_done") if n.isdigit()]
        return max(done) if done else None

    def rows(self) -> DataFrame:
        """Unresolved rows: the latest base plus the batches after it."""
        base_id = self._base()
        batches = self._ids("batches", "batch=")
        newer = [b for b in batches if base_id is None or b > base_id]
        parts = []
        if base_id is not None:
            parts.append(self.spark.read.schema(self.schema).parquet(f"{self.root}/base/upto={base_id}"))
        if newer:
            logged = self.spark.read.schema(self.schema + ", batch bigint").parquet(f"{self.root}/batches")
            parts.append(logged.where(F.col("batch") > (base_id if base_id is not None else -1)).drop("batch"))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read(self) -> DataFrame:
        return self.resolve(self.rows())

    def compact(self, min_batches: int = 20) -> bool:
        """Write the resolved rows as a new base once at least
        ``min_batches`` batches have arrived since the last base."""
        base_id = self._base()
        newer = [b for b in self._ids("batches", "batch=") if base_id is None or b > base_id]
        if len(newer) < min_batches:
            return False
        upto = max(newer)
        self.read().write.mode("overwrite").parquet(f"{self.root}/base/upto={upto}")
        write_text(self.spark, f"{self.root}/base/_done/{upto}", "")
        return True
