"""Exact duplicates by a tree-merge of sorted digest runs.

Each partition sorts the digests of its texts into a run that holds one entry
per digest: how many texts it stands for and the largest document among them.
Then the partitions exchange runs in rounds.  In a round, ``fan_in`` partitions
split their runs by digest into as many parts, and each of them merges one part
of all.  Two partitions swap halves if ``fan_in`` is 2.  After the last round every
digest has one entry in one partition.

A partition only ever reads from ``fan_in`` others, and an entry never meets more
than ``fan_in`` equal ones in a round, so a text that fills a third of the table
costs no more than any other.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.session import checkpoint_root


def normalised(text: Column) -> Column:
    """The text as compared: A-Z lower-cased, nothing else changed, NULL as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def merge_equals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first of neighbouring entries with the same digest and length, with the
    group sizes of all added up."""
    held = None  # The last entry, which may go on in the next batch.
    for batch in batches:
        if not batch.num_rows:
            continue
        if held:
            batch = pa.concat_batches([held, batch])
        changes = [pc.not_equal(batch[c][1:], batch[c][:-1]).to_numpy(zero_copy_only=False) for c in ("text_sha256", "n_bytes")]
        firsts = np.flatnonzero(np.concatenate([[True], changes[0] | changes[1]]))
        sizes = pa.array(np.add.reduceat(batch["group_size"].to_numpy(), firsts))
        at = batch.schema.get_field_index("group_size")
        merged = batch.take(pa.array(firsts)).set_column(at, batch.schema.field(at), sizes)
        held = merged.slice(merged.num_rows - 1)
        yield merged.slice(0, merged.num_rows - 1)
    if held:
        yield held


def exchange_sizes(partitions: int, fan_in: int) -> list[int]:
    """How many partitions exchange runs in each round, at most ``fan_in``, so that
    all of them are connected in the end."""
    sizes = []
    while partitions > 1:
        sizes.append(min(fan_in, partitions))
        partitions = -(-partitions // fan_in)
    return sizes


def merge_runs(digests: DataFrame, fan_in: int = 8) -> DataFrame:
    """One row per digest: (text_sha256, n_bytes, keep_id, keep_row, group_size) from
    rows (row, doc_id, text_sha256, n_bytes); the largest (doc_id, row) is kept.

    The byte length is part of the key, so an entry is merged only with texts
    of the same digest and length."""
    sizes = exchange_sizes(digests.rdd.getNumPartitions(), fan_in)
    partitions = int(np.prod(sizes, dtype=int))
    order = ["text_sha256", "n_bytes", F.desc_nulls_last("keep_id"), F.desc("keep_row")]

    def merged(runs: DataFrame) -> DataFrame:
        return runs.sortWithinPartitions(*order).mapInArrow(merge_equals, runs.schema)

    runs = merged(digests.select(
        "text_sha256", "n_bytes", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"), F.lit(1).cast("bigint").alias("group_size")
    ))
    # A partition's number has one digit for each round.  An entry moves to the
    # partition that differs in this digit alone, which its digest sets.
    goal, step = F.pmod(F.xxhash64("text_sha256"), F.lit(partitions)), 1
    for size in sizes:
        here = F.spark_partition_id()
        moved = here + (F.floor(goal / step) % size - F.floor(here / step) % size) * step
        runs = merged(runs.withColumn("to", moved.cast("int")).repartitionById(partitions, "to").drop("to"))
        step *= size
    return runs


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", fan_in: int = 8) -> DataFrame:
    """One row per row of ``docs``: (row, doc_id, keep_id, group_size, kept, text_sha256).

    Texts are equal when they match after lower-casing A-Z; NULL counts as the
    empty text.  Of equal texts the row with the largest id stays; rows without
    an id lose to rows with one, and of rows that share the id exactly one
    stays.  ``row`` numbers the rows in the order of their partitions.  An empty
    table gives no rows; other columns are not read."""
    checkpoint_root(docs.sparkSession)
    text = normalised(F.col(text_column))
    # Written once, so row numbers and digests hold for both sides of the join.
    digests = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"),
        F.sha2(text, 256).alias("text_sha256"), F.octet_length(text).alias("n_bytes"),
    ).checkpoint()
    return digests.join(merge_runs(digests, fan_in), ["text_sha256", "n_bytes"]).select(
        "row", "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged.

    Rows are found again by digest and id, not by number: a second read of
    ``docs`` may be split in another way, which would number them differently."""
    found = exact_duplicates(docs, id_column, text_column).where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
    keys = found.groupBy("text_sha256", "keep_id").agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    rows = docs.select(
        F.sha2(normalised(F.col(text_column)), 256).alias("digest"), F.col(id_column).alias("id"), F.struct("*").alias("doc")
    )
    same = (F.col("digest") == F.col("text_sha256")) & F.col("id").eqNullSafe(F.col("keep_id"))
    single = rows.join(keys.where("copies = 1"), same, "left_semi")
    # Rows that share both text and id: any one of them stays.
    shared = rows.join(keys.where("copies > 1"), same, "left_semi").dropDuplicates(["digest"])
    return single.unionByName(shared).select("doc.*")
