"""Exact top-k inner products with vector-approximation files.

Vectors are packed into blocks that also hold a coarse code of every component,
the number of its cell, and each vector's distance from the middle of its cells.
A query is first multiplied with the codes alone, which bounds each score from
both sides.  The exact vectors are then read in the order
of their upper bounds, until the k-th best exact score beats every bound left.

Query blocks are copied to each share of the vector blocks, so that every share
is searched by its own task; only the k best of a block are passed on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL = 8
#: A cell's number takes two bytes, a component eight.
CODE = np.dtype("<i2")
BLOCK_ROWS = 4096
#: Exact vectors read at a time.
STEP = 64


def _middle(cells: np.ndarray) -> np.ndarray:
    return cells * float(CELL) + (CELL - 1) / 2


def approximated(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cells of all components, and how far each vector is from their middle.
    Components beyond the last cell are in it, only farther from its middle."""
    cells = np.clip(vectors // CELL, np.iinfo(CODE).min, np.iinfo(CODE).max).astype(CODE)
    return cells, np.linalg.norm(vectors - _middle(cells), axis=1)


def _blocks(rows: DataFrame) -> DataFrame:
    """(dim, ids, vectors, cells, away): up to BLOCK_ROWS vectors of one length in a
    row, exact and approximated."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {}

        def packed(dim: int) -> pa.RecordBatch:
            ids, vectors = held.pop(dim)
            values = np.array(vectors, "<i8").reshape(len(ids), dim)
            parts = (np.array(ids, "<i8"), values, *approximated(values))
            return pa.record_batch(
                [pa.array([dim], pa.int32()), *(pa.array([x.tobytes()]) for x in parts)], ["dim", "ids", "vectors", "cells", "away"]
            )

        for batch in batches:
            for name, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids, vectors = held.setdefault(len(vector), ([], []))
                ids.append(name)
                vectors.append(vector)
                if len(ids) == BLOCK_ROWS:
                    yield packed(len(vector))
        for dim in list(held):
            yield packed(dim)

    return rows.mapInArrow(pack, "dim int, ids binary, vectors binary, cells binary, away binary")


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, cells: np.ndarray, away: np.ndarray, k: int
) -> Iterator[tuple[int, int, int]]:
    """(query id, id, score) of the k best vectors for each query, and no others;
    of equal scores the smaller id wins.  A vector never answers its own id.  Of
    ``vectors`` only those are read that ``cells`` and ``away`` don't rule out."""
    # By Cauchy-Schwarz, a score differs from that of the cell's middle by at most
    # the product of the query's length and the vector's distance from the middle.
    scores = queries.astype(float) @ _middle(cells).T
    margin = np.linalg.norm(queries.astype(float), axis=1)[:, None] * away
    margin += 1e-9 * (np.abs(scores) + 1)
    upper, lower = scores + margin, scores - margin
    for row, query_id in enumerate(query_ids.tolist()):
        others = ids != query_id
        floor = lower[row][others]
        if len(floor) > k:
            others &= upper[row] >= np.partition(floor, len(floor) - k)[len(floor) - k]
        left = np.flatnonzero(others)
        left = left[np.argsort(-upper[row][left], kind="stable")]
        best: list[tuple[int, int]] = []
        for at in range(0, len(left), STEP):
            if len(best) == k and upper[row][left[at]] < -best[-1][0]:
                break
            now = left[at:at + STEP]
            exact = vectors[now] @ queries[row]
            best = sorted([*best, *zip((-exact).tolist(), ids[now].tolist(), strict=True)])[:k]
        for score, name in best:
            yield query_id, name, -score


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products of every
    query with all ``vectors``, or all of them if there are fewer.

    Both tables hold (vec_id, vector) with integer components small enough for
    64-bit scores.  Ties go to the smaller id.  Rows whose id is NULL, or whose
    vector is NULL or holds NULL, take no part; a repeated row is a candidate
    each time it occurs, and only vectors of one length are compared."""

    def usable(rows: DataFrame) -> DataFrame:
        complete = rows.where("vec_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
        return complete.select(F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for dim, *parts, cells, away in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                query_ids, asked, ids, values = (np.frombuffer(x, "<i8") for x in parts)
                codes = np.frombuffer(cells, CODE).reshape(-1, dim)
                found += best_in_block(query_ids, asked.reshape(-1, dim), ids, values.reshape(-1, dim), codes, np.frombuffer(away), k)
            columns = zip(*found, strict=True) if found else ([], [], [])
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    shares = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stored = _blocks(usable(vectors)).withColumn("share", F.pmod(F.xxhash64("ids"), F.lit(shares)).cast("int"))
    asked = _blocks(usable(queries)).select(
        "dim", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
        F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"),
    )
    pairs = asked.join(stored, ["dim", "share"]).select("dim", "query_ids", "queries", "ids", "vectors", "cells", "away")
    found = pairs.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
