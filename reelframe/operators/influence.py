"""Influence in an undirected weighted graph, solved to a proven error.

Each node starts with an equal share and passes part of its influence on to its
neighbours, in proportion to the weight of their links.  The shares are found by
Chebyshev steps, which need about a quarter of the passes of plain repetition.

A step also shows how far the values are from being a solution.  Passing influence
on never enlarges the largest such gap, measured against a node's total weight,
and shrinks it by the damping.  That bounds the error of every single value, so the
loop ends when the bound is small enough, not after a number of passes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.operators.neighbours import Part, first_told, neighbour_lists, told_next
from reelframe.session import checkpoint_root


def node_influence(edges: DataFrame, damping: float = 0.85, error: float = 1e-4, passes_at_once: int = 4) -> DataFrame:
    """(node, influence) for every end of ``edges`` (src, dst, weight), each link
    listed once, with positive weights and two different ends.  Nodes are whole numbers.

    The values solve influence = (1 - damping) / N + damping * the sum over linked
    nodes of their influence times weight / total weight, for N nodes, each within
    the relative ``error``.  They sum to 1 within the same error.  ``passes_at_once``
    passes run between two writes to the checkpoint folder, where the error is
    checked.  Without edges there are no rows."""
    checkpoint_root(edges.sparkSession)
    lists = neighbour_lists(edges)
    whole = lists.agg(F.count(F.lit(1)).alias("n"), F.sum(F.aggregate("weight", F.lit(0.0), lambda a, x: a + x)).alias("total")).first()
    if not whole.n:
        return lists.select("node", F.lit(0.0).alias("influence"))
    start = (1 - damping) / whole.n

    def begin(part: Part) -> pa.Table:
        total = np.add.reduceat(part.weight, part.starts)
        return part.tell(now=total / whole.total, last=0 * total, total=total, gap=0 * total)

    def step(pace: float, part: Part, told: pa.Table) -> pa.Table:
        known, now, last, total = (told[x].to_numpy() for x in ("node", "now", "last", "total"))
        own, near = np.searchsorted(known, part.nodes), np.searchsorted(known, part.near)
        passed = np.add.reduceat((now / total)[near] * part.weight, part.starts) * damping + start
        now, last, total = now[own], last[own], total[own]
        return part.tell(now=pace * (passed - last) + last, last=now, total=total, gap=np.abs(passed - now) / total)

    told, pace = first_told(lists, begin, "now double, last double, total double, gap double").checkpoint(), 1.0
    while True:
        for _ in range(passes_at_once):
            told = told_next(lists, told, partial(step, pace))
            pace = 1 / (1 - damping**2 / 2) if pace == 1.0 else 1 / (1 - damping**2 * pace / 4)
        told = told.checkpoint()
        # ``gap`` belongs to the values before the last pass, kept in ``last``.
        bound = told.where("home").agg(F.max("gap").alias("gap"), F.max(F.col("total") / F.col("last")).alias("least"), F.min("last").alias("low")).first()
        if bound.low > 0 and bound.gap * bound.least / (1 - damping) <= error / 2:
            return told.where("home").select("node", F.col("last").alias("influence"))
