"""Passes over a graph in which nodes tell their neighbours a value.

The links are written once, as one list of neighbours per node, and the nodes are
dealt out to parts.  A pass brings each part together with the values its nodes have
been told, and returns what they tell next.  A node tells each part once, however
many of its neighbours are there, so a pass moves far less than one row per link.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LINKS_PER_PART = 500_000


class Part:
    """The nodes of one part with their links as flat arrays: ``near`` and ``weight``
    per link, ``row`` the position of the link's node in ``nodes``."""

    def __init__(self, lists: pa.Table):
        lists = lists.combine_chunks()
        self.nodes = lists["node"].to_numpy()
        links = [lists[name].chunk(0) for name in ("near", "weight")]
        self.near, self.weight = (x.flatten().to_numpy(zero_copy_only=False) for x in links)
        sizes = np.diff(links[0].offsets.to_numpy())
        self.starts = np.cumsum(sizes) - sizes
        self.sizes, self.row = sizes, np.repeat(np.arange(len(sizes)), sizes)
        self.parts = lists["parts"][0].as_py()

    def tell(self, **values: np.ndarray) -> pa.Table:
        """One row per node and part that holds a neighbour, and one at ``home``."""
        home = self.nodes % self.parts
        goes = np.unique(np.concatenate([self.row * self.parts + self.near % self.parts, np.arange(len(home)) * self.parts + home]))
        row, part = np.divmod(goes, self.parts)
        told = {"part": part, "node": self.nodes[row], "home": part == home[row]} | {k: v[row] for k, v in values.items()}
        return pa.table(told)


def neighbour_lists(edges: DataFrame) -> DataFrame:
    """(part, parts, node, near, weight) for every end of ``edges`` (src, dst, weight),
    each link listed once.  Nodes are whole numbers."""
    ends = [edges.select(F.col(a).cast("bigint").alias("node"), F.col(b).cast("bigint").alias("near"), F.col("weight").cast("double")) for a, b in (("src", "dst"), ("dst", "src"))]
    links = F.collect_list(F.struct("near", "weight"))
    lists = ends[0].unionByName(ends[1]).groupBy("node").agg(links.alias("links")).select("node", "links.near", "links.weight").checkpoint()
    parts = (lists.agg(F.sum(F.size("near"))).first()[0] or 0) // _LINKS_PER_PART + 1
    return lists.select(F.expr(f"pmod(node, {parts}L)").alias("part"), F.lit(parts).cast("bigint").alias("parts"), "node", "near", "weight")


def first_told(lists: DataFrame, start: Callable[[Part], pa.Table], values: str) -> DataFrame:
    """What the nodes tell before they know anything; ``values`` names the columns."""
    return lists.groupBy("part").applyInArrow(lambda links: start(Part(links)), f"part long, node long, home boolean, {values}")


def told_next(lists: DataFrame, told: DataFrame, step: Callable[[Part, pa.Table], pa.Table]) -> DataFrame:
    """One pass: ``step`` gets a part and what it was told, sorted by node."""
    return lists.groupBy("part").cogroup(told.groupBy("part")).applyInArrow(lambda links, known: step(Part(links), known.sort_by("node")), told.schema)
