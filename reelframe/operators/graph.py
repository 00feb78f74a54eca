"""Connected components by alternating star contractions.

Edges are rewritten until every node points straight at the smallest node of
its group.  A *large-star* step links each node's larger neighbours to its
smallest neighbour; a *small-star* step does the same for its smaller
neighbours and itself.  Both keep the groups intact while they halve the
distances, so the number of rounds grows with the logarithm of the longest
path rather than with the path itself, and the loop ends only when a round
changes nothing.

Each step is one grouped minimum and one join over the edge list, so no group
is ever gathered in one task.  Every round is checkpointed to the shared
checkpoint folder: a lost executor repeats at most one round.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.operators.neighbours import Part, first_told, neighbour_lists, told_next
from reelframe.session import checkpoint_root


def star_edges(memberships: DataFrame, key: str, member: str) -> DataFrame:
    """Distinct (src, dst) with dst the smallest member of a key holding src."""
    m = memberships.select(key, member).where(F.col(member).isNotNull() & F.col(key).isNotNull())
    smallest = m.groupBy(key).agg(F.min(member).alias("dst"))
    return m.join(smallest, key).select(F.col(member).alias("src"), "dst").distinct()


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger end to the smaller, loops dropped."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
    larger = both.where(F.col("dst") > F.col("src"))
    return _downward(larger.join(smallest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(smallest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return _downward(moved.unionByName(smallest.select("src", F.col("low").alias("dst"))))


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """One row (node, component) per end of the undirected ``edges`` (src,
    dst), where ``component`` is the smallest node reachable from it.  NULL
    ends are ignored; a node with only a loop is its own component."""
    checkpoint_root(edges.sparkSession)
    known = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst").checkpoint()
    nodes = known.select(F.col("src").alias("node")).unionByName(known.select(F.col("dst").alias("node"))).distinct()
    links, mark = _downward(known).checkpoint(), None
    while True:
        # The edges have settled when a round returns the set it was given.
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == mark or now[0] == 0:
            break
        mark = now
        links = _small_star(_large_star(links)).checkpoint()
    return nodes.join(links.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.coalesce("dst", "node").alias("component")
    )


def connected_components(edges: DataFrame, key: str, member: str, out: str = "component") -> DataFrame:
    """One row per member: (member, out) where ``out`` is the smallest member
    of its connected group.  ``edges`` holds (key, member) memberships."""
    found = smallest_reachable(star_edges(edges, key, member))
    return found.select(F.col("node").alias(member), F.col("component").alias(out))


def _greatest_shared(part: Part, told: pa.Table) -> pa.Table:
    """Lowers the nodes of a part to what their neighbours allow, until they agree
    with each other and with what other parts have told."""
    known, cores = told["node"].to_numpy(), told["core"].to_numpy().copy()
    own, near = np.searchsorted(known, part.nodes), np.searchsorted(known, part.near)
    before, top = cores[own], cores.max() + 1
    place = np.arange(len(near)) - part.starts[part.row] + 1
    while True:
        # From the greatest value down, how many neighbours have at least that much.
        falling = top - np.sort(part.row * (top + 1) + top - cores[near]) % (top + 1)
        now = np.minimum(np.maximum.reduceat(np.minimum(falling, place), part.starts), cores[own])
        if (now == cores[own]).all():
            return part.tell(core=now, moved=now != before)
        cores[own] = now


def core_levels(edges: DataFrame) -> DataFrame:
    """(node, core) for every end of ``edges`` (src, dst), each link listed once: the
    greatest k for which some group holding the node links each member to at least k
    others of the group.  Nodes are whole numbers.

    Every node starts with its number of links, then takes the greatest k for which k
    of its neighbours still have at least k.  Values only fall, never below the answer,
    and are the answer once a pass changes nothing.  In a pass each part of the nodes
    settles within itself before it tells the others, which saves most passes."""
    checkpoint_root(edges.sparkSession)
    lists = neighbour_lists(edges.select("src", "dst", F.lit(1).alias("weight")))
    told = first_told(lists, lambda part: part.tell(core=part.sizes.astype("int64"), moved=part.sizes > 0), "core long, moved boolean").checkpoint()
    while told.where("moved").limit(1).count():
        told = told_next(lists, told, _greatest_shared).checkpoint()
    return told.where("home").select("node", F.col("core").cast("int").alias("core"))
