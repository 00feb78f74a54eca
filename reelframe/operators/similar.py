"""Exact top-k of items by shared members, without writing out all pairs of items.

Most pairs share a single member, and their number grows with the square of a
member's items.  Among the items of one member only the ``k`` with the most tags in
common matter to each, so those are found without pairing the items: each item is
listed under every combination of its tags, and of each list the smallest names are
enough.  An item that isn't among them has ``k`` rivals with at least as much in
common and smaller names.

Pairs that share more meet under two of their members.  They are few and are
compared in full, except where two members are together on very many items: those
items are listed too, and paired only if they share a third member.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROWS_AT_ONCE = 100_000


def _combinations(array: str) -> Column:
    """All sub-arrays of a short sorted array."""
    return F.expr(f"transform(sequence(0L, shiftleft(1L, size({array})) - 1), m -> filter({array}, (x, i) -> bit_get(m, i) = 1))")


def _numbered(rows: DataFrame, column: str, number: str) -> DataFrame:
    """The distinct values of a column with numbers in their order."""
    return rows.select(column).distinct().orderBy(column).withColumn(number, F.monotonically_increasing_id()).checkpoint()


def _places(*keys: np.ndarray) -> np.ndarray:
    """For rows sorted by ``keys``, the place of each among those with equal keys."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([x[1:] != x[:-1] for x in keys], axis=0)
    at = np.arange(len(new))
    return at - np.maximum.accumulate(np.where(new, at, 0))


def _best_by_tags(k: int, rows: pa.Table) -> pa.Table:
    """For each (key, item) the ``k`` other items of the key with the most tags in
    common, then the smallest numbers."""
    rows = rows.combine_chunks()
    key, item, lists = rows["key"].to_numpy(), rows["item"].to_numpy(), rows["lists"].chunk(0)
    row, code = np.repeat(np.arange(len(item)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()
    order = np.lexsort((item[row], code, key[row]))
    row, code = row[order], code[order]
    place = _places(key[row], code)
    first = np.arange(len(row)) - place
    length = np.bincount(first, minlength=len(row))[first]
    found = []
    for j in range(k + 1):
        at = np.flatnonzero((length > j) & (place != j))
        found.append((row[at], item[row[first[at] + j]], code[at] % 64))
    row, other, n_tags = (np.concatenate(x) for x in zip(*found, strict=True))
    if len(row):
        order = np.lexsort((-n_tags, other, row))
        order = order[_places(row[order], other[order]) == 0]
        order = order[np.lexsort((other[order], -n_tags[order], row[order]))]
        order = order[_places(row[order]) < k]
        row, other, n_tags = row[order], other[order], n_tags[order]
    return pa.table({"item": item[row], "other": other, "n_tags": n_tags.astype("int32")})


def _listed(entries: DataFrame, k: int, n_members: int) -> DataFrame:
    """The best others for each item under each key of ``entries`` (key, item, lists);
    keys are dealt out to groups of moderate size."""
    groups = entries.count() // _ROWS_AT_ONCE + 1
    best = entries.groupBy(F.expr(f"pmod(xxhash64(key), {groups}L)")).applyInArrow(lambda rows: _best_by_tags(k, rows), "item long, other long, n_tags int")
    return best.select("item", "other", F.lit(n_members).alias("n_members"), "n_tags")


def most_similar(members: DataFrame, tags: DataFrame, k: int = 5, frequent: int = 200, most_combined: int = 10) -> DataFrame:
    """(item, rank, other, n_members, n_tags): for each item the ``k`` others that
    share the most members, then the most tags, then have the smallest names.

    ``members`` (item, member) and ``tags`` (item, tag) hold distinct rows without
    NULLs.  Only items with a member in common count as similar.  Two members are
    frequent together if more than ``frequent`` items have both.  Items with more than
    ``most_combined`` tags are compared one by one; neither setting changes a result."""
    names, people = _numbered(members, "item", "number"), _numbered(members, "member", "person")
    each = members.join(people, "member").groupBy("item").agg(F.sort_array(F.collect_list("person")).alias("members"))
    tagged = tags.groupBy("item").agg(F.sort_array(F.collect_list("tag")).alias("tags"))
    items = each.join(tagged, "item", "left").join(names, "item").select(
        F.col("number").alias("item"), "members", F.coalesce("tags", F.array().cast("array<string>")).alias("tags")
    ).withColumn("wide", F.size("tags") > most_combined).checkpoint()

    # A number for each combination of tags; its last six bits tell how many they are.
    kinds = items.where("NOT wide").select("tags").distinct().withColumn("some", F.explode(_combinations("tags")))
    lists = kinds.join(_numbered(kinds, "some", "n"), "some").groupBy("tags").agg(F.collect_list(F.col("n") * 64 + F.size("some")).alias("lists"))
    narrow = items.where("NOT wide").join(lists, "tags").select("item", "members", "lists")
    single = _listed(narrow.select(F.explode("members").alias("key"), "item", "lists"), k, 1)

    # Items that have two members in common.
    both = items.select("item", "members", F.explode("members").alias("one")).select("item", "one", F.explode("members").alias("two")).where("one < two")
    shared = both.groupBy("one", "two").agg(F.sort_array(F.collect_list("item")).alias("items")).where("size(items) > 1").checkpoint()
    many = shared.where(F.size("items") > frequent).withColumn("key", F.monotonically_increasing_id()).checkpoint()
    many = many.select("key", "two", F.explode("items").alias("item"))
    double = _listed(many.join(narrow, "item").select("key", "item", "lists"), k, 2)
    third = many.join(items, "item").select("key", "two", "item", F.explode("members").alias("three")).where("three > two")
    third = third.groupBy("key", "three").agg(F.sort_array(F.collect_list("item")).alias("items"))

    def pairs(groups: DataFrame) -> DataFrame:
        return groups.select("items", F.explode("items").alias("a")).select("a", F.explode("items").alias("b")).where("a < b")

    entries = items.select("item", "wide", F.explode("members").alias("member"))
    wide = entries.where("wide").select("member", F.col("item").alias("x")).join(entries.select("member", F.col("item").alias("y")).hint("merge"), "member")
    wide = wide.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    near = pairs(shared.where(F.size("items") <= frequent)).unionByName(pairs(third)).unionByName(wide).distinct()
    one, other = (items.select(F.col("item").alias(x), F.struct("members", "tags").alias(f"of_{x}")) for x in ("a", "b"))
    counted = near.join(one, "a").join(other, "b").select(
        "a", "b", F.size(F.array_intersect("of_a.members", "of_b.members")).alias("n_members"),
        F.size(F.array_intersect("of_a.tags", "of_b.tags")).alias("n_tags"),
    )
    direct = counted.select(F.explode(F.array(
        F.struct(F.col("a").alias("item"), F.col("b").alias("other")), F.struct(F.col("b").alias("item"), F.col("a").alias("other"))
    )).alias("p"), "n_members", "n_tags").select("p.*", "n_members", "n_tags")

    # A pair found in several ways has its full counts in the largest.
    found = direct.unionByName(single).unionByName(double).groupBy("item", "other").agg(F.max(F.struct("n_members", "n_tags")).alias("most"))
    order = Window.partitionBy("item").orderBy(F.desc("most.n_members"), F.desc("most.n_tags"), "other")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(F.col("item").alias("number"), "rank", F.col("other").alias("near"), "most.*")
    return best.join(names, "number").join(names.select(F.col("item").alias("other"), F.col("number").alias("near")), "near").select(
        "item", "rank", "other", "n_members", "n_tags"
    )
