"""Pairs of texts within a small edit distance, without comparing all pairs.

A text is cut into one segment more than the errors allowed.  However the errors
fall, one segment of it stands unchanged in the other text, shifted by no more than
the errors before it or after it.  So segments are joined with the equal pieces of
the other text, and a pair that meets is measured at once, inside the join: only
pairs that match are ever kept or moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The errors allowed depend on the longer text, so a text has segments for each
# number ``e`` it could be compared with; ``i`` is the segment.
_SEGMENTS = """
flatten(transform(sequence(greatest(size div {n}, 1), greatest(size div ({n} - 1), 1)), e -> transform(sequence(0, e), i -> struct(
  int(e) as errors, int(i) as segment, int((i * size) div (e + 1)) as start,
  substring(text, int((i * size) div (e + 1)) + 1, int(((i + 1) * size) div (e + 1) - (i * size) div (e + 1))) as piece
))))
"""
# Every piece as wide as a segment of some text within reach, of length ``l``.
_PIECES = """
flatten(transform(
  array_distinct(flatten(transform(
    filter(sequence(greatest(size - size div ({n} - 1) - 1, 0), size + size div ({n} - 1) + 1), l -> abs(l - size) * {n} <= greatest(l, size)),
    l -> array(l div (greatest(l, size) div {n} + 1), (l + greatest(l, size) div {n}) div (greatest(l, size) div {n} + 1))
  ))),
  w -> transform(filter(sequence(0, size), p -> p + w <= size), p -> struct(int(p) as place, substring(text, int(p) + 1, int(w)) as piece))
))
"""
_MEETS = """
errors = greatest(one_size, other_size) div {n} AND abs(one_size - other_size) <= errors
AND abs(place - start) <= segment AND abs(place - start - one_size + other_size) <= errors - segment
AND one != other AND levenshtein(one, other, errors) >= 0
"""


def near_texts(left: DataFrame, right: DataFrame, group: str, n: int = 5) -> DataFrame:
    """(group, one, other, distance) for the texts of ``left`` and ``right`` (group,
    text) with equal ``group`` whose edit distance times ``n`` is at most the length
    of the longer text.

    The distance counts inserted, deleted and replaced code points.  Both tables are
    reduced to distinct rows first, NULLs never match, and ``n`` is at least 2."""
    if n < 2:
        raise ValueError("n must be at least 2")

    def whole(rows: DataFrame) -> DataFrame:
        return rows.select(group, "text").where(F.col(group).isNotNull() & F.col("text").isNotNull()).distinct()

    def cut(rows: DataFrame, parts: str, name: str) -> DataFrame:
        sized = whole(rows).withColumn("size", F.char_length("text"))
        return sized.select(group, F.col("text").alias(name), F.col("size").alias(f"{name}_size"), F.explode(F.expr(parts.format(n=n))).alias("p")).select(
            group, name, f"{name}_size", "p.*"
        )

    # The cut tables are many times larger than the files they come from, which is
    # all that is known of their size beforehand, so neither may be broadcast.
    met = cut(left, _PIECES, "one").join(cut(right, _SEGMENTS, "other").hint("merge"), [group, "piece"])
    near = met.where(_MEETS.format(n=n)).select(group, "one", "other").distinct().withColumn("distance", F.levenshtein("one", "other"))
    equal = whole(left).join(whole(right), [group, "text"]).select(group, F.col("text").alias("one"), F.col("text").alias("other"), F.lit(0).alias("distance"))
    return near.unionByName(equal)
