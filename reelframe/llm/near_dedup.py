"""Near-duplicates by MinHash bands, odd sketches and a check of the full sets.

A text is the set of its word shingles.  ``SAMPLES`` MinHash samples of it serve
twice: in bands they bring similar sets together, and folded into a parity
bitmap (an odd sketch) they tell similar sets from merely related ones.  Each
sample flips one bit, so samples that two sets share cancel out in the XOR of
their bitmaps, and few remaining bits mean a high similarity.

Sets that are equal are one class with one representative, so copies cost
nothing further.  A band bucket is compared in two steps, never pair by pair:
first every member with the bucket's most central one, which joins large groups
of near copies, then only members that still lie in different groups.  Pairs
that pass the sketch are checked on the full texts, and links are followed to
the smallest reachable id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from reelframe.llm.words import Words, mixed, slices
from reelframe.operators.graph import smallest_reachable, star_edges

SAMPLES = 128
BAND_SAMPLES = 4
SKETCH_BITS = 512
#: Bytes of text worked on at once.
SLICE_BYTES = 1 << 20


def sketch_limit(similarity: float) -> int:
    """The most bits in which sketches of sets this similar differ, six standard
    deviations above the expectation."""

    def bits(different: float) -> float:
        return SKETCH_BITS / 2 * (1 - math.exp(-4 * different / SKETCH_BITS))

    different = SAMPLES * (1 - similarity)
    spread = math.sqrt(different * similarity)
    expected = bits(different)
    return math.ceil(expected + 6 * math.hypot(bits(different + spread) - expected, math.sqrt(expected) / 2))


def shingle_hashes(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The distinct shingles of each text, hashed and sorted.  A text with fewer
    words than a shingle has one shingle of all of them; without words, none."""
    words = Words([t.lower() for t in texts])
    bounds = np.searchsorted(words.text_of, np.arange(len(texts) + 1))
    runs = words.runs(size) if len(words.hashes) >= size else words.hashes[:0]
    found = []
    for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - first >= size:
            found.append(np.unique(runs[first:end - size + 1]))
        elif end > first:
            hashed = np.bitwise_xor.reduce(mixed(words.hashes[first:end] + np.arange(end - first, dtype="<u8")))
            found.append(np.array([hashed]))
        else:
            found.append(words.hashes[:0])
    return found


def _signatures(size: int):
    """Rows (doc_id, text_hash, n_shingles, set_key, bands, sketch)."""
    factors = mixed(np.arange(1, SAMPLES + 1, dtype="<u8")).astype("<u4") | np.uint32(1)
    offsets = mixed(np.arange(1, SAMPLES + 1, dtype="<u8") + np.uint64(1 << 32)).astype("<u4")
    numbers = np.arange(SAMPLES, dtype="<u8") << np.uint64(32)

    def signed(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = [(t or "").encode() for t in rows.column("text").to_pylist()]
        sets = shingle_hashes(texts, size)
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        low = np.zeros((len(texts), SAMPLES), "<u4")
        if len(full):
            values = (np.concatenate(sets) >> np.uint64(32)).astype("<u4")
            begins = (np.cumsum(sizes) - sizes)[full]
            for i in range(SAMPLES):
                # Linear permutations of 32 bits, their upper half mixed into the lower.
                shuffled = values * factors[i] + offsets[i]
                shuffled ^= shuffled >> np.uint32(15)
                low[full, i] = np.minimum.reduceat(shuffled * np.uint32(0x2C1B3C6D), begins)
        samples = mixed(low.astype("<u8") | numbers)
        parity = np.zeros((len(texts), SKETCH_BITS), np.uint8)
        place = (samples % np.uint64(SKETCH_BITS)).astype(int)
        for i in range(SAMPLES):
            parity[np.arange(len(texts)), place[:, i]] ^= 1
        sketch = np.packbits(parity, axis=1).view("<i8")
        banded = samples.reshape(len(texts), -1, BAND_SAMPLES)
        bands = banded[:, :, 0]
        for i in range(1, BAND_SAMPLES):
            bands = mixed(bands + banded[:, :, i])
        bands = bands.view("<i8").tolist()
        keys = [mixed(np.array([s.sum(dtype="<u8"), np.bitwise_xor.reduce(mixed(s)), len(s)], "<u8")).tobytes() if len(s) else None for s in sets]
        columns = [
            rows.column("doc_id"), rows.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
            pa.array([b if n else [] for b, n in zip(bands, sizes, strict=True)], pa.list_(pa.int64())),
            pa.array(sketch.tolist(), pa.list_(pa.int64())),
        ]
        return pa.record_batch(columns, ["doc_id", "text_hash", "n_shingles", "set_key", "bands", "sketch"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(signed, slices(batch, SLICE_BYTES))

    return sign


def shingles(text: str, size: int) -> set[tuple[bytes, ...]]:
    words = text.encode().lower().split()
    if len(words) < size:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(size)), strict=False))


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The rows of ``pairs`` (src, dst) whose full sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, set()
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("one").to_pylist(), batch.column("other").to_pylist(), strict=True):
                if other != last:
                    last, held = other, shingles(other, size)
                mine = shingles(one, size)
                both = len(mine & held)
                keep.append(both > 0 and 100 * both >= percent * (len(mine) + len(held) - both))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    one = texts.select(F.col("id").alias("src"), F.col("text").alias("one"))
    other = texts.select(F.col("id").alias("dst"), F.col("text").alias("other"))
    return pairs.join(one, "src").join(other, "dst").select("src", "dst", "one", "other").mapInArrow(
        confirm, "src bigint, dst bigint"
    )


def _different_bits(a: str, b: str) -> Column:
    words = [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH_BITS // 64)]
    return sum(words[1:], words[0])


def _sets(apart: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(id, shingles, common): a document's hashed shingles, and how many of them
    occur in another component at all; more it cannot share with one.  Documents
    for which that is too few to be linked are left out."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in slices(batch, SLICE_BYTES)):
            sets = shingle_hashes([t.encode() for t in rows.column("text").to_pylist()], size)
            yield pa.record_batch(
                [rows.column("id"), rows.column("component"), pa.array([x.view("<i8") for x in sets], pa.list_(pa.int64()))],
                ["id", "component", "shingles"],
            )

    rows = apart.select("id", "component").distinct().join(texts, "id")
    found = rows.mapInArrow(spread, "id bigint, component bigint, shingles array<bigint>").checkpoint()
    each = found.select("id", "component", F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    counted = each.join(common, "shingle").groupBy("id").agg(F.count(F.lit(1)).alias("common"))
    return found.select("id", "shingles").join(counted, "id").where(f"100 * common >= {percent} * size(shingles)")


def _late_links(apart: DataFrame, sketches: DataFrame, sets: DataFrame, limit: int, percent: int) -> DataFrame:
    """Links (src, dst) between different components that share a bucket.  The
    join compares sizes, then sketches, then whole sets, and returns links only,
    each from the first bucket that both ends share."""
    bands = apart.groupBy("id").agg(F.sort_array(F.collect_set("band")).alias("bands"))
    members = apart.join(sketches, "id").join(sets, "id").join(bands, "id").checkpoint()
    most, both = "least(a.common, b.common)", "size(array_intersect(a.shingles, b.shingles))"
    sizes = "(size(a.shingles) + size(b.shingles))"
    linked = (
        F.expr(f"a.component < b.component AND {100 + percent} * {most} >= {percent} * {sizes}")
        & (_different_bits("a.sketch", "b.sketch") <= limit)
        & F.expr("array_min(array_intersect(a.bands, b.bands)) = a.band")
        & F.expr(f"{100 + percent} * {both} >= {percent} * {sizes}")
    )
    pairs = members.alias("a").join(members.alias("b"), (F.col("a.band") == F.col("b.band")) & linked)
    return pairs.select(F.col("a.id").alias("src"), F.col("b.id").alias("dst"))


def near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: (doc_id, n_shingles, component_id).

    Words are separated by ASCII white space, A-Z lower-cased; a set holds the
    distinct shingles of ``size`` words.  Documents are linked when 100 times the
    shared shingles reach ``percent`` times all shingles of both.
    ``component_id`` is the smallest id reachable over links, the row's own
    included.  Texts without words are linked with nothing.  An id may be of any
    type that can be sorted.  One with several texts joins the groups of all of
    them; rows without an id take the group of equal sets, or NULL.  Other columns
    are not read."""
    text = F.col(text_column).cast("string")
    source = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    numbers = ArrayType(LongType())
    added = {"n_shingles": LongType(), "set_key": BinaryType(), "bands": numbers, "sketch": numbers}
    signed = source.mapInArrow(
        _signatures(size), StructType([*source.schema.fields[:2], *(StructField(name, kind) for name, kind in added.items())])
    ).checkpoint()

    # One text stands for each distinct set, under a number that is written once.
    # Equal sets have equal bands and sketches.
    known = signed.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
    firsts = known.groupBy("set_key").agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select(
        "set_key", "first.*", F.monotonically_increasing_id().alias("id")
    ).checkpoint()
    members = signed.select("set_key", "doc_id", "text_hash", "bands", "sketch").join(firsts, ["set_key", "doc_id", "text_hash"])
    buckets = members.select("id", F.explode("bands").alias("band")).distinct()
    shared = buckets.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    buckets = buckets.join(shared, "band").checkpoint()
    sketches = members.select("id", "sketch").join(buckets.select("id").distinct(), "id").dropDuplicates(["id"]).checkpoint()
    compared = firsts.join(sketches.select("id"), "id", "left_semi").select("doc_id", "text_hash", "id")
    texts = source.join(compared, ["doc_id", "text_hash"]).select("id", "text").dropDuplicates(["id"]).checkpoint()
    limit = sketch_limit(percent / 100)

    def likely(pairs: DataFrame) -> DataFrame:
        """Pairs whose sketches differ in few bits."""
        one = sketches.select(F.col("id").alias("src"), F.col("sketch").alias("one"))
        other = sketches.select(F.col("id").alias("dst"), F.col("sketch").alias("other"))
        near = pairs.join(one, "src").join(other, "dst").where(_different_bits("one", "other") <= limit)
        return near.select("src", "dst").distinct()

    # The member with the most company over all its buckets is closest to the others.
    company = buckets.groupBy("id").agg(F.sum("size").alias("company"))
    centres = buckets.join(company, "id").groupBy("band").agg(F.max(F.struct("company", "id"))["id"].alias("dst"))
    rays = buckets.join(centres, "band").where("id != dst").select(F.col("id").alias("src"), "dst").distinct()
    links = _confirmed(likely(rays), texts, size, percent)
    several = known.groupBy("doc_id").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high")).where("low < high")
    same_id = known.join(several, "doc_id", "left_semi").select("doc_id", "set_key").join(firsts.select("set_key", "id"), "set_key")
    links = links.unionByName(star_edges(same_id, "doc_id", "id")).checkpoint()
    groups = smallest_reachable(links)

    # What lies in one bucket but not yet in one group.
    placed = buckets.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("component")
    )
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = placed.join(split.select("band"), "band").checkpoint()
    rest = _late_links(apart, sketches, _sets(apart, texts, size, percent), limit, percent)
    links = links.unionByName(_confirmed(rest, texts, size, percent))
    groups = smallest_reachable(links)

    classes = firsts.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "set_key", "doc_id", F.coalesce("component", "id").alias("component")
    )
    smallest = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = classes.select("set_key", "component").join(smallest, "component")
    return signed.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
