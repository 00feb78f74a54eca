"""Removal of passages that occur earlier in the corpus.

A window is a run of ``window`` consecutive words of one document.  Equal
windows have to meet to be counted, yet sending every window by itself would
multiply the text.  Instead each window goes to the bucket of its minimiser,
the smallest hash among its runs of ``SEED_WORDS`` words.  Neighbouring windows
mostly share it, so they travel together as one packed string (a super-k-mer).
Sorting the windows of a bucket brings equal ones together, and the earliest
place of each is known exactly.

A line that many documents share would draw the windows around it into one
bucket.  So the commonest runs are counted first and come last in the order of
minimisers: such windows go by a rarer run beside the line.

A string that occurs again within one batch travels once, with its earliest
place; the later places are known to be repeats and skip the counting.  A large
group of copies therefore weighs no more in its buckets than one copy per batch.

A document's place in the order is its id, or a hash of an id that isn't a whole
number, and, for rows that share the id, a hash of the text.  Rows that agree in both are one document delivered again and
get the same result; rows without an id come last.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, LongType, StringType, StructField, StructType

from reelframe.llm.words import Words, mixed, slices
from reelframe.session import checkpoint_root

SEED_WORDS = 5
#: Bytes of text within which a string that occurs again travels once.
SLICE_BYTES = 8 << 20
#: Bytes of text whose words are hashed at once; hashes take many times that.
PIECE_BYTES = 1 << 20
#: A run of SEED_WORDS is common if it makes up more than this part of a bucket's
#: fair share of all runs; there are at most as many common runs per bucket.
COMMON_PART = 16

_PLACE = np.dtype([("id", "<i8"), ("text_hash", "<i8"), ("start", "<i8"), ("words", "<i8")])


def _lowest(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of the n values from each place on."""
    size = 1
    while size < n:
        step = min(size, n - size)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        size += step
    return values


def _stretches(chosen: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each stretch of neighbouring indexes ``chosen``
    along which the arrays ``same`` (one value per chosen index) stay constant."""
    if not len(chosen):
        return chosen, chosen
    breaks = np.diff(chosen) != 1
    for values in same:
        breaks |= values[1:] != values[:-1]
    at = np.flatnonzero(breaks)
    return chosen[np.concatenate([[0], at + 1])], chosen[np.concatenate([at, [len(chosen) - 1]])]


def _ranked(runs: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The order of runs as minimisers: by hash, those in the sorted array
    ``common`` after all others."""
    top = np.uint64(1 << 63)
    if not len(common):
        return runs & ~top
    found = common[np.minimum(np.searchsorted(common, runs), len(common) - 1)] == runs
    return np.where(found, runs | top, runs & ~top)


def super_kmers(
    texts: list[bytes], window: int, buckets: int, common: np.ndarray
) -> Iterator[tuple[int, int, int, int, bytes]]:
    """(bucket, text number, first word, words, string) for each stretch of
    windows that share a minimiser."""
    words = Words(texts)
    chosen = np.flatnonzero(words.same_text(window))
    if not len(chosen):
        return
    lowest = _lowest(_ranked(words.runs(min(SEED_WORDS, window)), common), max(1, window - SEED_WORDS + 1))[chosen]
    first, last = _stretches(chosen, lowest, words.text_of[chosen])
    lowest = lowest[np.searchsorted(chosen, first)]
    first_word = np.searchsorted(words.text_of, np.arange(len(texts)))
    text = words.text_of[first]
    yield from zip(
        (mixed(lowest) % np.uint64(buckets)).tolist(), text.tolist(), (first - first_word[text]).tolist(),
        (last + window - first).tolist(), map(words.text, first.tolist(), (last + window - 1).tolist()), strict=True,
    )


def _pieces(rows: list[tuple[int, int, bytes]]) -> Iterator[list[tuple[int, int, bytes]]]:
    """(id, text hash, text) rows in their order, PIECE_BYTES of text at a time."""
    first, held = 0, 0
    for at, row in enumerate(rows, start=1):
        held += len(row[2])
        if held >= PIECE_BYTES or at == len(rows):
            yield rows[first:at]
            first, held = at, 0


def common_runs(texts: DataFrame, size: int, buckets: int) -> np.ndarray:
    """Sorted hashes of the runs of ``size`` words that are common in all
    ``texts`` (id, text_hash, text), at most COMMON_PART for each bucket.

    A slice reports only runs that are frequent in it, so a run just above the
    line may be missed.  The choice balances buckets and never changes a result."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 2 * PIECE_BYTES):
                words = Words([t.encode() for t in rows.column("text").to_pylist()])
                if len(words.hashes) < size:
                    continue
                runs, n = np.unique(words.runs(size)[words.same_text(size)], return_counts=True)
                often = n > max(1, n.sum() // (4 * COMMON_PART * buckets))
                yield pa.record_batch(
                    [pa.array([None, *runs[often].view("<i8").tolist()], pa.int64()), pa.array([n.sum(), *n[often]], pa.int64())],
                    ["run", "n"],
                )

    counted = texts.mapInArrow(count, "run bigint, n bigint").groupBy("run").agg(F.sum("n").alias("n")).checkpoint()
    total = counted.where("run IS NULL").first()
    if total is None:
        return np.array([], "<u8")
    # Fewer than COMMON_PART * buckets runs can each exceed that part of the total.
    common = counted.where("run IS NOT NULL").where(F.col("n") * COMMON_PART * buckets > total.n).select("run").toPandas()
    return np.sort(common["run"].to_numpy("<i8").view("<u8"))


def _send(window: int, buckets: int, common: np.ndarray):
    """Rows (bucket, places, strings): compressed super-k-mers, and places known
    to be repeats, which have no strings."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=5).compress
        for batch in batches:
            for number, part in enumerate(slices(batch, SLICE_BYTES)):
                rows = sorted((r["id"], r["text_hash"], r["text"].encode()) for r in part.to_pylist())
                sent: dict[int, tuple[list, list]] = {}
                seen: dict[bytes, tuple] = {}
                repeats = []
                for piece in _pieces(rows):
                    for bucket, text, start, size, string in super_kmers([r[2] for r in piece], window, buckets, common):
                        place = (piece[text][0], piece[text][1], start, size)
                        earliest = seen.setdefault(string, place)
                        if earliest is place:
                            places, strings = sent.setdefault(bucket, ([], []))
                            places.append(place)
                            strings.append(string)
                        elif earliest != place:
                            repeats.append(place)
                out = [(b, pack(np.array(p, _PLACE).tobytes()), pack(b"\n".join(s))) for b, (p, s) in sent.items()]
                if repeats:
                    spread = (rows[0][1] + number) % buckets
                    out.append((spread, pack(np.array(repeats, _PLACE).tobytes()), None))
                yield pa.record_batch(
                    [pa.array(x, t) for x, t in zip(zip(*out, strict=True), (pa.int32(), pa.binary(), pa.binary()), strict=True)]
                    if out else [pa.array([], t) for t in (pa.int32(), pa.binary(), pa.binary())],
                    ["bucket", "places", "strings"],
                )

    return send


def repeated_windows(places: np.ndarray, strings: list[bytes], window: int) -> np.ndarray:
    """The places, as stretches of windows, whose windows also start earlier
    among these strings; ``words`` counts the words they cover."""
    order = np.argsort(places[["id", "text_hash", "start"]], kind="stable")
    places, strings = places[order], [strings[i] for i in order.tolist()]
    for seed in count():
        words = Words(strings, seed)
        chosen = np.flatnonzero(words.same_text(window))
        if not len(chosen):
            return places[:0]
        keys = words.runs(window)[chosen]
        by_key = np.argsort(keys, kind="stable")
        new = np.concatenate([[True], np.diff(keys[by_key]) != 0])
        earliest = np.empty(len(chosen), np.int64)
        earliest[by_key] = chosen[by_key[np.flatnonzero(new)[np.cumsum(new) - 1]]]
        first_word = np.searchsorted(words.text_of, np.arange(len(strings)))
        text, source = words.text_of[chosen], words.text_of[earliest]
        start = places["start"][text] + chosen - first_word[text]
        # The same place can arrive twice, with a document delivered again.
        again = (
            (places["id"][text] != places["id"][source]) | (places["text_hash"][text] != places["text_hash"][source])
            | (start != places["start"][source] + earliest - first_word[source])
        )
        repeat, source = chosen[again], earliest[again]
        first, last = _stretches(repeat, repeat - source, words.text_of[repeat], words.text_of[source])
        shift = (repeat - source)[np.searchsorted(repeat, first)]
        if all(
            words.text(a, b + window - 1) == words.text(a - s, b - s + window - 1)
            for a, b, s in zip(first.tolist(), last.tolist(), shift.tolist(), strict=True)
        ):
            break  # else two different windows had the same hash: hash again with another seed
    found = places[words.text_of[first]]
    found["start"] += first - first_word[words.text_of[first]]
    found["words"] = last - first + window
    return found


def _count(window: int):
    def counted(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        places, strings, found = [], [], []
        for where, packed in zip(table["places"].to_pylist(), table["strings"].to_pylist(), strict=True):
            where = np.frombuffer(unpack(where), _PLACE)
            if packed is None:
                found.append(where)
            else:
                places.append(where)
                strings += unpack(packed).split(b"\n")
        if strings:
            found.append(repeated_windows(np.concatenate(places), strings, window))
        repeats = np.concatenate(found)
        return pa.table({name: np.ascontiguousarray(repeats[name]) for name in _PLACE.names})

    return counted


def _ordered(docs: DataFrame, id_column: str, text_column: str, *others: Column) -> DataFrame:
    """(id, text_hash, text) and the columns ``others``; ids as numbers that give
    the order of documents."""
    text, name = F.coalesce(F.col(text_column).cast("string"), F.lit("")), F.col(id_column)
    whole = isinstance(docs.select(name).schema[0].dataType, IntegralType)
    number = name.cast("bigint") if whole else F.when(name.isNotNull(), F.xxhash64(name))
    return docs.select(F.coalesce(number, F.lit((1 << 63) - 1)).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"), *others)


def repeated_passages(docs: DataFrame, window: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, text_hash, start, words): stretches of words, counted from 0, that
    are covered by windows which also start earlier in the corpus.  ``id`` is the
    largest long for rows without one."""
    checkpoint_root(docs.sparkSession)
    buckets = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = _ordered(docs, id_column, text_column)
    common = common_runs(texts, min(SEED_WORDS, window), buckets)
    sent = texts.mapInArrow(_send(window, buckets, common), "bucket int, places binary, strings binary")
    return sent.groupBy("bucket").applyInArrow(_count(window), "id bigint, text_hash bigint, start bigint, words bigint")


_WORD_WITH_SPACE = re.compile(rb"[\x09-\x0D\x20]*[^\x09-\x0D\x20]+")


def _cut(keep_layout: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, SLICE_BYTES)):
            kept, sizes, removed = [], [], []
            for text, passages in zip(batch.column("text").to_pylist(), batch.column("passages").to_pylist(), strict=True):
                words = text.encode().split()
                stay = np.ones(len(words), bool)
                for passage in passages or ():
                    stay[passage["start"]:passage["start"] + passage["words"]] = False
                sizes.append(len(words))
                removed.append(int(len(words) - stay.sum()))
                if keep_layout and not removed[-1]:
                    kept.append(text)
                    continue
                if keep_layout:
                    words = _WORD_WITH_SPACE.findall(text.encode())
                left = [words[i] for i in np.flatnonzero(stay)] if removed[-1] else words
                kept.append((b"".join(left).lstrip() if keep_layout else b" ".join(left)).decode())
            yield pa.record_batch(
                [batch.column("doc"), pa.array(kept, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
                ["doc", "kept_text", "n_words", "n_removed"],
            )

    return cut


def without_repeats(
    docs: DataFrame, window: int = 20, keep_layout: bool = False, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: (doc, kept_text, n_words, n_removed).

    Words are separated by ASCII white space and compared unchanged; ``doc``
    holds all columns but the text.  A word goes if a window that covers it also
    starts earlier in the corpus, judged on the texts as given.  ``kept_text``
    joins the other words by single spaces, or with the white space they had before
    them if ``keep_layout``, which leaves texts without repeats as they are.  NULL and empty texts have no words,
    and texts shorter than a window stay whole."""
    passages = (
        repeated_passages(docs, window, id_column, text_column)
        .groupBy("id", "text_hash").agg(F.collect_list(F.struct("start", "words")).alias("passages"))
    )
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_column]
    rows = _ordered(docs, id_column, text_column, F.struct(*others).alias("doc"))
    found = rows.join(passages, ["id", "text_hash"], "left").select("doc", "text", "passages")
    added = {"kept_text": StringType(), "n_words": LongType(), "n_removed": LongType()}
    return found.mapInArrow(_cut(keep_layout), StructType([found.schema["doc"], *(StructField(n, t) for n, t in added.items())]))
