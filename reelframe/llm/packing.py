"""Packing tokenised documents into fixed windows with next to no padding.

Documents are packed in groups as they stream through a partition, so nothing
is shuffled and the work grows with the text alone.  In each group, what a
document leaves after its full windows falls into one of a few length classes.
All shallow combinations of classes that fill a window are enumerated, and
non-negative least squares finds how often to repeat each one to use up the
histogram of classes.  The rounded repeats keep their documents whole.  The
documents left over are packed greedily: they are cut to fill the small gaps of
the combinations and then whole windows.

The last tokens of a group, fewer than a window, form sequences whose lengths
are powers of two; such sequences are batched by length and need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.llm.bpe import encode_text, load_json_encoding

CLASSES = 32
#: The most documents that a combination puts into one window.
DEPTH = 4
#: Tokens packed together, and the ids held in memory at once.
GROUP_TOKENS = 1 << 22

PIECE_FIELDS = "start bigint, length bigint, token_ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


@lru_cache(maxsize=1)
def combinations() -> np.ndarray:
    """One row per way to write CLASSES as a sum of at most DEPTH class
    numbers: how many documents of each class (from 1) it takes."""

    def sums(total: int, most: int, depth: int) -> Iterator[tuple[int, ...]]:
        if total == 0:
            yield ()
        elif depth:
            for first in range(min(total, most), 0, -1):
                for rest in sums(total - first, first, depth - 1):
                    yield (first, *rest)

    found = list(sums(CLASSES, CLASSES, DEPTH))
    return np.array([np.bincount(x, minlength=CLASSES + 1)[1:] for x in found], dtype=float)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a @ x - b|, by the active-set method: columns
    enter while they lower the error and leave when they would turn negative."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(b).max(initial=0)))
    while True:
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        best = int(gain.argmax())
        if gain[best] <= tolerance * len(b):
            return x
        before = float(np.square(a @ x - b).sum())
        active[best] = True
        while True:
            want = np.zeros_like(x)
            want[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (want <= tolerance)
            if not low.any():
                break
            step = np.min(x[low] / np.maximum(x[low] - want[low], 1e-300))
            x += step * (want - x)
            active &= x > tolerance
            x[~active] = 0
        x = want
        if float(np.square(a @ x - b).sum()) >= before - tolerance:
            return x


def pack(lengths: list[int], window: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold each token
    of documents with these lengths once, in sequences of ``window`` tokens or,
    at the end, a power of two.  Sequences are numbered from 0."""
    pieces: list[tuple[int, int, int, int, int]] = []
    sequences = 0
    by_class: list[list[tuple[int, int, int]]] = [[] for _ in range(CLASSES)]
    for doc, length in enumerate(lengths):
        for start in range(0, length - window + 1, window):
            pieces.append((doc, start, window, sequences, 0))
            sequences += 1
        if rest := length % window:
            by_class[-(-rest * CLASSES // window) - 1].append((doc, length - rest, rest))

    ways = combinations()
    repeats = non_negative_least_squares(ways.T, np.array([len(x) for x in by_class], float))
    filled: list[list[tuple[int, int, int]]] = []
    for way, times in zip(ways.astype(int), np.rint(repeats).astype(int), strict=True):
        needs = [(by_class[i], int(way[i])) for i in np.flatnonzero(way)]
        for _ in range(min([times, *(len(docs) // n for docs, n in needs)])):
            filled.append([docs.pop() for docs, n in needs for _ in range(n)])

    # What is left, shortest last, so that gaps are filled from short documents.
    left = [piece for docs in reversed(by_class) for piece in docs]
    filled.sort(key=lambda docs: sum(n for *_, n in docs))
    spare, gaps = sum(n for *_, n in left), sum(window - sum(n for *_, n in docs) for docs in filled)
    while spare < gaps:  # the loosest combinations give their documents to fill the others
        docs = filled.pop(0)
        used = sum(n for *_, n in docs)
        left += docs
        spare, gaps = spare + used, gaps - (window - used)

    def fill(docs: list[tuple[int, int, int]], room: int) -> None:
        nonlocal sequences
        offset = 0
        for doc, start, n in docs:
            pieces.append((doc, start, n, sequences, offset))
            offset += n
        while offset < room:
            doc, start, n = left.pop()
            taken = min(n, room - offset)
            pieces.append((doc, start, taken, sequences, offset))
            offset += taken
            if taken < n:
                left.append((doc, start + taken, n - taken))
        sequences += 1

    for docs in filled:
        fill(docs, window)
    spare -= gaps
    while spare:
        room = min(window, 1 << (spare.bit_length() - 1))
        fill([], room)
        spare -= room
    return pieces


def pack_documents(
    docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per piece of a document: (doc_id, start, length, token_ids,
    doc_tokens, sequence_id, offset), every token in exactly one piece.

    A document's tokens are the ids of its text and ``end_id``; NULL and empty
    texts have only that.  ``token_ids`` holds the piece's ids as little-endian
    unsigned 32-bit integers.  Repeated rows are packed like any other; an
    empty table gives no rows, and other columns are not read.  ``window`` must
    be a power of two that CLASSES divides."""
    if window & (window - 1) or window % CLASSES:
        raise ValueError(f"window must be a power of two of at least {CLASSES}")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_json_encoding(tokenizer_file)
        sequence = TaskContext.get().partitionId() << 40
        names, tokens, held = [], [], 0
        end = np.array([end_id], "<u4")

        def group() -> pa.RecordBatch:
            nonlocal sequence, held
            pieces = pack([len(ids) for ids in tokens], window)
            doc, start, length, place, offset = (list(x) for x in zip(*pieces, strict=True))
            columns = [
                pa.array([names[i] for i in doc], id_type),
                pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                pa.array([tokens[i][s:s + n].tobytes() for i, s, n in zip(doc, start, length, strict=True)], pa.binary()),
                pa.array([len(tokens[i]) for i in doc], pa.int64()),
                pa.array([sequence + x for x in place], pa.int64()), pa.array(offset, pa.int64()),
            ]
            sequence += max(place) + 1
            names.clear()
            tokens.clear()
            held = 0
            return pa.record_batch(columns, ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            id_type = batch.schema.field(0).type
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                names.append(name)
                tokens.append(np.concatenate([encode_text(encoding, text or ""), end]))
                held += len(tokens[-1])
                if held >= GROUP_TOKENS:
                    yield group()
        if tokens:
            yield group()

    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return source.mapInArrow(packed, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {PIECE_FIELDS}")
