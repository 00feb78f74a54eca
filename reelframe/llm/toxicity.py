"""Toxicity scores from a weighted lexicon matched by Aho-Corasick.

Texts are folded first: lower case, look-alike letters of other alphabets and
digits used for letters become plain letters, everything else that is not a
letter becomes a space.  Entries are whole words (``" scum "``) or word
beginnings (``" idiot"``), so one pass over a text finds them all.  Matches
inside an exception phrase do not count.  The weights of the matches, summed
and set against the length of the text, give the score.

A small general lexicon is built in.  Labelled documents add entries: words and
word beginnings whose document counts differ between the labels by far more than
chance allows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

#: Look-alikes of Latin letters (Cyrillic, Greek), and digits and signs written for letters.
LOOK_ALIKES = str.maketrans("аеорсухіјѕԁьκνορτυα013457@$", "aeopcyxijsdbkvoptuaoleastas")
_OTHER = re.compile(r"[\W\d_]+")

#: General insults with a common weight.
BASE_LEXICON = dict.fromkeys(
    (" idiot", " moron", " stupid", " loser", " pathetic ", " worthless ", " disgusting ", " scum ", " trash ", " clown "), 4.0
)
#: Harmless phrases that hold an entry of the lexicon.
EXCEPTIONS = (" trash can ", " trash bin ", " trash bag ", " clown fish ", " circus clown ", " loser bracket ")

#: Word beginnings of these lengths can become entries.
STEM_LENGTHS = range(4, 9)


def fold(text: str) -> str:
    """The text as matched, with a space at either end."""
    return f" {_OTHER.sub(' ', text.lower().translate(LOOK_ALIKES))} "


@dataclass
class ToxicityModel:
    """Weighted entries, exception phrases, and the curve from matches to a score."""

    lexicon: dict[str, float] = field(default_factory=lambda: dict(BASE_LEXICON))
    exceptions: tuple[str, ...] = EXCEPTIONS
    bias: float = -3.0
    total_slope: float = 1.0
    density_slope: float = 0.1

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.lexicon.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        found.make_automaton()
        return found


def match_features(automaton: ahocorasick.Automaton, text: str) -> tuple[float, float]:
    """(weight of all matches, weight per thousand characters), both damped by a logarithm."""
    folded = fold(text)
    hits, excused = [], []
    for end, (length, weight) in automaton.iter(folded):
        (excused if weight is None else hits).append((end - length + 1, end, weight))
    total = sum(w for start, end, w in hits if not any(a <= start and end <= b for a, b, _ in excused))
    return math.log1p(total), math.log1p(1000 * total / len(folded))


def _features(docs: DataFrame, model: ToxicityModel, *keep: Column) -> DataFrame:
    """The columns ``keep`` and the two match features of each text."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            found = [match_features(automaton, text or "") for text in batch.column(0).to_pylist()]
            total, density = ([x[i] for x in found] for i in (0, 1))
            yield pa.record_batch(
                [*batch.columns[1:], pa.array(total, pa.float64()), pa.array(density, pa.float64())],
                [*batch.schema.names[1:], "total", "density"],
            )

    source = docs.select(F.col("text"), *keep)
    return source.mapInArrow(match, StructType([*source.schema.fields[1:], *(StructField(n, DoubleType()) for n in ("total", "density"))]))


def _entry_counts(rows: DataFrame) -> DataFrame:
    """(entry, toxic, clean): in how many texts of each label an entry occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                words = set(fold(text or "").split())
                entries = {f" {w} " for w in words}
                for n in STEM_LENGTHS:
                    entries.update(f" {w[:n]}" for w in words if len(w) > n)
                counts[toxic].update(entries)
            entries = list(counts[0].keys() | counts[1].keys())
            yield pa.record_batch(
                [pa.array(entries, pa.string()), *(pa.array([counts[i][e] for e in entries], pa.int64()) for i in (1, 0))],
                ["entry", "toxic", "clean"],
            )

    counted = rows.mapInArrow(count, "entry string, toxic bigint, clean bigint")
    return counted.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _curve(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Logistic regression by Newton steps; the ridge keeps separable labels finite."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_entries: int = 2_000, margin: float = 1.0
) -> ToxicityModel:
    """Learn entries and the score's curve from ``labels`` (doc_id, toxic).

    At most ``max_rows`` labelled documents are used, chosen by a hash of their
    id.  An entry is taken if the log-likelihood ratio of different rates of
    occurrence in toxic and clean texts, against one common rate, exceeds the
    logarithm of the number of entries tried by ``margin``; chance alone then
    hardly adds any, however many texts there are.  Rows without an id or label are ignored; without labels of both kinds
    the built-in lexicon and curve are returned."""
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
    chosen = known.groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # At most max_rows pairs of numbers, so they fit on every executor.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").checkpoint()
    size = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if set(size) != {0, 1}:
        return ToxicityModel()

    def ratio(toxic: Column, clean: Column) -> Column:
        both = (toxic + clean) / (size[0] + size[1])

        def part(k: Column, n: int) -> Column:
            rate = k / n
            hit = F.when(k > 0, k * F.log(rate / both)).otherwise(0.0)
            return hit + F.when(k < n, (n - k) * F.log((1 - rate) / (1 - both))).otherwise(0.0)

        return part(toxic, size[1]) + part(clean, size[0])

    weight = F.log((F.col("toxic") + 0.5) / (size[1] + 1)) - F.log((F.col("clean") + 0.5) / (size[0] + 1))
    tried = _entry_counts(rows).where("toxic > 2").checkpoint()
    best = (
        tried.withColumn("weight", weight).withColumn("ratio", ratio(F.col("toxic"), F.col("clean")))
        .where((F.col("ratio") >= math.log(max(1, tried.count())) + margin) & (F.col("weight") >= 2))
        .orderBy(F.desc("ratio"), "entry").limit(max_entries).collect()
    )
    model = ToxicityModel()
    for row in sorted(best, key=lambda r: (len(r.entry.strip()), r.entry)):
        # A longer entry that a chosen beginning already finds would count twice.
        if not any(row.entry.startswith(row.entry[:n]) and row.entry[:n] in model.lexicon for n in range(2, len(row.entry))):
            model.lexicon[row.entry] = float(row.weight)
    seen = _features(rows, model, F.col("toxic")).toPandas()
    x = np.column_stack([np.ones(len(seen)), seen["total"], seen["density"]])
    model.bias, model.total_slope, model.density_slope = map(float, _curve(x, seen["toxic"].to_numpy(float)))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, *keep: Column) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``score`` (0 to 1, higher: more
    likely toxic) for every row.  Only ``text`` is scored; NULL counts as empty,
    and an empty text gets the score of a text without matches."""
    found = _features(docs, model, *keep)
    logit = model.bias + model.total_slope * F.col("total") + model.density_slope * F.col("density")
    return found.withColumn("score", 1 / (1 + F.exp(-logit))).drop("total", "density")
