"""Licence statements found by an exact set-similarity join with templates.

A template matches a text block, a run of at most ``SLACK`` times its own words,
that contains at least ``threshold`` of its distinct words.  The words of each
template are ordered from rare to frequent over the whole corpus, and a block is
looked for from the rarest of them that it holds:

- prefix: a block that misses few enough words holds one of the first few, so only
  places of those are looked at;
- length: there must be enough of the template's words within a block's reach;
- position: all other words of the block come later in the order, so there must be
  enough different ones of these.

Places inside a block that already matched are skipped.  A block that lacks words
which tell the licence from others (``NAMING``) is returned, but not as ``named``.

Phrases are templates that must occur word for word.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLACK = 1.25

#: Phrases that name a licence wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Usual notices of common licences, with their labels.
TEMPLATES = {
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3.0",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "Distributed under the Boost Software License, Version 1.0": "bsl-1.0",
    "made available under the terms of the Eclipse Public License": "epl",
    "the author has waived all copyright and related or neighboring rights to this work": "cc0",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0": "apache-2.0",
    "it under the terms of the GNU General Public License as published by the Free Software Foundation, "
    "either version 3 of the License, or (at your option) any later version": "gpl-3.0",
}

#: Words that tell one licence from another.  Notices of different licences often
#: differ in these alone, so a block without them is another licence's notice.
NAMING = frozenset({
    b"mit", b"apache", b"2", b"nc", b"sa", b"gnu", b"general", b"3", b"mozilla",
    b"fee", b"boost", b"eclipse", b"waived", b"sharealike", b"noncommercial",
})

# A-Z become a-z; letters, digits and everything beyond ASCII stay, other bytes part words.
_FOLD = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_FOLD).split()


@dataclass(frozen=True)
class Template:
    """Its label, words in their order, words from rare to frequent, how many a
    block must hold, and which of them name the licence."""

    label: str
    words: tuple[bytes, ...]
    by_rarity: tuple[bytes, ...]
    needed: int
    phrase: bool
    naming: frozenset[bytes]

    @property
    def prefix(self) -> tuple[bytes, ...]:
        return self.by_rarity[:len(self.by_rarity) - self.needed + 1]


def word_counts(texts: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of a fixed vocabulary occurs in all ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(filter(vocabulary.__contains__, words_of(text or "")))
        yield pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    # One row for each word of the templates at most.
    return {bytes(r.word): r.n for r in texts.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()}


def prepare(
    phrases: dict[str, str], templates: dict[str, str], counts: dict[bytes, int], threshold: float, naming: frozenset[bytes] = frozenset()
) -> list[Template]:
    prepared = []
    for text, label in [*phrases.items(), *templates.items()]:
        words, phrase = tuple(words_of(text)), text in phrases
        rare = tuple(sorted(set(words), key=lambda w: (counts.get(w, 0), w)))
        prepared.append(Template(label, words, rare, len(rare) if phrase else math.ceil(threshold * len(rare) - 1e-9), phrase, naming.intersection(words)))
    return prepared


def _best_block(words: list[bytes], at: int, template: Template) -> tuple[bool, int, int, int] | None:
    """(named, words held, start, length) of the fullest block around the word at
    ``at``, the tightest and first of equals, if it holds enough.  Blocks that name
    the licence go before others."""
    span, wanted = int(len(template.words) * SLACK), set(template.by_rarity)
    places = [i for i in range(max(0, at - span + 1), min(len(words), at + span)) if words[i] in wanted]
    if len(places) < template.needed:
        return None
    not_rarer = template.by_rarity[template.by_rarity.index(words[at]):]
    if len({words[i] for i in places}.intersection(not_rarer)) < template.needed:
        return None
    best = None
    for first in places:
        held: set[bytes] = set()
        if first > at:
            break
        for last in places:
            if last < first:
                continue
            if last - first >= span:
                break
            held.add(words[last])
            if last >= at and len(held) >= template.needed:
                rated = (held >= template.naming, len(held), first - last, -first)
                best = max(best or rated, rated)
    return best and (best[0], best[1], -best[3], 1 - best[2])


def find_licenses(words: list[bytes], index: dict[bytes, list[Template]]) -> list[tuple[str, bool, bool, int, int, float]]:
    """(label, phrase, named, start, length, containment) of each place that matches."""
    found, reached = [], {}
    for at in [i for i, word in enumerate(words) if word in index]:
        for template in index[words[at]]:
            if template.phrase:
                start, size = at - template.words.index(words[at]), len(template.words)
                if start >= 0 and tuple(words[start:start + size]) == template.words:
                    found.append((template.label, True, True, start, size, 1.0))
            elif reached.get((template, True), -1) < at and (block := _best_block(words, at, template)):
                named, held, start, length = block
                # An unnamed block hides no named one that overlaps it.
                if named or reached.get((template, False), -1) < at:
                    reached[template, named] = start + length - 1
                    found.append((template.label, False, named, start, length, held / len(template.by_rarity)))
    return found


def scan_licenses(
    docs: DataFrame, threshold: float = 0.8, phrases: dict[str, str] | None = None, templates: dict[str, str] | None = None,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """(doc_id, n_words, matches) for every row of ``docs``.

    ``matches`` lists (label, phrase, named, start, length, containment), with
    places counted in words from 0; take labels from ``named`` matches.  Words are runs of letters, digits and characters
    beyond ASCII, A-Z lower-cased.  NULL and empty texts have no words.  Other
    columns are not read."""
    phrases, templates = PHRASES if phrases is None else phrases, TEMPLATES if templates is None else templates
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    vocabulary = {w for text in (*phrases, *templates) for w in words_of(text)}
    prepared = prepare(phrases, templates, word_counts(source.select("text"), vocabulary), threshold, NAMING)
    index: dict[bytes, list[Template]] = {}
    for template in prepared:
        for word in template.prefix:
            index.setdefault(word, []).append(template)
    match = pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("named", pa.bool_()), ("start", pa.int64()), ("length", pa.int64()), ("containment", pa.float64())])
    names = [match.field(i).name for i in range(match.num_fields)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1).to_pylist():
                words = words_of(text or "")
                sizes.append(len(words))
                found.append([dict(zip(names, m, strict=True)) for m in find_licenses(words, index)])
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(match))], ["doc_id", "n_words", "matches"]
            )

    kind = source.schema["doc_id"].dataType.simpleString()
    places = "array<struct<label:string,phrase:boolean,named:boolean,start:bigint,length:bigint,containment:double>>"
    return source.mapInArrow(scan, f"doc_id {kind}, n_words bigint, matches {places}")
