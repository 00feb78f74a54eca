"""Web pages as sequences of text blocks, each with features of place and words."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from functools import lru_cache
from zlib import crc32

import numpy as np

PATH_SIZE, WORD_SIZE, OTHER_SIZE = 128, 64, 5
FEATURES = PATH_SIZE + WORD_SIZE + OTHER_SIZE

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|title|textarea|template|noscript|iframe|select|svg)\b[^>]*>.*?(?:</(?P=raw)\b[^>]*>|\Z)
    |<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:[^<>"']|"[^"]*"|'[^']*')*+>|[^<>]*>)
    |<[!?/][^>]*>""",
    re.I | re.S | re.X,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPACE = re.compile(r"\s+")
#: Tags that don't end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Tags without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


@lru_cache(1 << 16)
def _place(token: str, size: int) -> int:
    return crc32(token.strip(".,:;!?()").encode("utf-8", "replace")) % size


class _Path:
    """The open elements and how often each hashed name occurs among them."""

    def __init__(self):
        self.open: list[tuple[str, list[int]]] = []
        self.names: Counter[str] = Counter()
        self.counts = np.zeros(PATH_SIZE, np.float32)
        self.paragraph: int | None = None

    def enter(self, name: str, attributes: str) -> None:
        if name not in INLINE:
            if self.paragraph is not None:  # an open paragraph ends where the next block begins
                self._close(self.paragraph)
            self.paragraph = len(self.open) if name == "p" else None
        tokens = {name}
        for groups in _NAMES.findall(attributes):
            tokens.update("#" + t.lower() for t in re.findall(r"[A-Za-z]+", "".join(groups)))
        places = [_place(t, PATH_SIZE) for t in tokens]
        self.open.append((name, places))
        self.names[name] += 1
        for place in places:
            self.counts[place] += 1

    def leave(self, name: str) -> None:
        if self.names[name]:
            at = len(self.open) - 1
            while self.open[at][0] != name:
                at -= 1
            self._close(at)

    def _close(self, at: int) -> None:
        while len(self.open) > at:
            name, places = self.open.pop()
            self.names[name] -= 1
            for place in places:
                self.counts[place] -= 1
        if self.paragraph is not None and self.paragraph >= at:
            self.paragraph = None


def page_blocks(page: str) -> tuple[list[str], np.ndarray]:
    """The text blocks of a page in order, and a row of features for each.

    A block is the text between two tags that aren't inline, with character
    references decoded and white space joined.  Scripts, styles, titles and
    choices of forms hold no blocks."""
    texts: list[str] = []
    rows: list[np.ndarray] = []
    path, parts, linked = _Path(), [], 0

    def finish() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            texts.append(text)
            rows.append(np.concatenate([np.minimum(path.counts, 3), _word_features(text, linked)]))
        parts.clear()
        linked = 0

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at:token.start()])
            linked += (token.start() - at) * (path.names["a"] > 0)
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            finish()
        elif name == "br":
            parts.append(" ")
        if token["end"]:
            path.leave(name)
        elif name not in VOID:
            path.enter(name, token["rest"])
    parts.append(page[at:])
    finish()
    features = np.array(rows, np.float32).reshape(-1, FEATURES)
    if len(rows):
        features[:, -1] = np.arange(len(rows)) / len(rows)
    return texts, features


def _word_features(text: str, linked: int) -> np.ndarray:
    found = np.zeros(WORD_SIZE + OTHER_SIZE, np.float32)
    words = text.lower().split()
    found[:WORD_SIZE] = np.bincount([_place(w, WORD_SIZE) for w in words], minlength=WORD_SIZE)
    # At most 1, so that one word said over and over doesn't outweigh the place.
    found[:WORD_SIZE] = np.minimum(found[:WORD_SIZE] / math.sqrt(len(words) * max(1.0, len(words) / 8)), 1)
    found[WORD_SIZE:] = [
        math.log1p(len(words)) / 4, min(1.0, linked / len(text)), text.endswith((".", "!", "?")), sum(w[0].isdigit() for w in words) / len(words), 0,
    ]
    return found
